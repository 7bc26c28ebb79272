"""Answers to logged requests, on a few made-up views, ratings and requests."""

import json
from datetime import datetime, timedelta

import pytest

from cinetally.operators import requests as RQ
from cinetally.operators.pairs import view_like_pairs
from cinetally.plans import from_tables, jobs

T0 = datetime(2026, 2, 2)
VIEWS = "seq long, ts timestamp, key string, _id int, title string, view_category string"


def at(ms):
    return T0 + timedelta(milliseconds=ms)


@pytest.fixture(scope="module")
def views(spark):
    rows = [(1, at(0), "a", 1, "One", "full"), (2, at(500), "a", 2, "Two", "half"),
            (3, at(501), "b", 2, "Two", "half"), (4, at(1048), "b", 1, "One", "start_only"),
            (5, at(2000), "c", 3, "Three", "full"), (6, at(2000), "c", 1, "One!", "other")]
    return spark.createDataFrame(rows, VIEWS)


def _best(spark, views, times, direction="best"):
    asks = spark.createDataFrame([(i, at(t), direction, "views") for i, t in enumerate(times)],
                                 "request_id long, at timestamp, direction string, metric string")
    pairs = view_like_pairs(views, spark.createDataFrame(
        [], "seq long, ts timestamp, key string, _id int, score double"))
    found = {}
    for r in RQ.answer_board_requests(asks, views, pairs).orderBy("request_id", "rank").collect():
        found.setdefault(r["request_id"], []).append((r["_id"], r["views"]))
    return [found.get(i, []) for i in range(len(times))]


def test_lists_hold_views_at_the_request_time(spark, views):
    times = [-1, 0, 499, 500, 501, 1047, 1048, 2000]
    rows = views.collect()

    def direct(t):
        seen = [r["_id"] for r in rows if r["ts"] <= at(t)]
        return sorted(((m, seen.count(m)) for m in set(seen)), key=lambda x: (-x[1], -x[0]))

    assert _best(spark, views, times) == [direct(t) for t in times]
    for last in (0, 1048, 2000):  # the last request on a view's own time
        assert _best(spark, views, [last]) == [direct(last)]


def test_every_request_gets_its_status_and_document(spark, views):
    likes = spark.createDataFrame([(1, at(600), "a", 2, 4.5)],
                                  "seq long, ts timestamp, key string, _id int, score double")
    asked = spark.createDataFrame(
        [(1, at(2000), "GET", "/movies/1"), (2, at(2000), "GET", "/movies/9"),
         (3, at(2000), "GET", "/stats/ten/best/views"), (4, at(599), "GET", "/stats/ten/best/score"),
         (5, at(2000), "GET", "/stats/ten/worst/score"), (6, at(2000), "GET", "/movies/1\n"),
         (7, at(2000), "GET", "/nothing")],
        "request_id long, ts timestamp, method string, path string")
    lists = RQ.serve_leaderboard_requests(asked, views, view_like_pairs(views, likes))
    rows = RQ.answer_documents(RQ.parse_requests(asked), RQ.serve_card_requests(asked, views), lists)
    found = {r["request_id"]: (r["status"], r["body"] and json.loads(r["body"]))
             for r in rows.collect()}
    none = {"start_only": 0, "half": 0, "full": 0}
    past = {"start_only": 1, "half": 0, "full": 1}
    assert found == {
        1: (200, {"_id": 1, "title": "One!", "view_count": 2,
                  "stats": {"past": past, "last_minute": past, "last_five_minutes": past}}),
        2: (200, {"_id": 9, "title": "", "view_count": 0,
                  "stats": {"past": none, "last_minute": none, "last_five_minutes": none}}),
        3: (200, [{"_id": 1, "title": "One!", "views": 3}, {"_id": 2, "title": "Two", "views": 2},
                  {"_id": 3, "title": "Three", "views": 1}]),
        4: (200, []),
        5: (200, [{"_id": 2, "title": "Two", "score": 4.5}, {"_id": 1, "title": "One",
                                                             "score": 4.5}][::-1]),
        6: (500, None), 7: (404, None)}


def test_merged_batches_pair_over_a_wide_gap(spark, tmp_path):
    log = "seq long, ts timestamp, key string, value string"
    view = '{"_id": 1, "title": "One", "view_category": "full"}'
    views = spark.createDataFrame([(1, at(0), "a", view)], log)
    likes = spark.createDataFrame([(1, at(4 * 86_400_000), "a", '{"_id": 1, "score": 3}')], log)
    jobs.upsert_score_totals(spark, views, likes.limit(0), str(tmp_path), "4 days")
    rows = jobs.upsert_score_totals(spark, views.limit(0), likes, str(tmp_path), "4 days")
    assert [tuple(r) for r in rows.collect()] == [(1, "One", 3.0, 1)]


def test_served_answers_are_written_as_documents(spark, small_dir, tmp_path):
    cards = from_tables.serve_card_requests(spark, small_dir, f"{tmp_path}/cards")
    want = {r["request_id"]: (r["_id"], r["view_count"]) for r in cards.collect()}
    found = {r["request_id"]: json.loads(r["json"])
             for r in spark.read.parquet(f"{tmp_path}/cards").collect()}
    assert want and {k: (d["_id"], d["view_count"]) for k, d in found.items()} == want

    lists = from_tables.serve_leaderboard_requests(spark, small_dir, f"{tmp_path}/lists")
    want = {r["request_id"]: [] for r in RQ.board_requests(
        from_tables.api_requests(spark, small_dir)).collect()}
    for r in lists.orderBy("request_id", "rank").collect():
        want[r["request_id"]].append(r["_id"])
    found = {r["request_id"]: [d["_id"] for d in json.loads(r["json"])]
             for r in spark.read.parquet(f"{tmp_path}/lists").collect()}
    assert want and found == want


def test_list_index_grows_with_requests_not_with_views(spark):
    """Of a movie's many views, only the last before each request is kept in the index."""
    views = spark.range(3000).selectExpr(
        "id as seq", "timestamp_millis(id * 1000) as ts", "'a' as key", "cast(id % 3 as int) as _id",
        "concat('Title ', id) as title", "'full' as view_category")
    asks = spark.createDataFrame([(1, 600_000), (2, 1_200_500), (3, 1_200_500)], "id long, ms long") \
        .selectExpr("id as request_id", "timestamp_millis(ms) as at", "'best' as direction",
                    "'views' as metric")
    pairs = view_like_pairs(views, spark.createDataFrame(
        [], "seq long, ts timestamp, key string, _id int, score double"))
    staged = {}

    def stage(df, name):
        staged[name] = df.count()
        return df

    found = RQ.answer_board_requests(asks, views, pairs, stage=stage).collect()
    late = [(1, 1, "Title 1200", 401), (2, 0, "Title 1199", 400), (3, 0, "Title 1198", 400)]
    assert {(r["request_id"], r["_id"], r["title"], r["views"]) for r in found} == {
        (1, 0, "Title 600", 201), (1, 2, "Title 599", 200), (1, 1, "Title 598", 200),
        *((i, int(t.split()[1]) % 3, t, n) for i in (2, 3) for _, _, t, n in late)}
    assert staged["views-states"] <= 3 * 3
