"""Lists as of past instants, from the dyadic time index, against a direct rescan.
Inputs are made up by the test."""

import datetime as dt
import json
import random

import pytest

from cinetally.operators import decode as D
from cinetally.operators import history as H
from cinetally.operators import pairs as PR
from cinetally.schemas import RAW_LOG_SCHEMA

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)


def _brute(states, at, metric, best, k):
    at = at.astimezone().replace(tzinfo=None)  # collected timestamps are local and naive
    live = [s for s in states if s["_a"] <= at and (s["_b"] is None or at < s["_b"])]
    sign = -1 if best else 1
    live.sort(key=lambda s: (sign * s[metric], sign * s["_id"]))
    return [(i + 1, s["_id"], s["title"], s[metric]) for i, s in enumerate(live[:k])]


@pytest.mark.parametrize("best", [True, False])
def test_view_lists_as_of_match_rescan(spark, best):
    rnd = random.Random(3)
    views = []
    for i in range(400):
        ms = rnd.choice([rnd.randint(0, 50_000_000), rnd.randint(0, 2_000)])
        movie = rnd.randint(1, 30)
        views.append((i, T0 + dt.timedelta(milliseconds=ms), "k",
                      json.dumps({"_id": movie, "title": f"M{movie}", "view_category": "half"})))
    v = D.decode_views(spark.createDataFrame(views, RAW_LOG_SCHEMA))
    states = H.view_count_states(v, chunk="10 minutes")
    asks_rows = [(j, T0 + dt.timedelta(milliseconds=rnd.randint(0, 52_000_000)))
                 for j in range(25)]
    asks = spark.createDataFrame(asks_rows, "request_id BIGINT, at TIMESTAMP")
    horizon = asks.selectExpr("max(at)").scalar()
    index = H.node_top_k(H.dyadic_pieces(states, horizon), "views", best, 10)
    got = {}
    for r in H.top_k_at(index, asks, "views", best, 10).collect():
        got.setdefault(r["request_id"], []).append((r["rank"], r["_id"], r["title"], r["views"]))
    st = [r.asDict() for r in states.collect()]
    for j, at in asks_rows:
        assert sorted(got.get(j, [])) == _brute(st, at, "views", best, 10), j


def test_score_states_follow_pairs(spark):
    rows_v = [(1, T0, "a", json.dumps({"_id": 1, "title": "A", "view_category": "full"}))]
    rows_l = [(2, T0 + dt.timedelta(seconds=5), "a", json.dumps({"_id": 1, "score": 4})),
              (3, T0 + dt.timedelta(seconds=9), "a", json.dumps({"_id": 1, "score": 2}))]
    v = D.decode_views(spark.createDataFrame(rows_v, RAW_LOG_SCHEMA))
    l = D.decode_likes(spark.createDataFrame(rows_l, RAW_LOG_SCHEMA))
    states = H.mean_score_states(PR.view_like_pairs(v, l)).orderBy("_a").collect()
    assert [(s["score"], s["_b"] is None) for s in states] == [(4.0, False), (3.0, True)]
