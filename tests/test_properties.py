"""Laws that hold whatever the data: alternative plans agree, horizons nest, results
do not depend on partitioning. Inputs are built by the tests (made up)."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from cinetally.functions.categories import category_counts
from cinetally.operators import decode as D
from cinetally.operators import pairs as PR
from cinetally.operators import panes as PN
from cinetally.schemas import RAW_LOG_SCHEMA

T0 = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
CATS = ["start_only", "half", "full", "trailer", "HALF", " half"]


def _random_logs(spark, seed=7, n_views=600, n_likes=300):
    rnd = random.Random(seed)
    keys = ["a", "b", "kiosk", "A", "a ", None]
    views, likes = [], []
    for i in range(n_views):
        ms = rnd.randint(0, 900_000)
        movie = rnd.choice([1, 1, 1, 2, 3, 4, 5])
        views.append((i, T0 + dt.timedelta(milliseconds=ms), rnd.choice(keys),
                      json.dumps({"_id": movie, "title": f"M{movie}-{rnd.randint(0, 2)}",
                                  "view_category": rnd.choice(CATS)})))
    for i in range(n_likes):
        ms = rnd.randint(0, 900_000)
        likes.append((10_000 + i, T0 + dt.timedelta(milliseconds=ms), rnd.choice(keys),
                      json.dumps({"_id": rnd.randint(1, 5), "score": rnd.randint(0, 10) / 2})))
    return (D.decode_views(spark.createDataFrame(views, RAW_LOG_SCHEMA)),
            D.decode_likes(spark.createDataFrame(likes, RAW_LOG_SCHEMA)))


@pytest.fixture(scope="module")
def logs(spark):
    v, l = _random_logs(spark)
    return v.cache(), l.cache()


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


@pytest.mark.parametrize("size", [60, 300])
def test_panes_equal_spark_window(logs, size):
    views, _ = logs
    cols = ["_id", "window_start", "window_end", "start_only", "half", "full"]
    direct = views.groupBy("_id", F.window("ts", f"{size} seconds", "1 second").alias("w")) \
        .agg(*category_counts()).select("_id", F.col("w.start").alias("window_start"),
                                         F.col("w.end").alias("window_end"),
                                         "start_only", "half", "full")
    assert _set(PN.hopping_windows(views, size), cols) == _set(direct, cols)
    spread = PN._windows_by_spreading(PN.view_panes(views), size, 1, PN.COUNTS)
    runs = PN._windows_by_runs(PN.view_panes(views), size, PN.COUNTS, "1 minute")
    assert _set(spread, ["_id", "_s", *PN.COUNTS]) == _set(runs, ["_id", "_s", *PN.COUNTS])


def test_bucketed_join_equals_plain_join(logs):
    views, likes = logs
    cols = ["view_seq", "like_seq"]
    plain = views.alias("v").join(
        likes.alias("l"),
        (F.col("v.key") == F.col("l.key"))
        & (F.abs(F.unix_micros("v.ts") - F.unix_micros("l.ts")) <= 30_000_000)) \
        .select(F.col("v.seq").alias("view_seq"), F.col("l.seq").alias("like_seq"))
    assert _set(PR.view_like_pairs(views, likes), cols) == _set(plain, cols)


def test_running_mean_ends_at_mean_score(logs):
    views, likes = logs
    pairs = PR.view_like_pairs(views, likes)
    means = {r["_id"]: r["score"] for r in PR.mean_scores(PR.score_totals(pairs)).collect()}
    running = PR.running_mean_score(pairs, chunk="1 minute").orderBy(
        "pair_ts", "view_seq", "like_seq").collect()
    last = {}
    for r in running:
        last[r["_id"]] = r["running_mean"]
    assert last == pytest.approx(means)


@pytest.mark.parametrize("size,trailing", [(60, PN.last_minute), (300, PN.last_five_minutes)])
def test_trailing_counts_equal_oldest_window_in_range(logs, size, trailing):
    """The trailing count as of T is the oldest window starting in [T - W, T], when
    that window holds views (it starts at C - W and covers [C - W, C))."""
    views, _ = logs
    as_of = F.lit("2026-02-02 00:09:30.250").cast("timestamp")
    # Windows over the views up to T, as a card reads them.
    windows = PN.window_range(views.where(F.col("ts") <= as_of), size, as_of)
    oldest = windows.where(F.col("window_start") == F.lit("2026-02-02 00:04:31" if size == 300
                                                          else "2026-02-02 00:08:31")
                           .cast("timestamp"))
    cols = ["_id", "start_only", "half", "full"]
    got = _set(trailing(views, as_of).join(oldest.select("_id"), "_id", "left_semi"), cols)
    assert got == _set(oldest, cols)
