"""Small hand-built inputs shared by the tests.

All rows are made up for the tests. Times are milliseconds after 2024-01-01T00:00:00Z.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
AS_OF_MS = 600_500


def at(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


# (seq, key, ms, _id, title, view_category)
VIEWS = [
    (1, "d", 50_000, 4, "Delta", "full"),
    (2, "a", 100_000, 1, "Alpha", "full"),
    (3, "b", 200_000, 2, "Beta", "half"),
    (4, "a", 300_999, 1, "Alpha", "start_only"),
    (5, "a", 301_000, 1, "Alpha", "half"),
    (6, None, 400_000, 3, "Gamma", "full"),
    (7, "a", 540_999, 1, "Alpha", "full"),
    (8, "a", 541_000, 1, "Alpha II", "start_only"),
    (9, "b", 590_000, 2, "Beta", "trailer"),
]

# (seq, key, ms, _id, score)
LIKES = [
    (1, "d", 50_000, 4, 4.0),
    (2, "a", 70_000, 1, 5.0),
    (3, "a", 130_000, 1, 4.0),
    (4, "a", 130_001, 1, 0.0),
    (5, "b", 210_000, 99, 1.0),
    (6, "a", 310_000, 1, 4.5),
    (7, None, 400_000, 3, 3.0),
]


def view_log_rows(rows=VIEWS):
    return [(seq, at(ms), key, json.dumps({"_id": i, "title": t, "view_category": c}))
            for seq, key, ms, i, t, c in rows]


def like_log_rows(rows=LIKES):
    return [(seq, at(ms), key, json.dumps({"_id": i, "score": s}))
            for seq, key, ms, i, s in rows]


def log_df(spark: SparkSession, rows):
    from cinetally.schemas import RAW_LOG_SCHEMA

    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


def view_log(spark: SparkSession, rows=VIEWS):
    return log_df(spark, view_log_rows(rows))


def like_log(spark: SparkSession, rows=LIKES):
    return log_df(spark, like_log_rows(rows))
