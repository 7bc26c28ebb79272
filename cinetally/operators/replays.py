"""Log positions written more than once by a restarted sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replayed_positions(log: DataFrame, log_name: str) -> DataFrame:
    """``log, seq, copies`` for every ``seq`` stored in more than one row.

    Producer retries (same content, new ``seq``) are different records and do not
    appear. The count is a hash aggregate on ``seq`` with map-side partial counts.
    """
    return (log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(log_name).alias("log"), "seq", "copies"))


def replayed_records(view_log: DataFrame, like_log: DataFrame) -> DataFrame:
    return replayed_positions(view_log, "view_log").unionByName(
        replayed_positions(like_log, "like_log"))


# Reference SQL (DuckDB) for the same report.
REPLAYED_RECORDS_SQL = """
SELECT 'view_log' AS log, seq, count(*) AS copies FROM view_log GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'like_log' AS log, seq, count(*) AS copies FROM like_log GROUP BY seq HAVING count(*) > 1
"""
