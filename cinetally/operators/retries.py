"""How far records that producers sent more than once distort the movies' figures.

A producer that gets no answer sends its record again, under a new ``seq``. Both records count. Sends of
one event have equal times, keys and payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.operators import decode as D
from cinetally.operators import pairs as PR


def events(validated: DataFrame, *columns: str) -> DataFrame:
    """Accepted records, one row per event: ``seq`` of the first send, ``ts``, ``key``, ``columns``
    and ``sends``. Replayed copies of a ``seq`` are one send.

    Payloads are compared by their SHA-256, as some are very long."""
    payload = F.sha2("value", 256).alias("payload")
    return (validated.where("reason is null").select("seq", "ts", "key", *columns, payload)
            .groupBy("ts", "key", *columns, "payload")
            .agg(F.min("seq").alias("seq"), F.count_distinct("seq").alias("sends"))
            .drop("payload"))


def retry_impact(view_events: DataFrame, like_events: DataFrame, gap: float | str = PR.DEFAULT_GAP
                 ) -> DataFrame:
    """Movies whose figures change if each event counts once: ``_id, views, views_once, total,
    total_once, score, score_once``.

    ``views``, ``total`` (of view and rating pairs) and ``score`` (their mean) count every send. Events
    are joined once; a pair of events stands for the product of their sends.
    """
    views = view_events.groupBy("_id").agg(F.sum("sends").alias("views"),
                                           F.count(F.lit(1)).alias("views_once"))
    pairs = PR.view_like_pairs(view_events.withColumnRenamed("sends", "view_sends"),
                               like_events.withColumnRenamed("sends", "like_sends"), gap,
                               view_columns=("_id", "view_sends"), like_columns=("score", "like_sends"))
    weight = F.col("view_sends") * F.col("like_sends")
    scores = pairs.groupBy("_id").agg(
        F.sum(weight).alias("total"), F.count(F.lit(1)).alias("total_once"),
        (F.sum(F.col("score") * weight) / F.sum(weight)).alias("score"),
        F.avg("score").alias("score_once"))
    none = F.lit(0).cast("long")
    return (views.join(scores, "_id", "left")
            .select("_id", "views", "views_once", F.coalesce("total", none).alias("total"),
                    F.coalesce("total_once", none).alias("total_once"), "score", "score_once")
            .where("views != views_once or total != total_once"))


# Reference SQL (DuckDB): the figures with and without all records that repeat an earlier one.
def _firsts(validated: str, columns: str) -> str:
    return f"""
SELECT seq, ts, key, {columns},
       row_number() OVER (PARTITION BY ts, key, value ORDER BY seq) = 1 AS original
FROM ({validated}) WHERE ok"""


RETRY_IMPACT_SQL = f"""
WITH v AS ({_firsts(D.VALIDATED_VIEWS_SQL, "_id")}), l AS ({_firsts(D.VALIDATED_LIKES_SQL, "score")}),
p AS (SELECT v._id, l.score, v.original AND l.original AS original FROM v JOIN l
      ON v.key = l.key AND abs(epoch_us(v.ts) - epoch_us(l.ts)) <= 30000000)
SELECT * FROM (
  SELECT _id, count(*) AS views, count(*) FILTER (WHERE original) AS views_once FROM v GROUP BY _id)
JOIN (
  SELECT v._id, count(p._id) AS total, count(p._id) FILTER (WHERE p.original) AS total_once,
         avg(p.score) AS score, avg(p.score) FILTER (WHERE p.original) AS score_once
  FROM (SELECT DISTINCT _id FROM v) v LEFT JOIN p ON p._id = v._id GROUP BY v._id) USING (_id)
WHERE views <> views_once OR total <> total_once
"""
