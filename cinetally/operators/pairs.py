"""The time-bounded join of ratings to views, and the score aggregates over its pairs.

A like pairs with every view of the same record key whose time is at most ``gap``
away (both bounds included). The like's own ``_id`` is ignored: a pair credits the
viewed movie. Null keys never match.

Plan: a plain equi-join on ``key`` followed by a time filter is quadratic per key, and a
shared kiosk account holds a large share of all records. Time is therefore cut into
buckets one ``gap`` wide and added to the equi-join keys: a view in bucket b can only
pair with likes in buckets b-1, b, b+1, so each like is replicated to those three
buckets (likes are the smaller side). Every pair is found exactly once, and a hot key
is split into as many join groups as it has active buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.timecols import MICROS, floor_div, micros, seconds_of
from cinetally.operators.decode import DECODED_LIKES_SQL as _LIKES
from cinetally.operators.decode import DECODED_VIEWS_SQL as _VIEWS

DEFAULT_GAP = 30.0


def view_like_pairs(views: DataFrame, likes: DataFrame, gap: float | str = DEFAULT_GAP,
                    on: str = "key", view_columns: tuple[str, ...] = ("_id", "title"),
                    like_columns: tuple[str, ...] = ("score",)) -> DataFrame:
    """``view_seq, like_seq, view_ts, like_ts, _id, title, score``, one row per pair. After the
    times come ``view_columns`` and ``like_columns``, whose names must differ."""
    gap_us = int(round(seconds_of(gap) * MICROS))
    width = max(gap_us, 1)
    v = (views.where(F.col(on).isNotNull())
         .select(F.col(on).alias("_jk"), F.col("seq").alias("view_seq"),
                 F.col("ts").alias("view_ts"), *view_columns,
                 floor_div(micros("ts"), width).alias("_bucket")))
    lb = floor_div(micros("ts"), width)
    l = (likes.where(F.col(on).isNotNull())
         .select(F.col(on).alias("_jk"), F.col("seq").alias("like_seq"),
                 F.col("ts").alias("like_ts"), *like_columns,
                 F.explode(F.array(lb - 1, lb, lb + 1)).alias("_bucket")))
    close = F.abs(micros("view_ts") - micros("like_ts")) <= F.lit(gap_us)
    return (v.join(l, ["_jk", "_bucket"], "inner").where(close)
            .select("view_seq", "like_seq", "view_ts", "like_ts", *view_columns, *like_columns))


def score_totals(pairs: DataFrame) -> DataFrame:
    """``_id, title, score_sum, total`` per viewed movie with at least one pair.

    The title is that of the pair whose view has the greatest ``(view_ts, view_seq)``.
    """
    return (pairs.groupBy("_id")
            .agg(F.max(F.struct("view_ts", "view_seq", "title")).alias("_last"),
                 F.sum("score").alias("score_sum"),
                 F.count(F.lit(1)).alias("total"))
            .select("_id", F.col("_last.title").alias("title"), "score_sum", "total"))


def mean_scores(score_totals_df: DataFrame) -> DataFrame:
    """``_id, title, score, total`` with score = score_sum / total, not rounded."""
    return score_totals_df.select(
        "_id", "title", (F.col("score_sum") / F.col("total")).alias("score"), "total")


def running_mean_score(pairs: DataFrame, chunk: str | float = "1 minute") -> DataFrame:
    """Each movie's mean score after every pair, pairs ordered by
    ``(pair_ts, view_seq, like_seq)`` with ``pair_ts`` the later of the two times.

    A running sum partitioned only by ``_id`` would put a hot movie into one task.
    Instead the timeline is cut into chunks: per (movie, chunk) sums are prefix-summed
    over the movie's chunks (a few rows per movie), and the running sum inside each
    chunk is added to that offset. Only one chunk of one movie is ever in one task.
    """
    chunk_us = int(round(seconds_of(chunk) * MICROS))
    p = pairs.select(
        "view_seq", "like_seq", "_id", "score",
        F.greatest("view_ts", "like_ts").alias("pair_ts"),
    ).withColumn("_chunk", F.floor(micros("pair_ts") / F.lit(chunk_us)))
    per_chunk = p.groupBy("_id", "_chunk").agg(F.sum("score").alias("_s"),
                                               F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_id", "_chunk",
        F.coalesce(F.sum("_s").over(before), F.lit(0.0)).alias("_s0"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n0"))
    inside = Window.partitionBy("_id", "_chunk").orderBy("pair_ts", "view_seq", "like_seq") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = p.select("view_seq", "like_seq", "_id", "pair_ts", "_chunk",
                       F.sum("score").over(inside).alias("_s1"),
                       F.count(F.lit(1)).over(inside).alias("_n1"))
    return (running.join(offsets, ["_id", "_chunk"], "inner")
            .select("view_seq", "like_seq", "_id", "pair_ts",
                    ((F.col("_s0") + F.col("_s1")) / (F.col("_n0") + F.col("_n1")))
                    .alias("running_mean")))


# Reference SQL (DuckDB): the plain interval join and its aggregates.
PAIRS_SQL = f"""
SELECT v.seq AS view_seq, l.seq AS like_seq, v.ts AS view_ts, l.ts AS like_ts,
       v._id, v.title, l.score
FROM ({_VIEWS}) v JOIN ({_LIKES}) l
  ON v.key = l.key AND abs(epoch_us(v.ts) - epoch_us(l.ts)) <= 30000000
"""
SCORE_TOTALS_SQL = f"""
SELECT _id, arg_max(title, struct_pack(t := view_ts, s := view_seq)) AS title,
       sum(score) AS score_sum, count(*) AS total
FROM ({PAIRS_SQL}) GROUP BY _id
"""
MEAN_SCORES_SQL = f"""
SELECT _id, title, score_sum / total AS score, total FROM ({SCORE_TOTALS_SQL})
"""
DISTINCT_SCORED_MOVIES_SQL = f"SELECT DISTINCT _id FROM ({PAIRS_SQL})"
RUNNING_MEAN_SCORE_SQL = f"""
SELECT view_seq, like_seq, _id, greatest(view_ts, like_ts) AS pair_ts,
       avg(score) OVER (PARTITION BY _id ORDER BY greatest(view_ts, like_ts), view_seq, like_seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mean
FROM ({PAIRS_SQL})
"""
