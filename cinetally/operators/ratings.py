"""Where each rating counts: how many views it pairs with, and how far the nearest view is.

The nearest view may be any time away, so it needs every view of the key, not just those within the
join's gap. A shared account holds too many records to sort them in one task. Time is therefore cut
into chunks: views are searched within a rating's own chunk, and the other chunks of its key are
summed up by their first and last view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.timecols import MICROS, floor_div, micros, seconds_of
from cinetally.operators import pairs as PR
from cinetally.operators.decode import DECODED_LIKES_SQL as _LIKES
from cinetally.operators.decode import DECODED_VIEWS_SQL as _VIEWS


def nearest_views(views: DataFrame, likes: DataFrame, chunk: str | float = "1 minute") -> DataFrame:
    """``like_seq, nearest_view_us``: the time between each like and the nearest view of its key, in
    microseconds. Likes without a key, or whose key has no view, have no row."""
    width = int(round(seconds_of(chunk) * MICROS))
    no_seq, no_view = F.lit(None).cast("long"), F.lit(None).cast("long")
    rows = (views.select("key", no_seq.alias("like_seq"), micros("ts").alias("at"),
                         micros("ts").alias("view_at"))
            .union(likes.select("key", "seq", micros("ts"), no_view))
            .where("key is not null").withColumn("chunk", floor_div(F.col("at"), width)))
    inside = Window.partitionBy("key", "chunk")
    chunks = Window.partitionBy("key")
    ends = rows.groupBy("key", "chunk").agg(F.min("view_at").alias("first"),
                                            F.max("view_at").alias("last"))
    # Both frames run up to the current row, which takes one pass over a chunk each.
    outside = ends.select(
        "key", "chunk",
        F.max("last").over(chunks.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
        .alias("before"),
        F.min("first").over(chunks.orderBy(F.desc("chunk"))
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("after"))
    near = rows.select("key", "chunk", "like_seq", "at",
                       F.max("view_at").over(inside.orderBy("at")).alias("own_before"),
                       F.min("view_at").over(inside.orderBy(F.desc("at"))).alias("own_after"))
    gap = F.least(F.col("at") - F.coalesce("own_before", "before"),
                  F.coalesce("own_after", "after") - F.col("at"))
    return (near.where("like_seq is not null").join(outside, ["key", "chunk"])
            .select("like_seq", gap.alias("nearest_view_us")).where("nearest_view_us is not null"))


def explain_ratings(views: DataFrame, likes: DataFrame, gap: float | str = PR.DEFAULT_GAP
                    ) -> DataFrame:
    """``like_seq, key, _id, score, pairs, own_pairs, nearest_view_us``, one row per like.

    ``_id`` is the movie rated. ``pairs`` counts the views that the like is matched with, and ``own_pairs`` those of the rated
    movie; the others credit another movie. ``nearest_view_us`` is NULL if the key has no view.
    """
    matched = PR.view_like_pairs(views, likes.withColumn("rated", F.col("_id")), gap,
                                 view_columns=("_id",), like_columns=("rated",))
    counts = matched.groupBy("like_seq").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("_id") == F.col("rated")).alias("own_pairs"))
    none = F.lit(0).cast("long")
    return (likes.withColumnRenamed("seq", "like_seq").join(counts, "like_seq", "left")
            .join(nearest_views(views, likes), "like_seq", "left")
            .select("like_seq", "key", "_id", "score", F.coalesce("pairs", none).alias("pairs"),
                    F.coalesce("own_pairs", none).alias("own_pairs"), "nearest_view_us"))


# Reference SQL (DuckDB): every like against all views of its key.
EXPLAINED_RATINGS_SQL = f"""
SELECT l.seq AS like_seq, l.key, l._id, l.score,
       count(v.seq) FILTER (WHERE abs(epoch_us(v.ts) - epoch_us(l.ts)) <= 30000000) AS pairs,
       count(v.seq) FILTER (WHERE abs(epoch_us(v.ts) - epoch_us(l.ts)) <= 30000000
                            AND v._id = l._id) AS own_pairs,
       min(abs(epoch_us(v.ts) - epoch_us(l.ts))) AS nearest_view_us
FROM ({_LIKES}) l LEFT JOIN ({_VIEWS}) v ON v.key = l.key
GROUP BY ALL
"""
