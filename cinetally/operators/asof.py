"""As-of lookups of view counts: how many views a movie had before a given instant.

Many probes (one per request, say) ask "counts of movie m with ts < at". Joining each
probe to all earlier views of its movie is quadratic for a popular movie. Instead probes
and views are merged into one timeline per movie and a running sum is read off at each
probe. To keep a hot movie out of a single task, the timeline is cut into chunks of
fixed duration: per (movie, chunk) totals are prefix-summed over the movie's chunks
(one row per chunk), and the running sum inside each chunk is added to that offset.
A task only ever holds one chunk of one movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.categories import CATEGORIES, category_flags
from cinetally.functions.timecols import MICROS, micros, seconds_of

COUNTS = ("views",) + CATEGORIES


def counts_before(views: DataFrame, probes: DataFrame, chunk: str | float = "1 minute"
                  ) -> DataFrame:
    """For each probe ``(probe_id, _id, at)``: ``views, start_only, half, full`` over the
    movie's views with ``ts < at``, and ``title`` of the one with the greatest
    ``(ts, seq)`` among them (NULL when there is none)."""
    chunk_us = int(round(seconds_of(chunk) * MICROS))
    zero = F.lit(0).cast("long")
    # Only movies that are probed matter.
    views = views.join(probes.select("_id").distinct(), "_id", "left_semi")
    events = views.select(
        "_id", F.col("ts").alias("_t"), F.lit(1).alias("_ord"), "seq", "title",
        F.lit(None).cast("long").alias("probe_id"),
        F.lit(1).cast("long").alias("views"), *category_flags(),
    ).unionByName(probes.select(
        "_id", F.col("at").alias("_t"), F.lit(0).alias("_ord"),
        F.lit(None).cast("long").alias("seq"), F.lit(None).cast("string").alias("title"),
        F.col("probe_id").cast("long").alias("probe_id"),
        *[zero.alias(c) for c in COUNTS],
    )).withColumn("_chunk", F.floor(micros("_t") / F.lit(chunk_us)))

    # Per (movie, chunk): totals and the last title. Probe-only chunks get zero rows so
    # that every probe finds its offset.
    per_chunk = events.groupBy("_id", "_chunk").agg(
        *[F.sum(c).alias(c) for c in COUNTS],
        F.max(F.when(F.col("_ord") == 1, F.struct("_t", "seq", "title"))).alias("_last"))
    before = Window.partitionBy("_id").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_id", "_chunk",
        *[F.coalesce(F.sum(c).over(before), zero).alias(f"_o_{c}") for c in COUNTS],
        F.max("_last").over(before).alias("_o_last"))

    inside = Window.partitionBy("_id", "_chunk").orderBy("_t", "_ord", "seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = events.select(
        "_id", "_chunk", "_ord", "probe_id",
        *[F.sum(c).over(inside).alias(f"_r_{c}") for c in COUNTS],
        F.max(F.when(F.col("_ord") == 1, F.struct("_t", "seq", "title"))).over(inside)
        .alias("_r_last"),
    ).where(F.col("_ord") == 0)
    return running.join(offsets, ["_id", "_chunk"], "inner").select(
        "probe_id", "_id",
        *[(F.col(f"_r_{c}") + F.col(f"_o_{c}")).alias(c) for c in COUNTS],
        F.coalesce(F.col("_r_last.title"), F.col("_o_last.title")).alias("title"))
