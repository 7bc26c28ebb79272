"""Run the continuous jobs over stored logs to the end of their input.

Each function starts the needed streaming queries with an available-now trigger in a
fresh folder under the session's checkpoint root, waits for them, and returns the
published result as a batch DataFrame. Used to check that a replayed stream ends
where the batch jobs do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.categories import CATEGORIES
from cinetally.functions.timecols import ceil_second, from_micros, micros
from cinetally.operators import leaderboards as L
from cinetally.operators.cards import COUNTER_COLUMNS, HORIZONS
from cinetally.session import new_work_dir
from cinetally.sources.logs import read_log, table_path
from cinetally.streaming import lateness as LT
from cinetally.streaming import movie_stores as S
from cinetally.streaming import upkeep as U


def replay(spark: SparkSession, data_dir: str, parts: tuple[str, ...], **options) -> S.StoreLayout:
    root = new_work_dir(spark, "movie-stores")
    S.run_movie_stores(spark, table_path(data_dir, "view_log"), table_path(data_dir, "like_log"),
                       root, parts=parts, **options)
    return S.StoreLayout(root)


def stream_ingest_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_typed(spark, replay(spark, data_dir, ("views",)), "views")


def stream_ingest_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_typed(spark, replay(spark, data_dir, ("likes",)), "likes")


def stream_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = replay(spark, data_dir, ("views", "totals"))
    return S.read_view_totals(spark, layout).select("_id", "title", "views", *CATEGORIES)


def stream_view_like_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_pairs(spark, replay(spark, data_dir, ("views", "likes", "pairs")))


def stream_score_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = replay(spark, data_dir, ("views", "likes", "pairs", "scores"))
    return S.read_score_totals(spark, layout).select("_id", "title", "score_sum", "total")


def stream_window_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.read_view_panes(spark, replay(spark, data_dir, ("views", "panes")))


def stream_hopping_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one- and five-minute window counts kept current by the continuous job."""
    return S.read_windows(spark, replay(spark, data_dir, ("views", "windows")))


def stream_movie_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = replay(spark, data_dir, ("views", "likes", "totals", "windows", "pairs", "scores"))
    return S.movie_stores_snapshot(spark, layout.root)


def _boards(best: DataFrame, worst: DataFrame, metric: str) -> DataFrame:
    return (best.select(F.lit("best").alias("board"), "rank", "_id", "title", metric)
            .unionByName(worst.select(F.lit("worst").alias("board"), "rank", "_id", "title",
                                      metric)))


def stream_view_leaderboards(spark: SparkSession, data_dir: str, k: int = L.DEFAULT_K
                             ) -> DataFrame:
    """Most and least viewed lists ranked on the published totals snapshot."""
    totals = S.read_view_totals(spark, replay(spark, data_dir, ("views", "totals")))
    return _boards(L.best_by_views(totals, k), L.worst_by_views(totals, k), "views")


def stream_score_leaderboards(spark: SparkSession, data_dir: str, k: int = L.DEFAULT_K
                              ) -> DataFrame:
    """Best and worst mean-score lists ranked on the published score totals."""
    layout = replay(spark, data_dir, ("views", "likes", "pairs", "scores"))
    means = S.read_score_totals(spark, layout).select(
        "_id", "title", (F.col("score_sum") / F.col("total")).alias("score"))
    return _boards(L.best_by_score(means, k), L.worst_by_score(means, k), "score")


def cards_from_published(totals: DataFrame, panes: DataFrame, as_of) -> DataFrame:
    """Movie cards from the published totals (all-time counts and title) and panes
    (trailing counts over ``[C - W, C)``, C the round-up of ``as_of``). Trailing counts
    fall to zero as ``as_of`` moves past the last pane, with no new records."""
    t = as_of
    c = ceil_second(t)
    aggs = []
    for horizon, width in HORIZONS:
        if width is None:
            continue
        lo = from_micros(micros(c) - F.lit(width * 1_000_000))
        inside = (F.col("pane_start") >= lo) & (F.col("pane_start") < c) & (F.col("pane_start") <= t)
        aggs += [F.sum(F.when(inside, F.col(cat)).otherwise(0)).cast("long").alias(f"{horizon}_{cat}")
                 for cat in CATEGORIES]
    recent = panes.where((F.col("pane_start") >= from_micros(micros(c) - F.lit(300_000_000)))
                         & (F.col("pane_start") < c)).groupBy("_id").agg(*aggs)
    cards = totals.join(recent, "_id", "left")
    zero = F.lit(0).cast("long")
    cols = {f"past_{cat}": F.col(cat) for cat in CATEGORIES}
    for name in COUNTER_COLUMNS:
        if not name.startswith("past_"):
            cols[name] = F.coalesce(F.col(name), zero)
    view_count = sum((F.col(c) for c in CATEGORIES[1:]), F.col(CATEGORIES[0]))
    return cards.select("_id", "title", view_count.alias("view_count"),
                        *[cols[n].alias(n) for n in COUNTER_COLUMNS])


def stream_movie_cards(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Cards served from the published tables, as of the greatest view time by default."""
    layout = replay(spark, data_dir, ("views", "totals", "panes"))
    t = as_of
    if t is None:
        t = S.read_typed(spark, layout, "views").select(F.max("ts")).scalar()
    elif not hasattr(t, "_jc"):
        t = F.lit(t).cast("timestamp")
    return cards_from_published(S.read_view_totals(spark, layout),
                                S.read_view_panes(spark, layout), t)


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tuple(read_log(spark, table_path(data_dir, name)) for name in ("view_log", "like_log"))


def maintain_movie_stores(spark: SparkSession, data_dir: str, parts: int = 3) -> DataFrame:
    """Run the continuous job on logs that are delivered in so many parts, then the upkeep job that
    adds what late records missed; returns the row per movie."""
    root = new_work_dir(spark, "movie-stores")
    views, likes = _logs(spark, data_dir)
    deliveries = LT.Deliveries(spark, parts, views=views, likes=likes)
    for number in deliveries.numbers:
        deliveries.bring(number)
        S.run_movie_stores(spark, deliveries.path("views"), deliveries.path("likes"), root)
    return U.maintain_movie_stores(spark, root)


def expire_old_windows(spark: SparkSession, data_dir: str, retention: float | str = "1 day"
                       ) -> DataFrame:
    """Run the continuous job on the view log, then remove all windows older than ``retention`` from
    the tables it published; returns those that are left."""
    layout = replay(spark, data_dir, ("views", "totals", "windows"))
    return U.expire_old_windows(spark, layout.root, retention, free=True)


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that came after a newer one, and whether the continuous windows and join still
    took it."""
    return LT.late_records(*_logs(spark, data_dir), new_work_dir(spark, "movie-stores"))


def stream_view_panes_lag(spark: SparkSession, data_dir: str, batches: int = 10,
                          lateness: str = S.DEFAULT_LATENESS) -> DataFrame:
    """Per batch of the view log, how far the watermark trails the newest record."""
    return LT.watermark_lag(_logs(spark, data_dir)[0], batches, lateness)
