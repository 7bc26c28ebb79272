"""Continuous jobs: the movie tables kept current from the two logs read as streams.

Layout under one root folder::

    views/, likes/          all records, typed or rejected (exactly-once file sink, append)
    view_totals/            per-movie totals
    view_panes/             per-second panes
    hopping_1m/, hopping_5m/  counts per window, packed (read them with read_windows)
    pairs/                  view/rating pairs (file sink, append)
    late_pairs/             pairs that the join dropped, added by the upkeep job
    score_totals/           per-movie score sums
    _checkpoints/<query>/   progress and state of every query

Ingest queries validate payloads, once per record, and drop replayed copies of a log position
(state keyed by ``seq``). Typed and rejected records go out in one write, so a stop between the
two can't lose or double any. Downstream queries read the typed records as streams. An all-time
aggregate must run in ``update`` mode while a stream-stream join only supports ``append``, so
pairs are written out by one query and summed by another. ``update`` output cannot go to a file
sink; each batch is published with ``foreachBatch`` to a table read by key (``KeyedTable``),
where a repeated batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinetally.functions.categories import category_counts
from cinetally.functions.timecols import MICROS, floor_div, micros, seconds_of
from cinetally.operators import decode as D
from cinetally.operators import panes as PN
from cinetally.plans.jobs import join_stores, without_erased
from cinetally.plans.tables import KeyedTable, make_folder
from cinetally.schemas import LIKES_SCHEMA, PAIRS_SCHEMA, REJECTED_SCHEMA, VIEWS_SCHEMA
from cinetally.session import saves_disk
from cinetally.sources.logs import read_log_stream

VIEW_TOTALS_SCHEMA = ("_id INT, title STRING, title_ts TIMESTAMP, title_seq BIGINT, "
                      "views BIGINT, start_only BIGINT, half BIGINT, full BIGINT")
PANES_SCHEMA_DDL = ("_id INT, pane_start TIMESTAMP, views BIGINT, start_only BIGINT, "
                    "half BIGINT, full BIGINT")
SCORE_TOTALS_SCHEMA = ("_id INT, title STRING, title_ts TIMESTAMP, title_seq BIGINT, "
                       "score_sum DOUBLE, total BIGINT")
WINDOW_TABLES = {60: "hopping_1m", 300: "hopping_5m"}
# Every table published per batch: its key, schema and time column.
PUBLISHED = {
    "view_totals": (["_id"], VIEW_TOTALS_SCHEMA, None),
    "view_panes": (["_id", "pane_start"], PANES_SCHEMA_DDL, "pane_start"),
    "score_totals": (["_id"], SCORE_TOTALS_SCHEMA, None),
    **{name: (["_id", "window_start"], PN.PACKED_DDL, "window_start")
       for name in WINDOW_TABLES.values()},
}
# How far back each published table reaches, if the retention job has shortened it.
RETENTION = (["name"], "name STRING, kept_from BIGINT", None)
DEFAULT_LATENESS = "1 day"
RECORDS = {
    "views": (D.validate_views, VIEWS_SCHEMA),
    "likes": (D.validate_likes, LIKES_SCHEMA),
}


@dataclass(frozen=True)
class StoreLayout:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return self.path(f"_checkpoints/{name}")

    def table(self, spark: SparkSession, name: str) -> KeyedTable:
        return KeyedTable(spark, self.path(name), *PUBLISHED[name])


def _trigger(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def _file_sink(df: DataFrame, path: str, checkpoint: str, name: str, trigger) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint).queryName(name))
    return _trigger(writer, trigger).start()


def _publishing_sink(spark: SparkSession, df: DataFrame, layout: StoreLayout, name: str, trigger,
                     then: Callable[[DataFrame, list[str], int], None] | None = None
                     ) -> StreamingQuery:
    """Publish each batch of ``df`` as table ``name``, then call ``then`` with the rows that it
    changed, their dates and its number."""
    table = layout.table(spark, name)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows, dates = table.publish(batch, batch_id)
        if then is not None:
            then(rows, dates, batch_id)
        table.fold_on_schedule(batch_id)

    writer = (df.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", layout.checkpoint(name))
              .queryName(f"{name}_{id(layout)}"))
    return _trigger(writer, trigger).start()


# Ingest

def start_ingest(spark: SparkSession, raw: DataFrame, kind: str, layout: StoreLayout,
                 trigger=None) -> StreamingQuery:
    """One query over a raw log stream. It appends each record once, typed or, with its payload
    and a reason, rejected (replayed copies of a ``seq`` are dropped with state). ``arrived`` is
    the time of the record's batch. Records of viewer accounts that ``screen_viewers`` names for
    this folder are dropped first."""
    if kind not in RECORDS:
        raise ValueError("kind must be 'views' or 'likes'")
    validate, schema = RECORDS[kind]
    rows = validate(without_erased(spark, raw, layout.root)).select(
        *schema.names, F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason",
        F.current_timestamp().alias("arrived"), F.col("reason").isNull().alias("accepted"))
    writer = (rows.dropDuplicates(["seq"]).writeStream.format("parquet").outputMode("append")
              .partitionBy("accepted").option("path", layout.path(kind))
              .option("checkpointLocation", layout.checkpoint(kind))
              .queryName(f"ingest_{kind}_{id(layout)}"))
    return _trigger(writer, trigger).start()


def _record_schema(kind: str) -> T.StructType:
    return T.StructType([*RECORDS[kind][1], T.StructField("value", T.StringType()),
                         T.StructField("reason", T.StringType()),
                         T.StructField("arrived", T.TimestampType())])


def typed_stream(spark: SparkSession, layout: StoreLayout, kind: str) -> DataFrame:
    rows = spark.readStream.schema(_record_schema(kind)).parquet(layout.path(kind))
    return rows.where("reason is null").select(RECORDS[kind][1].names)


def read_records(spark: SparkSession, layout: StoreLayout, kind: str) -> DataFrame:
    """All records, typed and rejected, told apart by ``accepted``."""
    schema = _record_schema(kind).add("accepted", "boolean")
    return spark.read.schema(schema).parquet(layout.path(kind))


def read_typed(spark: SparkSession, layout: StoreLayout, kind: str) -> DataFrame:
    return read_records(spark, layout, kind).where("accepted").select(RECORDS[kind][1].names)


def read_rejected(spark: SparkSession, layout: StoreLayout, kind: str) -> DataFrame:
    return read_records(spark, layout, kind).where("not accepted").select(REJECTED_SCHEMA.names)


# Totals, panes, pairs, scores

def start_view_totals(spark: SparkSession, layout: StoreLayout, trigger=None) -> StreamingQuery:
    """All-time view and category totals per movie, no expiry: any lateness counts."""
    views = typed_stream(spark, layout, "views")
    totals = views.groupBy("_id").agg(
        F.max(F.struct("ts", "seq", "title")).alias("_last"),
        F.count(F.lit(1)).alias("views"), *category_counts())
    rows = totals.select("_id", F.col("_last.title").alias("title"),
                         F.col("_last.ts").alias("title_ts"),
                         F.col("_last.seq").alias("title_seq"),
                         "views", "start_only", "half", "full")
    return _publishing_sink(spark, rows, layout, "view_totals", trigger)


def kept_from(spark: SparkSession, layout: StoreLayout) -> int | None:
    """The first window start that the retention job has left, in microseconds."""
    row = KeyedTable(spark, layout.path("_retention"), *RETENTION).read().first()
    return row and row.kept_from


def windows_around(panes: KeyedTable, changed: DataFrame, dates: list[str], size: int,
                   since: int | None = None) -> DataFrame:
    """The packed windows of ``size`` seconds around changed panes of these dates, from all panes,
    without rows whose windows all begin before ``since`` (microseconds)."""
    near = {str(date.fromisoformat(d) + timedelta(days=n)) for d in dates for n in (-1, 0, 1)}
    return not_expired(PN.packed_windows_near(panes.read(near), changed, size), since)


def not_expired(packed: DataFrame, since: int | None) -> DataFrame:
    """Rows of a window table with windows that begin at ``since`` (microseconds) or later."""
    return packed if since is None else packed.where(
        micros("window_start") > since - PN.PACK_S * MICROS)


def start_view_panes(spark: SparkSession, layout: StoreLayout, lateness=DEFAULT_LATENESS,
                     trigger=None, windows: bool = False) -> StreamingQuery:
    """Per-second category counts. Panes whose second is more than ``lateness`` behind
    the newest record are closed and their state dropped; until then every batch
    publishes the panes it changed. With ``windows``, it also publishes the one- and
    five-minute windows around them, so open windows can be read at any time. Windows that the
    retention job has removed do not come back."""
    views = typed_stream(spark, layout, "views").withWatermark("ts", lateness)
    panes = views.groupBy("_id", F.window("ts", "1 second").alias("_w")).agg(
        F.count(F.lit(1)).alias("views"), *category_counts())
    rows = panes.select("_id", F.col("_w.start").alias("pane_start"), "views",
                        "start_only", "half", "full")
    published = layout.table(spark, "view_panes")
    tables = {size: layout.table(spark, name) for size, name in WINDOW_TABLES.items()}
    since = kept_from(spark, layout)

    def publish_windows(changed: DataFrame, dates: list[str], batch_id: int) -> None:
        for size, table in tables.items():
            if dates:
                table.publish(windows_around(published, changed, dates, size, since), batch_id)
            table.fold_on_schedule(batch_id)

    return _publishing_sink(spark, rows, layout, "view_panes", trigger,
                            publish_windows if windows else None)


def start_view_like_pairs(spark: SparkSession, layout: StoreLayout, gap=30.0,
                          lateness=DEFAULT_LATENESS, trigger=None) -> StreamingQuery:
    """Ratings joined to views of the same key within ``gap``, either side first.

    Both sides carry a watermark of ``lateness``, which bounds the join state. As in
    the batch join, time buckets one ``gap`` wide are part of the join key (likes
    replicated to three buckets), so a busy shared key does not pile up in one state
    group.
    """
    gap_us = int(round(seconds_of(gap) * MICROS))
    width = max(gap_us, 1)
    # The join drops records at the watermark itself; those are still on time.
    lateness = f"{lateness} 1 millisecond"
    v = (typed_stream(spark, layout, "views").withWatermark("ts", lateness)
         .where(F.col("key").isNotNull())
         .select(F.col("key").alias("v_key"), F.col("seq").alias("view_seq"),
                 F.col("ts").alias("view_ts"), "_id", "title",
                 floor_div(micros("ts"), width).alias("v_bucket")))
    lb = floor_div(micros("ts"), width)
    l = (typed_stream(spark, layout, "likes").withWatermark("ts", lateness)
         .where(F.col("key").isNotNull())
         .select(F.col("key").alias("l_key"), F.col("seq").alias("like_seq"),
                 F.col("ts").alias("like_ts"), "score",
                 F.explode(F.array(lb - 1, lb, lb + 1)).alias("l_bucket")))
    gap_expr = F.expr(f"INTERVAL {gap_us} MICROSECONDS")
    cond = ((F.col("v_key") == F.col("l_key")) & (F.col("v_bucket") == F.col("l_bucket"))
            & (F.col("like_ts") >= F.col("view_ts") - gap_expr)
            & (F.col("like_ts") <= F.col("view_ts") + gap_expr))
    pairs = v.join(l, cond, "inner").select(
        "view_seq", "like_seq", "view_ts", "like_ts", "_id", "title", "score")
    return _file_sink(pairs, layout.path("pairs"), layout.checkpoint("pairs"),
                      f"pairs_{id(layout)}", trigger)


def read_pairs(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    # One by one, as Spark knows the files of a streamed table from its log.
    joined, late = (spark.read.schema(PAIRS_SCHEMA).parquet(layout.path(name))
                    for name in ("pairs", "late_pairs"))
    return joined.union(late)


def start_score_totals(spark: SparkSession, layout: StoreLayout, trigger=None) -> StreamingQuery:
    """Score sums and pair counts per movie over the pairs written by the join, and over those
    that it dropped and the upkeep job added."""
    joined, late = (spark.readStream.schema(PAIRS_SCHEMA).parquet(layout.path(name))
                    for name in ("pairs", "late_pairs"))
    pairs = joined.union(late)
    totals = pairs.groupBy("_id").agg(
        F.max(F.struct("view_ts", "view_seq", "title")).alias("_last"),
        F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("total"))
    rows = totals.select("_id", F.col("_last.title").alias("title"),
                         F.col("_last.view_ts").alias("title_ts"),
                         F.col("_last.view_seq").alias("title_seq"), "score_sum", "total")
    return _publishing_sink(spark, rows, layout, "score_totals", trigger)


# Readers of the published tables

def read_view_totals(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    return layout.table(spark, "view_totals").read()


def read_view_panes(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    return layout.table(spark, "view_panes").read()


def read_score_totals(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    return layout.table(spark, "score_totals").read()


def read_windows(spark: SparkSession, layout: StoreLayout) -> DataFrame:
    """The published windows of both sizes, told apart by ``window_seconds``."""
    one, five = (PN.unpacked_windows(layout.table(spark, name).read(), size).select(
        F.lit(size).alias("window_seconds"), "*") for size, name in WINDOW_TABLES.items())
    windows, since = one.unionByName(five), kept_from(spark, layout)
    return windows if since is None else windows.where(micros("window_start") >= since)


# One entry point

def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


@saves_disk
def run_movie_stores(spark: SparkSession, view_log_path: str, like_log_path: str, root: str,
                     gap=30.0, lateness=DEFAULT_LATENESS, trigger: str | None = None,
                     max_files_per_trigger: int | None = None,
                     parts: tuple[str, ...] = ("views", "likes", "totals", "panes",
                                               "windows", "pairs", "scores")) -> list[StreamingQuery]:
    """Start every continuous query that keeps the movie tables current.

    With ``trigger`` None (available-now) the stages run to the end of the input in
    dependency order (ingest, then totals/panes/pairs, then scores) and nothing is left
    running; with a processing-time trigger such as ``"10 seconds"`` all queries are
    started together and returned. Restarting on the same ``root`` resumes from the
    checkpoints without loss or double counting.
    """
    layout = StoreLayout(root)
    staged = trigger in (None, "availableNow", "once")
    started: list[StreamingQuery] = []

    def stage(qs: list[StreamingQuery]) -> None:
        started.extend(qs)
        if staged:
            _await(qs)

    for name in ("views", "likes", "pairs", "late_pairs"):  # a stream needs its folder to begin
        make_folder(spark, layout.path(name))
    logs = {"views": view_log_path, "likes": like_log_path}
    stage([start_ingest(spark, read_log_stream(spark, path, max_files_per_trigger), kind, layout,
                        trigger) for kind, path in logs.items() if kind in parts])
    second = []
    if "totals" in parts:
        second.append(start_view_totals(spark, layout, trigger))
    if "panes" in parts or "windows" in parts:
        second.append(start_view_panes(spark, layout, lateness, trigger, "windows" in parts))
    if "pairs" in parts:
        second.append(start_view_like_pairs(spark, layout, gap, lateness, trigger))
    stage(second)
    if "scores" in parts:
        stage([start_score_totals(spark, layout, trigger)])
    return started


def movie_stores_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The build_movie_stores row per movie, from the published tables."""
    layout = StoreLayout(root)
    totals = read_view_totals(spark, layout)
    return join_stores(totals.select("_id", "title", "views"),
                       totals.select("_id", "title", "start_only", "half", "full"),
                       read_score_totals(spark, layout).select("_id", "title", "score_sum",
                                                               "total"))


def fold_published(spark: SparkSession, root: str) -> None:
    """Merge the changed rows of all published tables now, so that readers scan less."""
    layout = StoreLayout(root)
    for name in PUBLISHED:
        layout.table(spark, name).fold()
