"""Batch jobs that write the published movie tables.

* ``ingest``: validate one log, write typed records and the quarantine.
* ``build_movie_stores``: from both raw logs, write the five tables the read API
  serves (view totals, category totals, score totals, one- and five-minute windows).
* ``publish_window_panes``: per-second panes, partitioned by UTC date and hour.
* ``erase_viewers``: all of these tables again, without given viewer accounts.
* ``screen_viewers``: name accounts whose records no later ingest into a folder may take.
* ``upsert_view_totals`` / ``upsert_score_totals``: merge a new batch of records into
  a published totals table, exactly once per record.

Intermediate results are written and read back rather than recomputed, which also cuts
the lineage: a lost executor never forces a re-parse of the raw logs.
"""

from __future__ import annotations

import math
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.timecols import seconds_of
from cinetally.operators import decode as D
from cinetally.operators import pairs as PR
from cinetally.operators import panes as PN
from cinetally.operators import totals as TT
from cinetally.operators.pairs import SCORE_TOTALS_SQL
from cinetally.operators.totals import MOVIE_VIEW_TOTALS_SQL
from cinetally.plans import tables
from cinetally.plans.tables import KeyedTable
from cinetally.schemas import LIKES_DDL, LIKES_SCHEMA, PANES_DDL, PANES_SCHEMA, REJECTED_SCHEMA, \
    VIEWS_DDL, VIEWS_SCHEMA
from cinetally.session import saves_disk, scratch_dir

STORE_TABLES = ("view_totals", "category_totals", "score_totals", "hopping_1m", "hopping_5m")


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


@saves_disk
def ingest(spark: SparkSession, log: DataFrame, kind: str, out_root: str,
           fail_fast: bool = False) -> DataFrame:
    """Validate a raw log (``kind`` 'views' or 'likes'); write the typed records to
    ``<out_root>/<kind>`` and rejected ones with reasons to ``<out_root>/<kind>_rejected``.

    Both tables are rewritten as a whole, so a rerun or a rerun after a stop leaves each
    record once in exactly one of them. Records of viewer accounts that were erased from this
    folder are dropped first. With ``fail_fast`` the job stops at the first rejected record
    instead. Returns the typed table as written.
    """
    if kind == "views":
        validate, accept, schema = D.validate_views, D.accepted_views, VIEWS_SCHEMA
    elif kind == "likes":
        validate, accept, schema = D.validate_likes, D.accepted_likes, LIKES_SCHEMA
    else:
        raise ValueError("kind must be 'views' or 'likes'")
    validated = validate(without_erased(spark, log, out_root))
    if fail_fast:
        validated = D.assert_no_rejects(validated)
    # Parse and de-duplicate once: every record goes to one staging table (the raw
    # payload is kept for rejected records only), then the two tables are projections.
    staging = scratch_dir(spark, "validated")
    (validated.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
     .distinct().write.parquet(_path(staging, kind)))
    staged = spark.read.parquet(_path(staging, kind))
    typed_path, rejected_path = _path(out_root, kind), _path(out_root, f"{kind}_rejected")
    accept(staged).write.mode("overwrite").parquet(typed_path)
    D.rejected(staged).write.mode("overwrite").parquet(rejected_path)
    tables.remove_scratch(spark, staging)
    return spark.read.schema(schema).parquet(typed_path)


def read_quarantine(spark: SparkSession, out_root: str, kind: str) -> DataFrame:
    """Rejected records, without those that were taken back: they are in the typed table."""
    typed = spark.read.schema("seq BIGINT").parquet(_path(out_root, kind))
    return (spark.read.schema(REJECTED_SCHEMA).parquet(_path(out_root, f"{kind}_rejected"))
            .join(typed, "seq", "left_anti"))


def read_records(spark: SparkSession, out_root: str) -> DataFrame:
    """``log, seq, ts, key, accepted`` of every ingested record, typed or in quarantine."""
    rows = None
    for kind, log in (("views", "view_log"), ("likes", "like_log")):
        typed = spark.read.schema(REJECTED_SCHEMA).parquet(_path(out_root, kind))
        for part, accepted in ((typed, True), (read_quarantine(spark, out_root, kind), False)):
            part = part.select(F.lit(log).alias("log"), "seq", "ts", "key",
                               F.lit(accepted).alias("accepted"))
            rows = part if rows is None else rows.union(part)
    return rows


def build_movie_stores(spark: SparkSession, view_log: DataFrame, like_log: DataFrame,
                       out_root: str) -> DataFrame:
    """Write the five movie tables and the quarantines under ``out_root``; return one
    row per viewed movie: ``_id, title, views, start_only, half, full, score_sum, total``
    (``score_sum`` NULL and ``total`` 0 without pairs). A rerun replaces every table."""
    views = ingest(spark, view_log, "views", out_root)
    likes = ingest(spark, like_log, "likes", out_root)
    return publish_movie_stores(spark, views, likes, out_root)


@saves_disk
def publish_movie_stores(spark: SparkSession, views: DataFrame, likes: DataFrame,
                         out_root: str) -> DataFrame:
    """Write the five movie tables from typed records; returns what they hold per movie."""
    # One aggregate feeds both totals tables: it is written once (one row per movie)
    # and the two tables are projections of it.
    staged = _path(out_root, "_staging/movie_totals")
    TT.movie_totals(views).write.mode("overwrite").parquet(staged)
    totals = spark.read.parquet(staged)
    totals.select("_id", "title", "views").write.mode("overwrite").parquet(
        _path(out_root, "view_totals"))
    totals.select("_id", "title", "start_only", "half", "full").write.mode("overwrite").parquet(
        _path(out_root, "category_totals"))
    PR.score_totals(PR.view_like_pairs(views, likes)).write.mode("overwrite").parquet(
        _path(out_root, "score_totals"))
    panes_path = _path(out_root, "view_panes")
    PN.view_panes(views).write.mode("overwrite").parquet(panes_path)
    panes = spark.read.schema(PANES_SCHEMA).parquet(panes_path)
    for size, name in ((60, "hopping_1m"), (300, "hopping_5m")):
        tables.write_by_time(PN.packed_windows(panes, size), _path(out_root, name), "overwrite")
    return read_movie_stores(spark, out_root)


def read_windows(spark: SparkSession, out_root: str, size: int) -> DataFrame:
    """The published windows of 60 or 300 seconds, one row each."""
    name = {60: "hopping_1m", 300: "hopping_5m"}[size]
    return PN.unpacked_windows(spark.read.schema(PN.PACKED_DDL).parquet(_path(out_root, name)), size)


def join_stores(view_totals: DataFrame, category_totals: DataFrame, score_totals: DataFrame
                ) -> DataFrame:
    """One row per movie of the view totals with its category and score totals."""
    return (view_totals.join(category_totals.drop("title"), "_id", "left")
            .join(score_totals.drop("title"), "_id", "left")
            .select("_id", "title", "views", "start_only", "half", "full", "score_sum",
                    F.coalesce("total", F.lit(0).cast("long")).alias("total")))


def read_movie_stores(spark: SparkSession, out_root: str) -> DataFrame:
    def read(name):
        return spark.read.parquet(_path(out_root, name))
    return join_stores(read("view_totals"), read("category_totals"), read("score_totals"))


@saves_disk
def recover_quarantined_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Take back quarantined records whose only faults are numbers written as text.

    ``out_root`` is a folder that ``build_movie_stores`` wrote. Recovered records are
    appended to the typed tables unless they are there already, which takes them out of the
    quarantine (``read_quarantine``); then the movie tables are written anew. No record is
    ever in neither table, and a run after a stop counts none twice. Returns the recovered
    records of both logs.
    """
    def read_typed(kind: str) -> DataFrame:
        schema = VIEWS_SCHEMA if kind == "views" else LIKES_SCHEMA
        return spark.read.schema(schema).parquet(_path(out_root, kind))

    scratch = scratch_dir(spark, "recovered")
    steps = {"views": (D.validate_views, D.accepted_views),
             "likes": (D.validate_likes, D.accepted_likes)}
    recovered = {}
    for kind, (validate, accept) in steps.items():
        rows = accept(validate(read_quarantine(spark, out_root, kind).drop("reason"),
                               from_text=True))
        rows.write.parquet(_path(scratch, kind))
        recovered[kind] = spark.read.schema(rows.schema).parquet(_path(scratch, kind))
    found = [kind for kind, rows in recovered.items() if not rows.isEmpty()]
    for kind in found:
        (recovered[kind].join(read_typed(kind).select("seq"), "seq", "left_anti")
         .write.mode("append").parquet(_path(out_root, kind)))
    if found:
        publish_movie_stores(spark, read_typed("views"), read_typed("likes"), out_root)
    columns = ["seq", "ts", "key", "_id"]
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    return recovered["views"].select(
        F.lit("view_log").alias("log"), *columns, "title", "view_category",
        number.alias("score")).unionByName(recovered["likes"].select(
            F.lit("like_log").alias("log"), *columns, text.alias("title"),
            text.alias("view_category"), "score"))


# Erased viewer accounts

# A secret of the operator, so that names can't be guessed from their hashes.
SECRET = "cinetally.erasure.secret"


def _key_hash(spark: SparkSession) -> Column:
    return F.sha2(F.concat(F.lit(spark.conf.get(SECRET, "")), "key"), 256)


def screen_viewers(spark: SparkSession, root: str, keys: DataFrame) -> None:
    """From now on, drop every record with one of ``keys`` (one column, ``key``) that is ingested
    into ``root``, whatever its payload. Keys match exactly, and records without a key are kept.
    Only hashes are stored; set ``cinetally.erasure.secret`` on the session, always the same."""
    keys.where("key is not null").select(_key_hash(spark).alias("key_hash")).distinct() \
        .write.mode("append").parquet(_path(root, "erased_keys"))


def without_erased(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Records (batch or stream) without those of accounts that were erased from ``root``. A stream
    takes in accounts that are added later when it is started again."""
    path = _path(root, "erased_keys")
    if not tables.exists(spark, path):
        return records
    erased = spark.read.schema("key_hash STRING").parquet(path)
    return records.join(erased, _key_hash(spark) == F.col("key_hash"), "left_anti")


@saves_disk
def erase_viewers(spark: SparkSession, root: str, keys: DataFrame, out_root: str) -> DataFrame:
    """Write everything under ``root`` anew to ``out_root``, without the viewer accounts in
    ``keys`` (one column, ``key``): typed records, quarantines and the five movie tables.

    ``root`` is a folder that ``build_movie_stores`` or this job wrote; ``out_root`` must be
    new. Keys match exactly, and records without a key always stay. The erased accounts stay
    screened (``screen_viewers``): later ingests into ``out_root`` drop their records. Nothing
    under ``root`` is changed: whoever owns that folder deletes it once readers have moved on.
    Returns the movie tables' row per movie.
    """
    known = _path(root, "erased_keys")
    if tables.exists(spark, known):
        spark.read.schema("key_hash STRING").parquet(known).write.parquet(
            _path(out_root, "erased_keys"))
    screen_viewers(spark, out_root, keys)
    left = {}
    for name, schema in (("views", VIEWS_SCHEMA), ("likes", LIKES_SCHEMA),
                         ("views_rejected", REJECTED_SCHEMA), ("likes_rejected", REJECTED_SCHEMA)):
        rows = spark.read.schema(schema).parquet(_path(root, name))
        without_erased(spark, rows, out_root).write.parquet(_path(out_root, name))
        left[name] = spark.read.schema(schema).parquet(_path(out_root, name))
    return publish_movie_stores(spark, left["views"], left["likes"], out_root)


# Time-partitioned panes

def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _utc_hour(ts: Column) -> Column:
    return (F.floor(F.unix_seconds(ts) / F.lit(3600)) % 24).cast("int")


def _by_hour(rows: DataFrame, time: str) -> DataFrame:
    """Add ``date`` and ``hour`` (UTC, whatever the session time zone) and bring the rows of an hour
    together, so that an hour becomes few files and a busy one still several tasks."""
    return (rows.withColumn("date", _utc_date(F.col(time))).withColumn("hour", _utc_hour(F.col(time)))
            .hint("rebalance", "date", "hour"))


def publish_window_panes(spark: SparkSession, views: DataFrame, root: str) -> DataFrame:
    """Add typed views to those stored under ``root`` and write the panes of their hours anew.

    ``<root>/views`` and ``<root>/view_panes`` are both partitioned by UTC ``date`` and ``hour``, so
    a late record reads and writes one hour, however many views there are. Views that are stored
    already (same ``seq``) change nothing, also after a run that stopped half-way. Returns the
    published panes.
    """
    path = _path(root, "views")

    def append(rows: DataFrame) -> None:
        _by_hour(rows, "ts").write.mode("append").partitionBy("date", "hour").parquet(path)

    def stored() -> DataFrame:
        return spark.read.schema(f"{VIEWS_DDL}, date DATE, hour INT").parquet(path)

    if tables.exists(spark, path):
        scratch = _path(scratch_dir(spark, "new-views"), "views")
        views.write.parquet(scratch)
        new = spark.read.schema(VIEWS_SCHEMA).parquet(scratch)
        touched = _in_hours(new)
        append(new.join(stored().where(touched).select("seq"), "seq", "left_anti"))
        changed = stored().where(touched)
    else:
        append(views)
        changed = stored()
    (_by_hour(PN.view_panes(changed), "pane_start").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour")
     .parquet(_path(root, "view_panes")))
    return read_panes(spark, root)


def _in_hours(views: DataFrame) -> Column:
    """A condition on ``date`` and ``hour`` that holds for the hours of these views (one row each
    comes to the driver), for use as a partition filter."""
    hours = (views.select(_utc_date(F.col("ts")).alias("date"), _utc_hour(F.col("ts")).alias("hour"))
             .groupBy("date").agg(F.collect_set("hour").alias("hours")).collect())
    return reduce(or_, ((F.col("date") == F.lit(r.date)) & F.col("hour").isin(r.hours)
                        for r in hours), F.lit(False))


def read_panes(spark: SparkSession, root: str, movie_id: int | None = None,
               start=None, end=None) -> DataFrame:
    """Published panes, optionally for one movie and ``[start, end)``; the time range
    is also stated on the partition columns so only its partitions are listed."""
    df = spark.read.schema(f"{PANES_DDL}, date DATE, hour INT").parquet(_path(root, "view_panes"))
    if start is not None:
        s = F.lit(start).cast("timestamp")
        d, h = _utc_date(s), _utc_hour(s)
        df = df.where((F.col("date") > d) | ((F.col("date") == d) & (F.col("hour") >= h)))
        df = df.where(F.col("pane_start") >= s)
    if end is not None:
        e = F.lit(end).cast("timestamp")
        d, h = _utc_date(e), _utc_hour(e)
        df = df.where((F.col("date") < d) | ((F.col("date") == d) & (F.col("hour") <= h)))
        df = df.where(F.col("pane_start") < e)
    if movie_id is not None:
        df = df.where(F.col("_id") == F.lit(movie_id))
    return df.select("_id", "pane_start", "views", "start_only", "half", "full")


# Exactly-once merges of new batches

_TITLE_DDL = "_id INT, title STRING, title_ts TIMESTAMP, title_seq BIGINT"
_VIEW_COUNTS = ("views", "start_only", "half", "full")


def _records(spark: SparkSession, root: str, kind: str) -> KeyedTable:
    """The typed records that were merged so far, by date."""
    return KeyedTable(spark, _path(root, kind), ["seq"],
                      VIEWS_DDL if kind == "views" else LIKES_DDL, "ts")


def _take_in(records: KeyedTable, decoded: DataFrame, log: DataFrame, batch: int
             ) -> tuple[DataFrame, list[str]]:
    """Store the records of a batch that no earlier one had; returns them and their dates. Of the
    stored ones, only those of the batch's own dates are read (one row per date comes to the
    driver)."""
    dates = [str(r[0]) for r in log.select(_utc_date(F.col("ts"))).distinct().collect()]
    return records.publish(decoded.join(records.added(dates).select("seq"), "seq", "left_anti"),
                           batch)


def _added_up(current: DataFrame, delta: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """The rows of the movies in ``delta``, added to their current ones, with the later title."""
    last = F.greatest(*[F.struct(f"{side}.title_ts", f"{side}.title_seq", f"{side}.title")
                        for side in ("old", "new")])
    return (delta.alias("new").join(current.alias("old"), "_id", "left")
            .select("_id", last.alias("_last"),
                    *[(F.col(f"new.{c}") + F.coalesce(f"old.{c}", F.lit(0))).alias(c)
                      for c in counts])
            .select("_id", "_last.title", "_last.title_ts", "_last.title_seq", *counts))


def _view_totals(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, _path(root, "totals"), ["_id"],
                      f"{_TITLE_DDL}, " + ", ".join(f"{c} BIGINT" for c in _VIEW_COUNTS))


def upsert_view_totals(spark: SparkSession, batch_log: DataFrame, root: str) -> DataFrame:
    """Merge one batch of raw view records into the published totals under ``root``.

    Records merged already (same ``seq``) are skipped, so applying a batch again or a replayed copy
    changes nothing. New records are stored first and counted next, from what was stored; a run that
    stops between the two is completed by the next one. A batch costs what its own dates and movies
    cost, not the whole history, and readers see it wholly or not at all. Returns the published
    totals ``_id, title, views, start_only, half, full``.
    """
    records, totals = _records(spark, root, "views"), _view_totals(spark, root)

    def merge(log: DataFrame) -> None:
        batch = totals.batches
        new, _ = _take_in(records, D.decode_views(log), log, batch)
        totals.publish(_added_up(totals.read(), TT.movie_totals(new), _VIEW_COUNTS), batch)
        for table in (records, totals):
            table.fold_on_schedule(batch)

    if records.batches > totals.batches:
        merge(batch_log.limit(0))
    merge(batch_log)
    return read_view_totals(spark, root)


def read_view_totals(spark: SparkSession, root: str) -> DataFrame:
    return _view_totals(spark, root).read().select("_id", "title", *_VIEW_COUNTS)


def _score_totals(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, _path(root, "totals"), ["_id"],
                      f"{_TITLE_DDL}, score_sum DOUBLE, total BIGINT")


def upsert_score_totals(spark: SparkSession, view_batch: DataFrame, like_batch: DataFrame,
                        root: str, gap=PR.DEFAULT_GAP) -> DataFrame:
    """Merge one batch of raw view and rating records into the published score totals.

    New pairs are those with at least one new record: new views with all likes so far, and earlier
    views with new likes; no lateness limit. Earlier records are read only for the dates that
    ``gap`` reaches from the new ones. Retries, replayed copies and stopped runs are dealt with as
    in ``upsert_view_totals``. Returns ``_id, title, score_sum, total``.
    """
    views, likes = _records(spark, root, "views"), _records(spark, root, "likes")
    totals = _score_totals(spark, root)
    reach = max(1, math.ceil(seconds_of(gap) / 86400))

    def near(dates: list[str]) -> set[str]:
        return {str(date.fromisoformat(d) + timedelta(days=n))
                for d in dates for n in range(-reach, reach + 1)}

    def merge(view_log: DataFrame, like_log: DataFrame) -> None:
        batch = totals.batches
        new_views, view_dates = _take_in(views, D.decode_views(view_log), view_log, batch)
        new_likes, like_dates = _take_in(likes, D.decode_likes(like_log), like_log, batch)
        pairs = PR.view_like_pairs(new_views, likes.added(near(view_dates)), gap).unionByName(
            PR.view_like_pairs(views.added(near(like_dates), before=batch), new_likes, gap))
        delta = pairs.groupBy("_id").agg(
            F.max(F.struct("view_ts", "view_seq", "title")).alias("_last"),
            F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("total")).select(
                "_id", F.col("_last.title").alias("title"), F.col("_last.view_ts").alias("title_ts"),
                F.col("_last.view_seq").alias("title_seq"), "score_sum", "total")
        totals.publish(_added_up(totals.read(), delta, ("score_sum", "total")), batch)
        for table in (views, likes, totals):
            table.fold_on_schedule(batch)

    if max(views.batches, likes.batches) > totals.batches:
        merge(view_batch.limit(0), like_batch.limit(0))
    merge(view_batch, like_batch)
    return read_score_totals(spark, root)


def read_score_totals(spark: SparkSession, root: str) -> DataFrame:
    return _score_totals(spark, root).read().select("_id", "title", "score_sum", "total")


# Reference SQL (DuckDB) for the row per movie the store jobs return.
MOVIE_STORES_SQL = f"""
SELECT t._id, t.title, t.views, t.start_only, t.half, t."full", s.score_sum,
       coalesce(s.total, 0) AS total
FROM ({MOVIE_VIEW_TOTALS_SQL}) t LEFT JOIN ({SCORE_TOTALS_SQL}) s ON s._id = t._id
"""

# Both logs without the account that has the most view records.
WITHOUT_BUSIEST_VIEWER = """
WITH busiest AS (
  SELECT key FROM main.view_log WHERE key IS NOT NULL
  GROUP BY key ORDER BY count(DISTINCT seq) DESC, encode(key) LIMIT 1),
view_log AS (SELECT * FROM main.view_log WHERE key IS NULL OR key NOT IN (FROM busiest)),
like_log AS (SELECT * FROM main.like_log WHERE key IS NULL OR key NOT IN (FROM busiest))
"""
STORES_WITHOUT_BUSIEST_VIEWER_SQL = f"{WITHOUT_BUSIEST_VIEWER} {MOVIE_STORES_SQL}"
SCREENED_RECORDS_SQL = f"""{WITHOUT_BUSIEST_VIEWER}
SELECT 'view_log' AS log, seq, ts, key, ok IS TRUE AS accepted FROM ({D.VALIDATED_VIEWS_SQL})
UNION ALL
SELECT 'like_log', seq, ts, key, ok IS TRUE FROM ({D.VALIDATED_LIKES_SQL})
"""
