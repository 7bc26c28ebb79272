"""Queries over a folder of stored tables (``view_log``, ``like_log``, ``api_requests``).

Each function takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame; nothing is collected. They compose the operators the way a batch
job over the exported logs would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.functions.timecols import MICROS, from_micros, micros
from cinetally.operators import cards as C
from cinetally.operators import decode as D
from cinetally.operators import leaderboards as L
from cinetally.operators import pairs as PR
from cinetally.operators import panes as PN
from cinetally.operators import ratings as RT
from cinetally.operators import replays as RP
from cinetally.operators import retries as RY
from cinetally.operators import spans as SP
from cinetally.operators import totals as TT
from cinetally.sources.logs import read_log, read_requests, table_path, unique_records


def _log(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A log, dealt out to ``cinetally.logs.partitions`` tasks if the session sets that."""
    partitions = spark.conf.get("cinetally.logs.partitions", None)
    return read_log(spark, table_path(data_dir, table), partitions and int(partitions))


def view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir, "view_log")


def like_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _log(spark, data_dir, "like_log")


def api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "api_requests"))


def views(spark: SparkSession, data_dir: str, with_pct: bool = False) -> DataFrame:
    return D.decode_views(view_log(spark, data_dir), with_pct)


def latest_view_time(spark: SparkSession, data_dir: str) -> Column:
    """The greatest time among accepted views, NULL without any. Payloads are parsed from the newest
    record back, in stretches that grow until one holds an accepted view, so that most of a log is
    never parsed for it."""
    log = read_log(spark, table_path(data_dir, "view_log"))
    first, last = log.select(F.min(micros("ts")), F.max(micros("ts"))).first()
    latest, start, span = None, last, 60 * MICROS
    while latest is None and start is not None:
        start = max(first, last - span)
        recent = log.where(F.col("ts") >= from_micros(F.lit(start)))
        latest = D.accepted_views(D.validate_views(recent)).select(F.max(micros("ts"))).first()[0]
        if start == first:
            break
        span *= 60
    return from_micros(F.lit(latest).cast("long"))


def _as_of(spark, data_dir, as_of):
    return latest_view_time(spark, data_dir) if as_of is None else as_of


def likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decode_likes(like_log(spark, data_dir))


def pairs(spark: SparkSession, data_dir: str, gap=PR.DEFAULT_GAP) -> DataFrame:
    return PR.view_like_pairs(views(spark, data_dir), likes(spark, data_dir), gap)


def mean_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.mean_scores(PR.score_totals(pairs(spark, data_dir)))


# Sources and decoding

def read_view_log(spark, data_dir):
    return unique_records(view_log(spark, data_dir))


def read_like_log(spark, data_dir):
    return unique_records(like_log(spark, data_dir))


def decode_views(spark, data_dir):
    return views(spark, data_dir)


def decode_likes(spark, data_dir):
    return likes(spark, data_dir)


def rejected_views(spark, data_dir):
    return D.rejected_views(view_log(spark, data_dir))


def rejected_likes(spark, data_dir):
    return D.rejected_likes(like_log(spark, data_dir))


def replayed_records(spark, data_dir):
    return RP.replayed_records(view_log(spark, data_dir), like_log(spark, data_dir))


# Aggregates

def view_totals(spark, data_dir):
    return TT.view_totals(views(spark, data_dir))


def category_totals(spark, data_dir):
    return TT.category_totals(views(spark, data_dir))


def latest_titles(spark, data_dir):
    return TT.latest_titles(views(spark, data_dir))


def distinct_viewed_movies(spark, data_dir):
    return TT.distinct_movies(views(spark, data_dir))


def distinct_scored_movies(spark, data_dir):
    return TT.distinct_movies(pairs(spark, data_dir))


# Pairs and scores

def view_like_pairs(spark, data_dir):
    return pairs(spark, data_dir)


def score_totals(spark, data_dir):
    return PR.score_totals(pairs(spark, data_dir))


def running_mean_score(spark, data_dir):
    return PR.running_mean_score(pairs(spark, data_dir))


def explain_ratings(spark, data_dir, gap=PR.DEFAULT_GAP):
    """Where every accepted rating counts. Both logs are read by two branches, so they are decoded
    once and staged."""
    return RT.explain_ratings(staged(spark, views(spark, data_dir), "typed-views"),
                              staged(spark, likes(spark, data_dir), "typed-likes"), gap)


def retry_impact(spark, data_dir, gap=PR.DEFAULT_GAP):
    """Movies whose view count or mean score producers distorted by sending records again."""
    sent_views = RY.events(D.validate_views(view_log(spark, data_dir)), "_id")
    sent_likes = RY.events(D.validate_likes(like_log(spark, data_dir)), "score")
    return RY.retry_impact(staged(spark, sent_views, "view-events"), sent_likes, gap)


# Leaderboards

def leaderboard_history(spark, data_dir, k: int = L.DEFAULT_K):
    """When each movie entered and left the four top-ten lists."""
    typed = staged(spark, views(spark, data_dir), "typed-views")
    matched = PR.view_like_pairs(typed, likes(spark, data_dir))
    return SP.leaderboard_history(typed, matched, k, stage=lambda df, name: staged(spark, df, name))


def best_by_views(spark, data_dir, k: int = L.DEFAULT_K):
    return L.best_by_views(TT.view_totals(views(spark, data_dir)), k)


def worst_by_views(spark, data_dir, k: int = L.DEFAULT_K):
    return L.worst_by_views(TT.view_totals(views(spark, data_dir)), k)


def best_by_score(spark, data_dir, k: int = L.DEFAULT_K):
    return L.best_by_score(mean_scores(spark, data_dir), k)


def worst_by_score(spark, data_dir, k: int = L.DEFAULT_K):
    return L.worst_by_score(mean_scores(spark, data_dir), k)


def best_above_threshold(spark, data_dir, threshold: float = 4.0, k: int = L.DEFAULT_K):
    return L.best_above_threshold(mean_scores(spark, data_dir), threshold, k)


def worst_below_threshold(spark, data_dir, threshold: float = 2.0, k: int = L.DEFAULT_K):
    return L.worst_below_threshold(mean_scores(spark, data_dir), threshold, k)


# Panes, windows, cards

def view_panes(spark, data_dir):
    return PN.view_panes(views(spark, data_dir))


def hopping_1m(spark, data_dir):
    return PN.hopping_1m(views(spark, data_dir))


def hopping_5m(spark, data_dir):
    return PN.hopping_5m(views(spark, data_dir))


def window_range(spark, data_dir, as_of=None):
    return PN.window_range(views(spark, data_dir), 60, _as_of(spark, data_dir, as_of))


def window_range_5m(spark, data_dir, as_of=None):
    return PN.window_range(views(spark, data_dir), 300, _as_of(spark, data_dir, as_of))


def last_minute(spark, data_dir, as_of=None):
    return PN.last_minute(views(spark, data_dir), _as_of(spark, data_dir, as_of))


def last_five_minutes(spark, data_dir, as_of=None):
    return PN.last_five_minutes(views(spark, data_dir), _as_of(spark, data_dir, as_of))


def movie_cards(spark, data_dir, as_of=None):
    return C.movie_cards(views(spark, data_dir), _as_of(spark, data_dir, as_of))


def movie_cards_for_ids(spark, data_dir, ids: DataFrame | list[int] | None = None, as_of=None):
    """Cards for a list of ids; by default the ids asked for by the logged card requests."""
    from cinetally.operators.requests import card_requests

    if ids is None:
        ids = card_requests(api_requests(spark, data_dir)).select("_id")
    elif isinstance(ids, list):
        ids = spark.createDataFrame([(int(i),) for i in ids], "_id INT")
    return C.movie_cards_for_ids(views(spark, data_dir), ids, _as_of(spark, data_dir, as_of))


def movie_cards_json(spark, data_dir, as_of=None):
    from cinetally.operators.encode import movie_cards_json as encode

    return encode(movie_cards(spark, data_dir, as_of))


def leaderboards_json(spark, data_dir, k: int = L.DEFAULT_K):
    from cinetally.operators.encode import leaderboards_json as encode

    typed = staged(spark, views(spark, data_dir), "typed-views")
    totals = TT.view_totals(typed)
    means = PR.mean_scores(PR.score_totals(PR.view_like_pairs(typed, likes(spark, data_dir))))
    return encode(L.best_by_score(means, k), L.best_by_views(totals, k),
                  L.worst_by_score(means, k), L.worst_by_views(totals, k))


def classify_progress(spark, data_dir):
    return D.classify_progress(view_log(spark, data_dir))


# Request log

def parse_requests(spark, data_dir):
    from cinetally.operators.requests import parse_requests as parse

    return parse(api_requests(spark, data_dir))


def serve_card_requests(spark, data_dir, documents: str | None = None):
    """The card that answers each logged card request. Their JSON documents (request_id,
    json) are written to ``documents``, by default a new folder under the checkpoint root."""
    from cinetally.operators import requests as RQ
    from cinetally.session import new_work_dir

    cards = staged(spark, RQ.serve_card_requests(api_requests(spark, data_dir),
                                                 views(spark, data_dir)), "card-answers")
    RQ.render_card_answers(cards).write.parquet(
        documents or f"{new_work_dir(spark, 'card-documents')}/documents")
    return cards


def staged(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once to a fresh folder under the checkpoint root and
    read it back: later branches reuse it instead of recomputing it, and a lost
    executor never forces a recomputation from the raw logs."""
    from cinetally.session import scratch_dir

    path = scratch_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def serve_leaderboard_requests(spark, data_dir, documents: str | None = None):
    """The lists that answer the logged top-ten requests. Their JSON documents are written as
    those of ``serve_card_requests``.

    Four lists are answered from the same decoded views and pairs, so both are decoded once
    and staged."""
    from cinetally.operators import requests as RQ
    from cinetally.session import new_work_dir

    typed = staged(spark, views(spark, data_dir), "typed-views")
    matched = staged(spark, PR.view_like_pairs(typed, likes(spark, data_dir)), "pairs")
    asked = api_requests(spark, data_dir)
    lists = staged(spark, RQ.serve_leaderboard_requests(
        asked, typed, matched, stage=lambda df, name: staged(spark, df, name)), "list-answers")
    RQ.list_documents(RQ.board_requests(asked), lists).write.parquet(
        documents or f"{new_work_dir(spark, 'list-documents')}/documents")
    return lists


def answer_api_log(spark, data_dir):
    """Whole serving job: the status and JSON document of every logged request, written as
    one table. A request that is not served has no document."""
    from cinetally.operators import requests as RQ
    from cinetally.session import new_work_dir

    typed = staged(spark, views(spark, data_dir), "typed-views")
    matched = staged(spark, PR.view_like_pairs(typed, likes(spark, data_dir)), "pairs")
    asked = api_requests(spark, data_dir)
    lists = RQ.serve_leaderboard_requests(asked, typed, matched,
                                          stage=lambda df, name: staged(spark, df, name))
    answers = RQ.answer_documents(RQ.parse_requests(asked), RQ.serve_card_requests(asked, typed),
                                  lists)
    path = f"{new_work_dir(spark, 'answers')}/answers"
    answers.write.parquet(path)
    return spark.read.schema(answers.schema).parquet(path)


# Jobs that write tables (each run in a fresh folder under the checkpoint root)

def build_movie_stores(spark, data_dir):
    from cinetally.plans.jobs import build_movie_stores as build
    from cinetally.session import new_work_dir

    return build(spark, view_log(spark, data_dir), like_log(spark, data_dir),
                 new_work_dir(spark, "movie-stores"))


def recover_quarantined_records(spark, data_dir):
    """Build the movie tables, then take back records with numbers written as text."""
    from cinetally.plans import jobs
    from cinetally.session import new_work_dir

    root = new_work_dir(spark, "movie-stores")
    jobs.build_movie_stores(spark, view_log(spark, data_dir), like_log(spark, data_dir), root)
    return jobs.recover_quarantined_records(spark, root)


def _viewers(log: DataFrame, keys: list[str] | None) -> DataFrame:
    """The given record keys; by default the one with the most records."""
    if keys is None:
        return (log.where("key is not null").select("seq", "key").distinct().groupBy("key")
                .count().orderBy(F.desc("count"), "key").limit(1).select("key"))
    return log.sparkSession.createDataFrame([(key,) for key in keys], "key STRING")


def screen_erased_viewers(spark, data_dir, keys: list[str] | None = None):
    """Build the movie tables from both logs without the given viewer accounts, whose records are
    dropped as they arrive; by default without the one that has the most view records. Returns
    every record that was taken in, and whether its payload was accepted."""
    from cinetally.plans import jobs
    from cinetally.session import new_work_dir

    root, log = new_work_dir(spark, "movie-stores"), view_log(spark, data_dir)
    jobs.screen_viewers(spark, root, _viewers(log, keys))
    jobs.build_movie_stores(spark, log, like_log(spark, data_dir), root)
    return jobs.read_records(spark, root)


def erase_viewers(spark, data_dir, keys: list[str] | None = None):
    """Build the movie tables, then write them anew without the given viewer accounts; by
    default without the one that has the most view records."""
    from cinetally.plans import jobs
    from cinetally.session import new_work_dir

    root = new_work_dir(spark, "movie-stores")
    log = view_log(spark, data_dir)
    jobs.build_movie_stores(spark, log, like_log(spark, data_dir), root)
    return jobs.erase_viewers(spark, root, _viewers(log, keys),
                              new_work_dir(spark, "without-viewers"))


def ingest_views(spark, data_dir, fail_fast: bool = False):
    from cinetally.plans.jobs import ingest
    from cinetally.session import new_work_dir

    return ingest(spark, view_log(spark, data_dir), "views", new_work_dir(spark, "ingest"),
                  fail_fast)


def ingest_likes(spark, data_dir, fail_fast: bool = False):
    from cinetally.plans.jobs import ingest
    from cinetally.session import new_work_dir

    return ingest(spark, like_log(spark, data_dir), "likes", new_work_dir(spark, "ingest"),
                  fail_fast)


def publish_window_panes(spark, data_dir):
    from cinetally.plans.jobs import publish_window_panes as publish
    from cinetally.session import new_work_dir

    return publish(spark, views(spark, data_dir), new_work_dir(spark, "panes"))


def _days(df: DataFrame) -> list:
    """The distinct UTC dates of a log: a short, bounded list (one per day)."""
    return sorted(r[0] for r in df.select(F.to_date("ts")).distinct().collect())


def upsert_view_totals(spark, data_dir):
    """Apply the view log day by day (by record date) to a fresh published table."""
    from cinetally.plans.jobs import read_view_totals, upsert_view_totals as upsert
    from cinetally.session import new_work_dir

    root = new_work_dir(spark, "view-totals")
    log = view_log(spark, data_dir)
    for day in _days(log):
        upsert(spark, log.where(F.to_date("ts") == F.lit(day)), root)
    return read_view_totals(spark, root)


def upsert_score_totals(spark, data_dir):
    """Apply both logs day by day (by record date) to a fresh published table."""
    from cinetally.plans.jobs import read_score_totals, upsert_score_totals as upsert
    from cinetally.session import new_work_dir

    root = new_work_dir(spark, "score-totals")
    vlog, llog = view_log(spark, data_dir), like_log(spark, data_dir)
    for day in sorted(set(_days(vlog)) | set(_days(llog))):
        upsert(spark, vlog.where(F.to_date("ts") == F.lit(day)),
               llog.where(F.to_date("ts") == F.lit(day)), root)
    return read_score_totals(spark, root)


def rejected_reason_counts(spark, data_dir):
    return D.rejected_reason_counts(rejected_views(spark, data_dir), rejected_likes(spark, data_dir))
