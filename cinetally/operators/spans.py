"""When each movie entered a top-k list and when it left.

A list can change with every record, so its history is followed record by record, but in many places
at once. Time is cut into chunks. A movie's value either holds throughout a chunk or changes in it.

* Values that hold come from the index of ``operators.history``: each value is stored at the few time
  nodes that it covers, a node keeps its k best, and a chunk looks up the nodes above it.
* Values that begin or end in the chunk are replayed in order of time. Those worse than k values that
  hold throughout can never be listed and are dropped first.

The replay streams over sorted changes, so a task holds only the current values of one chunk. Spans that
go on from one chunk to the next are joined at the end.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.timecols import MICROS, floor_div, from_micros, micros, seconds_of
from cinetally.operators import history as H
from cinetally.operators.decode import DECODED_VIEWS_SQL as _VIEWS
from cinetally.operators.pairs import PAIRS_SQL

MEMBERSHIP = "board string, _id int, begins long, ends long"


def _chunked(states: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """The pieces of all values by time node, and the chunks with records: ``chunk`` and ``until``,
    where the next such chunk begins, NULL for the last one."""
    pieces = H.dyadic_pieces(states, states.select(F.max("_a")).scalar(), width)
    # One row per chunk of time, however many records it has.
    chunks = states.select(floor_div(micros("_a"), width).alias("chunk")).distinct()
    following = F.lead("chunk").over(Window.orderBy("chunk"))
    return pieces, chunks.select("chunk", (following * width).alias("until"))


def _changes(pieces: DataFrame, chunks: DataFrame, metric: str, board: str, best: bool, k: int,
             width: int, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``board, chunk, until, at, adds, value, movie``: what to replay in each chunk with records.

    ``value`` and ``movie`` are negated for the best, so that smaller ones come first on every
    board."""
    paths = chunks.select("chunk", F.explode(F.sequence(F.lit(0), F.lit(H.MAX_LEVEL))).alias("_level")) \
        .withColumn("_node", F.expr("shiftright(chunk, _level)"))
    sign = -1 if best else 1
    rank = F.struct((F.col(metric) * sign).cast("double").alias("value"),
                    (F.col("_id").cast("long") * sign).alias("movie")).alias("rank")
    top = H.node_top_k(H.on_paths(pieces.where("_level >= 0"), paths), metric, best, k)
    order = Window.partitionBy("chunk").orderBy("rank")
    holding = stage(paths.join(top, ["_level", "_node"]).select("chunk", rank)
                    .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k),
                    f"{board}-holding")
    bar = holding.where(F.col("n") == k).select("chunk", F.col("rank").alias("bar"))
    start = F.col("chunk") * width
    changing = (pieces.where("_level < 0").withColumnRenamed("_node", "chunk")
                .select("chunk", rank, micros("_a").alias("a"), micros("_b").alias("b"))
                .join(bar, "chunk", "left").where("bar is null or rank < bar"))
    steps = F.inline(F.array_compact(F.array(
        F.struct(F.greatest("a", start).alias("at"), F.lit(True).alias("adds")),
        F.when(F.col("b") < start + width, F.struct(F.col("b").alias("at"), F.lit(False).alias("adds"))))))
    rows = changing.select("chunk", "rank", steps).union(
        holding.select("chunk", "rank", start, F.lit(True)))
    return rows.join(chunks, "chunk").select(
        F.lit(board).alias("board"), "chunk", "until", "at", "adds", "rank.value", "rank.movie")


def _replay(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Follow the lists over changes sorted by board, chunk and time. Yields the spans during which a
    movie is listed, each within the time that its chunk stands for."""
    def spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chunk = at = until = None
        current: list[tuple[float, int]] = []  # all values now, best first
        since: dict[int, int] = {}  # listed movies
        out: list[tuple] = []

        def settle() -> None:
            """All changes of one instant are in: note who left and who entered."""
            listed = {movie for _, movie in current[:k]}
            for movie in since.keys() - listed:
                out.append((chunk[0], abs_id(movie), since.pop(movie), at))
            for movie in listed - since.keys():
                since[movie] = at

        def close() -> None:
            settle()
            out.extend((chunk[0], abs_id(movie), begins, until) for movie, begins in since.items())
            current.clear()
            since.clear()

        def abs_id(movie: int) -> int:
            return -movie if chunk[0].startswith("best") else movie

        def taken() -> pd.DataFrame:
            rows = pd.DataFrame(out, columns=["board", "_id", "begins", "ends"])
            out.clear()
            return rows.astype({"_id": "int32", "begins": "int64", "ends": "Int64"})

        for batch in batches:
            ends = batch["until"].astype("Int64")
            for board, number, end, time, adds, value, movie in zip(
                    batch["board"], batch["chunk"], ends, batch["at"], batch["adds"],
                    batch["value"], batch["movie"]):
                if (board, number) != chunk:
                    if chunk is not None:
                        close()
                    chunk, until = (board, number), None if end is pd.NA else end
                elif time != at:
                    settle()
                at = time
                if adds:
                    insort(current, (value, movie))
                else:
                    del current[bisect_left(current, (value, movie))]
            yield taken()
        if chunk is not None:
            close()
            yield taken()

    return spans


def leaderboard_history(views: DataFrame, pairs: DataFrame, k: int = 10,
                        chunk: str | float = "10 minutes",
                        stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """``board, _id, entered_at, left_at``: each unbroken span of time in which a movie is among the
    first ``k`` of ``best_views``, ``worst_views``, ``best_score`` or ``worst_score``, at any rank.

    A list at time T counts views up to T and pairs whose two records are. Records of equal times take
    effect together. ``left_at`` is NULL if the movie is still listed after all records. ``stage``, if
    given, is called as ``stage(df, name)`` to write results that several steps read.
    """
    keep = stage or (lambda df, name: df)
    width = int(round(seconds_of(chunk) * MICROS))
    changes = None
    for metric, states in (("views", H.view_count_states(views)), ("score", H.mean_score_states(pairs))):
        states = keep(states.drop("title").where("_b is null or _a < _b"), f"{metric}-states")
        pieces, chunks = (keep(df, f"{metric}-{name}")
                          for df, name in zip(_chunked(states, width), ("pieces", "chunks")))
        for best in (True, False):
            board = f"{'best' if best else 'worst'}_{metric}"
            rows = _changes(pieces, chunks, metric, board, best, k, width, keep)
            changes = rows if changes is None else changes.union(rows)
    # At one instant a movie's old value goes before its new one comes.
    listed = (changes.repartition("board", "chunk")
              .sortWithinPartitions("board", "chunk", "at", "adds")
              .mapInPandas(_replay(k), MEMBERSHIP))
    order = Window.partitionBy("board", "_id").orderBy("begins")
    first = F.coalesce(F.lag("ends").over(order) != F.col("begins"), F.lit(True))
    spans = listed.withColumn("first", first).withColumn(
        "span", F.sum(F.col("first").cast("long")).over(order))
    return spans.groupBy("board", "_id", "span").agg(
        from_micros(F.min("begins")).alias("entered_at"),
        from_micros(F.when(F.count("ends") == F.count(F.lit(1)), F.max("ends"))).alias("left_at")) \
        .select("board", "_id", "entered_at", "left_at")


# Reference SQL (DuckDB): every list at every instant with a record, by brute force.
def _listed_sql(board: str, events: str, value: str) -> str:
    order = "value DESC, _id DESC" if board.startswith("best") else "value, _id"
    return f"""
SELECT '{board}' AS board, _id, n FROM (
  SELECT i.n, s._id, row_number() OVER (PARTITION BY i.n ORDER BY {order}) AS rank
  FROM (SELECT t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT t FROM {events})) i
  JOIN (SELECT _id, t, {value} AS value, lead(t) OVER (PARTITION BY _id ORDER BY t) AS until
        FROM (SELECT _id, t, sum(score) AS score, count(*) AS n FROM {events} GROUP BY _id, t)
        WINDOW upto AS (PARTITION BY _id ORDER BY t)) s
    ON s.t <= i.t AND (s.until IS NULL OR i.t < s.until)) WHERE rank <= 10"""


_COUNT = "sum(n) OVER upto"
_MEAN = "sum(score) OVER upto / sum(n) OVER upto"
LEADERBOARD_HISTORY_SQL = f"""
WITH v AS MATERIALIZED (SELECT _id, ts AS t, 0 AS score FROM ({_VIEWS})),
p AS MATERIALIZED (SELECT _id, greatest(view_ts, like_ts) AS t, score FROM ({PAIRS_SQL})),
listed AS (
  {_listed_sql("best_views", "v", _COUNT)} UNION ALL {_listed_sql("worst_views", "v", _COUNT)}
  UNION ALL {_listed_sql("best_score", "p", _MEAN)} UNION ALL {_listed_sql("worst_score", "p", _MEAN)}),
instants AS (
  SELECT 'views' AS metric, t, row_number() OVER (ORDER BY t) AS n FROM (SELECT DISTINCT t FROM v)
  UNION ALL
  SELECT 'score', t, row_number() OVER (ORDER BY t) FROM (SELECT DISTINCT t FROM p)),
spans AS (
  SELECT board, _id, min(n) AS first, max(n) AS last
  FROM (SELECT *, n - row_number() OVER (PARTITION BY board, _id ORDER BY n) AS run FROM listed)
  GROUP BY board, _id, run)
SELECT board, _id, a.t AS entered_at, b.t AS left_at
FROM spans JOIN instants a ON a.metric = split_part(board, '_', 2) AND a.n = first
LEFT JOIN instants b ON b.metric = split_part(board, '_', 2) AND b.n = last + 1
"""
