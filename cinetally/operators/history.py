"""Top-k lists as they stood at arbitrary past instants.

Every logged top-ten request must be answered with the list of its own time T. Ranking
all movies once per request costs requests x movies. Instead:

1. Per movie, the metric only changes at its events. Each value is a *state*
   ``(_id, value, title)`` valid on a half-open time interval ``[a, b)`` (from its event
   to the movie's next one). States come from running sums cut into time chunks, so a
   popular movie never sits in one task.
2. Each interval is split into canonical dyadic time nodes (at most two per level,
   like a segment tree over fixed-width leaves) plus at most two partially covered
   leaves. A state valid at T lies in exactly one node on T's root-to-leaf path, or in
   a partial leaf of that path.
3. Each node keeps only its own k best states (first within each task, then of all tasks).
4. A request reads the nodes on its path (one per level) and its partial leaf, keeps
   the states valid at T, and ranks at most ``levels x k`` candidates.

Most nodes of a fine clock hold no request. So times are first told by a clock that ticks once for
each time asked for (``ask_clock``): states that no request sees have no length on it, and every node
is read by some request.

Answers are exact; the work is linear in events and requests times a logarithmic factor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.timecols import MICROS, floor_div, micros, seconds_of

LEAF_US = 1000  # a leaf is one millisecond, as fine as the logs' times
MAX_LEVEL = 44  # covers 2^44 milliseconds, over 500 years
STRETCH_US = 10 * MICROS  # a row of an ask clock


def _chunk_of(t: Column, chunk_us: int) -> Column:
    return F.floor(micros(t) / F.lit(chunk_us))


def _stretch(time: str) -> Column:
    return floor_div(micros(time), STRETCH_US).alias("_stretch")


def ask_clock(asks: DataFrame, events: DataFrame, time: str) -> DataFrame:
    """``_stretch, _before, _asked``: for every ten seconds with an ask or an event, how many different
    times were asked for before, and those asked for in it."""
    asked = asks.groupBy(_stretch("at")).agg(F.collect_set(micros("at")).alias("_asked"))
    sizes = asked.select("_stretch", F.size("_asked").alias("_n")).union(
        events.select(_stretch(time), F.lit(0)).distinct()).groupBy("_stretch").agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_stretch")) - F.col("_n")
    return sizes.select("_stretch", before.alias("_before")).join(asked, "_stretch", "left")


def on_clock(rows: DataFrame, clock: DataFrame, time: str) -> DataFrame:
    """Add ``_tick``: as many milliseconds after 1970 as different times were asked for before
    ``time``. A state that begins at a row's time is seen by asks from this tick on."""
    earlier = F.size(F.filter(F.coalesce("_asked", F.array().cast("array<bigint>")),
                              lambda at: at < micros(time)))
    return (rows.withColumn("_stretch", _stretch(time)).join(clock, "_stretch")
            .withColumn("_tick", F.timestamp_millis(F.col("_before") + earlier))
            .drop("_stretch", "_before", "_asked"))


def states_from_events(events: DataFrame, sums: dict[str, Column], order: list[str],
                       last: Column | None = None, chunk: str | float = "1 minute"
                       ) -> DataFrame:
    """Running per-movie states from events ``(_id, _t, <order cols>, ...)``.

    Returns ``_id, _a, _b, <sums>, _last`` where ``_a`` is the event time, ``_b`` the
    movie's next event time (NULL for the last one), ``<sums>`` the running sums of the
    given columns and ``_last`` the running max of ``last``.
    """
    chunk_us = int(round(seconds_of(chunk) * MICROS))
    ev = events.select("_id", "_t", *order, *[c.alias(n) for n, c in sums.items()],
                       *([last.alias("_lastv")] if last is not None else [])) \
        .withColumn("_chunk", _chunk_of(F.col("_t"), chunk_us))
    aggs = [F.sum(n).alias(n) for n in sums] + [F.min("_t").alias("_cmin")]
    if last is not None:
        aggs.append(F.max("_lastv").alias("_lastv"))
    per_chunk = ev.groupBy("_id", "_chunk").agg(*aggs)
    movie = Window.partitionBy("_id").orderBy("_chunk")
    before = movie.rowsBetween(Window.unboundedPreceding, -1)
    off_cols = [F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"_o_{n}") for n in sums]
    if last is not None:
        off_cols.append(F.max("_lastv").over(before).alias("_o_last"))
    offsets = per_chunk.select("_id", "_chunk", *off_cols,
                               F.lead("_cmin").over(movie).alias("_next_chunk_t"))
    inside = Window.partitionBy("_id", "_chunk").orderBy("_t", *order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_cols = [F.sum(n).over(upto).alias(f"_r_{n}") for n in sums]
    if last is not None:
        run_cols.append(F.max("_lastv").over(upto).alias("_r_last"))
    running = ev.select("_id", "_chunk", "_t", *run_cols,
                        F.lead("_t").over(inside).alias("_next_t"))
    joined = running.join(offsets, ["_id", "_chunk"], "inner")
    out = [F.col("_id"), F.col("_t").alias("_a"),
           F.coalesce("_next_t", "_next_chunk_t").alias("_b")]
    out += [(F.col(f"_r_{n}") + F.col(f"_o_{n}")).alias(n) for n in sums]
    if last is not None:
        out.append(F.greatest("_r_last", "_o_last").alias("_last"))
    return joined.select(*out)


def view_count_states(views: DataFrame, chunk: str | float = "1 minute", time: str = "ts"
                      ) -> DataFrame:
    """``_id, _a, _b, views, title``: a movie's view count and latest title from each
    view until its next one, told by the column ``time``."""
    ev = views.select("_id", F.col(time).alias("_t"), "seq", "ts", "title")
    st = states_from_events(ev, {"views": F.lit(1).cast("long")}, ["seq"],
                            F.struct(F.col("ts"), F.col("seq"), F.col("title")), chunk)
    return st.select("_id", "_a", "_b", "views", F.col("_last.title").alias("title"))


def mean_score_states(pairs: DataFrame, chunk: str | float = "1 minute", time: str | None = None
                      ) -> DataFrame:
    """``_id, _a, _b, score, title``: a movie's mean score over the pairs complete by
    each pair time (the later of view and like, or the column ``time``), until its next pair."""
    t = F.col(time) if time else F.greatest("view_ts", "like_ts")
    ev = pairs.select("_id", t.alias("_t"), "view_seq",
                      "like_seq", "score", "view_ts", "title")
    st = states_from_events(ev, {"_s": F.col("score"), "_n": F.lit(1).cast("long")},
                            ["view_seq", "like_seq"],
                            F.struct(F.col("view_ts"), F.col("view_seq"), F.col("title")),
                            chunk)
    return st.select("_id", "_a", "_b", (F.col("_s") / F.col("_n")).alias("score"),
                     F.col("_last.title").alias("title"))


def dyadic_pieces(states: DataFrame, horizon: Column, leaf_us: int = LEAF_US
                  ) -> DataFrame:
    """Split each state's ``[_a, _b)`` (``_b`` NULL = open, cut after the leaf that holds
    ``horizon``) into ``(_level, _node)`` pieces; ``_level`` -1 marks a partially covered
    leaf, which only times finer than a leaf can make."""
    leaf = leaf_us
    a = micros("_a")
    b = F.least(micros("_b"), (floor_div(micros(horizon), leaf) + 1) * leaf)
    s = states.where(F.col("_a") <= horizon).withColumn("_au", a).withColumn("_bu", b) \
        .where(F.col("_au") < F.col("_bu"))
    lo_full = floor_div(F.col("_au") + F.lit(leaf - 1), leaf)
    hi_full = floor_div(F.col("_bu"), leaf)
    s = s.withColumn("_lo_leaf", lo_full).withColumn("_hi_leaf", hi_full)
    partial_a = F.when(F.col("_au") % leaf != 0, floor_div(F.col("_au"), leaf))
    partial_b = F.when(F.col("_bu") % leaf != 0, floor_div(F.col("_bu"), leaf))
    partial = s.select("*", F.explode(F.array_distinct(F.array_compact(
        F.array(partial_a.cast("long"), partial_b.cast("long"))))).alias("_node")) \
        .withColumn("_level", F.lit(-1))
    full = s.where(F.col("_lo_leaf") < F.col("_hi_leaf"))
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.col("_hi_leaf") - F.col("_lo_leaf") + 1)).cast("int") + 1)
    full = full.select("*", F.explode(levels).alias("_level"))
    l_at = F.expr("shiftright(_lo_leaf + shiftleft(1L, _level) - 1, _level)")
    r_at = F.expr("shiftright(_hi_leaf, _level)")
    full = full.withColumn("_l", l_at).withColumn("_r", r_at)
    left = F.when((F.col("_l") % 2 == 1) & (F.col("_l") < F.col("_r")), F.col("_l"))
    right = F.when((F.col("_r") % 2 == 1) & ((F.col("_l") + F.col("_l") % 2) < F.col("_r")),
                   F.col("_r") - 1)
    full = full.select("*", F.explode(F.array_compact(F.array(left, right))).alias("_node"))
    cols = [c for c in states.columns] + ["_level", "_node"]
    return full.select(*cols).unionByName(partial.select(*cols))


def _order(metric: str, best: bool) -> list[Column]:
    if best:
        return [F.col(metric).desc(), F.col("_id").desc()]
    return [F.col(metric).asc(), F.col("_id").asc()]


def node_top_k(pieces: DataFrame, metric: str, best: bool, k: int) -> DataFrame:
    """Keep each full node's k best states; partial leaves are kept whole. Spark cuts every node to k
    rows within each task before it brings them together, so a node with many states is no burden."""
    rank = F.row_number().over(Window.partitionBy("_level", "_node").orderBy(*_order(metric, best)))
    top = (pieces.where(F.col("_level") >= 0).withColumn("_rk", rank).where(F.col("_rk") <= k)
           .drop("_rk"))
    return top.unionByName(pieces.where(F.col("_level") < 0))


def request_paths(asks: DataFrame, leaf_us: int = LEAF_US) -> DataFrame:
    """``request_id, at, _level, _node`` for every node on each ask's root-to-leaf path
    (``_level`` -1 is its leaf, read as a partial leaf)."""
    leaf_of = floor_div(micros("at"), leaf_us)
    path = asks.select("request_id", "at", leaf_of.alias("_leaf"),
                       F.explode(F.sequence(F.lit(-1), F.lit(MAX_LEVEL))).alias("_level"))
    return path.select("request_id", "at", "_level",
                       F.when(F.col("_level") < 0, F.col("_leaf"))
                       .otherwise(F.expr("shiftright(_leaf, greatest(_level, 0))"))
                       .alias("_node"))


def on_paths(pieces: DataFrame, paths: DataFrame) -> DataFrame:
    """Only the pieces of nodes some ask will read."""
    return pieces.join(paths.select("_level", "_node").distinct(), ["_level", "_node"],
                       "left_semi")


def top_k_at(pieces_top: DataFrame, asks: DataFrame, metric: str, best: bool, k: int,
             leaf_us: int = LEAF_US, paths: DataFrame | None = None) -> DataFrame:
    """For asks ``(request_id, at)``: ``request_id, rank, _id, title, <metric>`` as of
    each ask's time, from the node index built by ``node_top_k``."""
    path = request_paths(asks, leaf_us) if paths is None else paths
    cand = path.join(pieces_top, ["_level", "_node"], "inner").where(
        (F.col("_level") >= 0) | ((F.col("_a") <= F.col("at"))
                                  & (F.col("_b").isNull() | (F.col("at") < F.col("_b")))))
    ranked = cand.withColumn("rank", F.row_number().over(
        Window.partitionBy("request_id").orderBy(*_order(metric, best))).cast("int"))
    return ranked.where(F.col("rank") <= k).select("request_id", "rank", "_id", "title", metric)
