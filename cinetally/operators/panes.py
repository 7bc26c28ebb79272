"""Per-second panes, hopping windows, window ranges and trailing counts.

A hopping window of ``size`` seconds advancing by one second puts every view into
``size`` windows. Spark's ``window(ts, size, hop)`` plans that as an ``Expand`` of
``size`` projections of every view. Here views are first counted per movie and whole
second (a pane); each pane is then spread to the window starts that contain it and
summed (Li et al., "No Pane, No Gain", SIGMOD Record 2005). Both aggregates are hash
aggregates with map-side partial sums, so a movie with many views per second is
collapsed before any shuffle, and the window aggregate is keyed by
``(_id, window_start)``, which spreads a hot movie over many tasks.

Trailing counts ("last minute as of T") need no windows: they filter on the interval
and count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.categories import CATEGORIES, category_counts
from cinetally.operators.decode import DECODED_VIEWS_SQL as _VIEWS
from cinetally.functions.timecols import ceil_second, floor_second, micros, from_micros, \
    seconds_of

COUNTS = ("views",) + CATEGORIES
# A row of a window table holds the windows that begin in so many seconds. No window is longer.
PACK_S = 300
PACKED_DDL = ("_id INT, window_start TIMESTAMP, runs ARRAY<STRUCT<first: INT, windows: INT, "
              "start_only: BIGINT, half: BIGINT, full: BIGINT>>")


def as_of_column(views: DataFrame, as_of) -> Column:
    """``as_of`` as a TIMESTAMP column; by default the greatest ``ts`` among ``views``,
    evaluated once as a scalar subquery (no join)."""
    if as_of is None:
        return views.select(F.max("ts")).scalar()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (int, float)):
        return F.timestamp_millis(F.lit(int(as_of)))
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of).cast("timestamp")
    return F.lit(str(as_of)).cast("timestamp")


def view_panes(views: DataFrame) -> DataFrame:
    """``_id, pane_start, views, start_only, half, full`` per movie and whole second."""
    return (views.groupBy("_id", floor_second("ts").alias("pane_start"))
            .agg(F.count(F.lit(1)).alias("views"), *category_counts()))


def _windows_by_spreading(panes: DataFrame, size_s: int, hop_s: int, counts) -> DataFrame:
    """Spread every pane to the window starts containing it and sum them."""
    ps = F.unix_seconds("pane_start")
    first = F.ceil((ps - F.lit(size_s - 1)) / F.lit(hop_s)).cast("long") * F.lit(hop_s)
    last = F.floor(ps / F.lit(hop_s)).cast("long") * F.lit(hop_s)
    starts = F.explode(F.sequence(first, last, F.lit(hop_s).cast("long")))
    spread = panes.select("_id", starts.alias("_s"), *counts)
    return spread.groupBy("_id", "_s").agg(*[F.sum(c).alias(c) for c in counts])


def _runs(panes: DataFrame, size_s: int, counts, width: int, only: DataFrame | None = None
          ) -> DataFrame:
    """``_id, _chunk, _s, _next, <counts>``: runs of windows with equal counts that begin in
    ``[_s, _next)``, for a hop of one second.

    A window's counts only change where a pane enters (``s = p - size + 1``) or leaves
    (``s = p + 1``). Time is cut into chunks of window starts, ``width`` seconds long. A pane near
    the beginning of a chunk also lies in windows that start in the chunk before, so it is sent
    there, too. Each chunk of a movie is thus complete by itself, and the changes are added up within
    it. That takes one pass over the panes and one shuffle, and a hot movie is spread over its
    chunks. With ``only``, windows are those that start in its chunks (_id, _chunk)."""
    p, own = F.unix_seconds("pane_start"), F.floor(F.unix_seconds("pane_start") / width)
    chunks = F.array_compact(F.array(own, F.when(p - (size_s - 1) < own * width, own - 1)))
    near = panes.select("_id", p.alias("_p"), *counts, F.explode(chunks).alias("_chunk"))
    if only is not None:
        near = near.join(only, ["_id", "_chunk"], "left_semi")
    near = near.repartitionByRange("_chunk", "_id")

    def change(at: Column, sign: int) -> Column:
        return F.struct(at.alias("_s"), F.lit(sign).alias("_sign"))

    p, ends = F.col("_p"), (F.col("_chunk") + 1) * width
    changes = F.array_compact(F.array(
        change(F.greatest(p - (size_s - 1), F.col("_chunk") * width), 1),
        F.when(p + 1 < ends, change(p + 1, -1))))
    changes = near.select("_id", "_chunk", *counts, F.inline(changes)).select(
        "_id", "_chunk", "_s", *[(F.col(c) * F.col("_sign")).alias(c) for c in counts])
    order = Window.partitionBy("_chunk", "_id").orderBy("_s")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of several changes at one second, all but the last end a run without any length.
    runs = changes.select(
        "_id", "_chunk", "_s", F.coalesce(F.lead("_s").over(order), ends).alias("_next"),
        *[F.sum(c).over(upto).alias(c) for c in counts])
    return runs.where((F.col("views") > 0) & (F.col("_s") < F.col("_next")))


def _windows_by_runs(panes: DataFrame, size_s: int, counts, chunk: str | float) -> DataFrame:
    """Every window of the runs, for a hop of one second."""
    runs = _runs(panes, size_s, counts, max(int(seconds_of(chunk)), size_s))
    return runs.select("_id", F.explode(F.sequence("_s", F.col("_next") - 1)).alias("_s"), *counts)


def _with_times(windows: DataFrame, size_s: int, counts) -> DataFrame:
    """Windows whose start is the second ``_s``, with their start and end as times."""
    return windows.select("_id", F.timestamp_seconds("_s").alias("window_start"),
                          F.timestamp_seconds(F.col("_s") + F.lit(size_s)).alias("window_end"),
                          *counts)


def windows_from_panes(panes: DataFrame, size: float | str, hop: float | str = 1,
                       with_views: bool = False, chunk: str | float = "5 minutes") -> DataFrame:
    """Sum panes into every window ``[s, s + size)``, ``s`` a multiple of ``hop`` seconds.

    Only windows holding at least one view (of any category) appear.
    """
    size_s, hop_s = int(seconds_of(size)), int(seconds_of(hop))
    if size_s <= 0 or hop_s <= 0 or size_s % hop_s:
        raise ValueError("size and hop must be positive whole seconds, size a multiple of hop")
    if hop_s == 1:
        out = _windows_by_runs(panes, size_s, COUNTS, chunk)
    else:
        out = _windows_by_spreading(panes, size_s, hop_s, COUNTS)
    return _with_times(out, size_s, COUNTS if with_views else CATEGORIES)


def packed_windows(panes: DataFrame, size_s: int, only: DataFrame | None = None) -> DataFrame:
    """The windows of ``size_s`` seconds (1 s hop) in the form in which tables keep them.

    A view lies in ``size_s`` windows, so a table with a row for each would be hundreds of times as
    long as its log. Here a row holds all windows of a movie that begin in the same ``PACK_S``
    seconds, from ``window_start`` on: one entry for each run of windows with equal counts. Its size
    goes with the number of views. ``unpacked_windows`` gives the windows back."""
    run = F.struct((F.col("_s") - F.col("_chunk") * PACK_S).cast("int").alias("first"),
                   (F.col("_next") - F.col("_s")).cast("int").alias("windows"), *CATEGORIES)
    packed = _runs(panes, size_s, COUNTS, PACK_S, only).groupBy("_chunk", "_id").agg(
        F.collect_list(run).alias("runs"))
    return packed.sortWithinPartitions("_chunk", "_id").select(
        "_id", F.timestamp_seconds(F.col("_chunk") * PACK_S).alias("window_start"), "runs")


def packed_windows_near(panes: DataFrame, changed: DataFrame, size_s: int) -> DataFrame:
    """Those rows of ``packed_windows`` that have a window with a changed pane."""
    p = F.unix_seconds("pane_start")
    chunks = F.array(F.floor((p - (size_s - 1)) / PACK_S), F.floor(p / PACK_S))
    near = changed.select("_id", F.explode(chunks).alias("_chunk")).distinct()
    return packed_windows(panes, size_s, near)


def unpacked_windows(packed: DataFrame, size_s: int) -> DataFrame:
    """``_id, window_start, window_end, start_only, half, full`` for every window of a table."""
    runs = packed.select("_id", F.unix_seconds("window_start").alias("_from"), F.inline("runs"))
    first = F.col("_from") + F.col("first")
    starts = F.explode(F.sequence(first, first + F.col("windows") - 1))
    return _with_times(runs.select("_id", starts.alias("_s"), *CATEGORIES), size_s, CATEGORIES)


def hopping_windows(views: DataFrame, size: float | str, hop: float | str = 1) -> DataFrame:
    """``_id, window_start, window_end, start_only, half, full`` for every window."""
    return windows_from_panes(view_panes(views), size, hop)


def hopping_1m(views: DataFrame) -> DataFrame:
    return hopping_windows(views, 60)


def hopping_5m(views: DataFrame) -> DataFrame:
    return hopping_windows(views, 300)


def window_range(views: DataFrame, size: float | str = 60, as_of=None) -> DataFrame:
    """Each movie's windows of ``size`` seconds (1 s hop) whose start lies in
    ``[T - size, T]``, both ends included, over all views.

    Only views that can fall in such a window (``[T - size, T + size)``) are read, so
    the filter reaches the scan when T is a literal.
    """
    size_s = seconds_of(size)
    t = as_of_column(views, as_of)
    lo = from_micros(micros(t) - F.lit(int(size_s * 1_000_000)))
    near = views.where((F.col("ts") >= floor_second(lo))
                       & (F.col("ts") < from_micros(micros(t) + F.lit(int(size_s * 1_000_000)))))
    return (hopping_windows(near, size_s)
            .where((F.col("window_start") >= lo) & (F.col("window_start") <= t)))


def trailing_counts(views: DataFrame, horizon: float | str, as_of=None) -> DataFrame:
    """``_id, start_only, half, full`` over views with ``ts`` in ``[C - horizon, C)``
    and ``ts <= T``, C being T rounded up to a whole second. Movies without such
    views have no row."""
    t = as_of_column(views, as_of)
    c = ceil_second(t)
    lo = from_micros(micros(c) - F.lit(int(seconds_of(horizon) * 1_000_000)))
    recent = views.where((F.col("ts") >= lo) & (F.col("ts") < c) & (F.col("ts") <= t))
    return recent.groupBy("_id").agg(*category_counts())


def last_minute(views: DataFrame, as_of=None) -> DataFrame:
    return trailing_counts(views, 60, as_of)


def last_five_minutes(views: DataFrame, as_of=None) -> DataFrame:
    return trailing_counts(views, 300, as_of)


# Reference SQL (DuckDB). The default as-of time is the greatest view time; C is its
# round-up to a whole second, in microseconds.
PANES_SQL = f"""
SELECT _id, to_timestamp(sec) AS pane_start, count(*) AS views,
       count(*) FILTER (WHERE view_category = 'start_only') AS start_only,
       count(*) FILTER (WHERE view_category = 'half') AS half,
       count(*) FILTER (WHERE view_category = 'full') AS "full"
FROM (SELECT *, epoch_ms(ts) // 1000 AS sec FROM ({_VIEWS})) GROUP BY _id, sec
"""


def _hopping_sql(size: int) -> str:
    return f"""
SELECT _id, to_timestamp(s) AS window_start, to_timestamp(s + {size}) AS window_end,
       CAST(sum(start_only) AS BIGINT) AS start_only, CAST(sum(half) AS BIGINT) AS half,
       CAST(sum("full") AS BIGINT) AS "full"
FROM (SELECT _id, unnest(range(epoch_ms(pane_start) // 1000 - {size - 1},
                               epoch_ms(pane_start) // 1000 + 1)) AS s,
             start_only, half, "full" FROM ({PANES_SQL}))
GROUP BY _id, s
"""


HOPPING_1M_SQL = _hopping_sql(60)
HOPPING_5M_SQL = _hopping_sql(300)

LIVE_WINDOWS_SQL = f"""
SELECT 60 AS window_seconds, * FROM ({HOPPING_1M_SQL})
UNION ALL SELECT 300, * FROM ({HOPPING_5M_SQL})
"""

_AS_OF = f"(SELECT max(ts) FROM ({_VIEWS}))"
WINDOWS_OF_LAST_DAY_SQL = f"""
SELECT * FROM ({LIVE_WINDOWS_SQL}) WHERE window_start >= {_AS_OF} - INTERVAL 1 DAY
"""
_C_US = f"((epoch_us({_AS_OF}) + 999999) // 1000000 * 1000000)"


def _window_range_sql(size: int) -> str:
    return f"""
SELECT * FROM ({_hopping_sql(size)})
WHERE epoch_us(window_start) >= epoch_us({_AS_OF}) - {size * 1_000_000}
  AND window_start <= {_AS_OF}
"""


WINDOW_RANGE_SQL = _window_range_sql(60)
WINDOW_RANGE_5M_SQL = _window_range_sql(300)


def _trailing_sql(size: int) -> str:
    return f"""
SELECT _id,
       count(*) FILTER (WHERE view_category = 'start_only') AS start_only,
       count(*) FILTER (WHERE view_category = 'half') AS half,
       count(*) FILTER (WHERE view_category = 'full') AS "full"
FROM ({_VIEWS})
WHERE epoch_us(ts) >= {_C_US} - {size * 1_000_000} AND epoch_us(ts) < {_C_US}
  AND ts <= {_AS_OF}
GROUP BY _id
"""


LAST_MINUTE_SQL = _trailing_sql(60)
LAST_FIVE_MINUTES_SQL = _trailing_sql(300)
