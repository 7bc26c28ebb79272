"""Continuous jobs replayed over files: stream equals batch, across stops and restarts,
and late records are handled as the lateness bound says. All records are made up."""

import tempfile

from pyspark.sql import functions as F

from cinetally.operators import decode as D
from cinetally.operators import panes as PN
from cinetally.plans import tables
from cinetally.streaming import movie_stores as S
from tests import fixtures as FX


def _write(spark, df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_late_records_dropped_from_panes_but_counted_in_totals(spark):
    src = tempfile.mkdtemp(prefix="cinetally-src-")
    root = tempfile.mkdtemp(prefix="cinetally-store-")
    base = FX.VIEWS
    runs = [
        base,
        [(10, "d", 200_000_000, 4, "Delta", "half")],
        [(11, "a", 100_500, 1, "Alpha", "half"), (12, "d", 199_000_000, 4, "Delta", "half")],
    ]
    for i, rows in enumerate(runs):
        _write(spark, FX.view_log(spark, rows), f"{src}/views", f"part={i}")
        S.run_movie_stores(spark, f"{src}/views", f"{src}/likes", root,
                           parts=("views", "totals", "panes"))
    layout = S.StoreLayout(root)
    totals = {r["_id"]: (r["views"], r["title"]) for r in S.read_view_totals(spark, layout).collect()}
    assert totals[1] == (6, "Alpha II") and totals[4] == (3, "Delta")
    panes = S.read_view_panes(spark, layout)
    late = F.col("pane_start") == F.lit(FX.at(100_000)).cast("timestamp")
    # seq 11 is more than a day behind the newest record: dropped from its pane.
    assert panes.where((F.col("_id") == 1) & late).first()["views"] == 1
    # seq 12 is out of order but within a day: kept.
    kept = F.col("pane_start") == F.lit(FX.at(199_000_000)).cast("timestamp")
    assert panes.where((F.col("_id") == 4) & kept).count() == 1


def test_folds_on_schedule_change_no_rows_and_leave_old_dates_alone(spark, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    src = tempfile.mkdtemp(prefix="cinetally-src-")
    root = tempfile.mkdtemp(prefix="cinetally-store-")
    days = [[(10 * d + i, k, 2 * d * 86_400_000 + ms, m, t, c) for i, k, ms, m, t, c in FX.VIEWS]
            for d in range(3)]
    table = S.StoreLayout(root).table(spark, "hopping_1m")
    folders = []
    for i, rows in enumerate([days[0][:5], days[0][5:], days[1], days[2]]):
        _write(spark, FX.view_log(spark, rows), f"{src}/views", f"part={i}")
        S.run_movie_stores(spark, f"{src}/views", f"{src}/likes", root, parts=("views", "windows"))
        folders.append(table._state()[1])
    assert all(len(own) == 1 for own in folders[-1].values())
    assert folders[1]["2024-01-01"] == folders[-1]["2024-01-01"]  # not written again
    cols = ["_id", "window_start", "start_only", "half", "full"]
    live = S.read_windows(spark, S.StoreLayout(root)).where("window_seconds = 60")
    views = D.decode_views(FX.view_log(spark, sum(days, [])))
    assert _rows(live, cols) == _rows(PN.hopping_1m(views), cols)


def test_live_window_tables_grow_with_views(spark):
    """A table has a row or two for each view, not one for each of its windows."""
    src, root = (tempfile.mkdtemp(prefix=f"cinetally-{name}-") for name in ("src", "store"))
    _write(spark, FX.view_log(spark), f"{src}/views", "part=0")
    S.run_movie_stores(spark, f"{src}/views", f"{src}/likes", root, parts=("views", "windows"))
    for name in S.WINDOW_TABLES.values():
        rows = S.StoreLayout(root).table(spark, name).read().count()
        assert 0 < rows <= 2 * len(FX.VIEWS)


def test_continuous_job_frees_shuffle_files_and_packs_state(spark, shuffle_files):
    src, root = (tempfile.mkdtemp(prefix=f"cinetally-{name}-") for name in ("src", "store"))
    _write(spark, FX.view_log(spark), src, "views")
    _write(spark, FX.like_log(spark), src, "likes")
    S.run_movie_stores(spark, f"{src}/views", f"{src}/likes", root)
    assert not shuffle_files()
    with open(f"{S.StoreLayout(root).checkpoint('pairs')}/offsets/0") as offsets:
        assert '"spark.sql.streaming.stateStore.compression.codec":"zstd"' in offsets.read()
