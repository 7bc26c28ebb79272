"""Physical plans: no Python UDF, no cartesian product, top-k without a global sort,
filters and column pruning reaching the scan."""

from pyspark.sql import functions as F

from cinetally.operators import history as H
from cinetally.operators import panes as PN
from cinetally.plans import from_tables as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_or_cartesian(spark, small_dir):
    for name in ("movie_cards", "view_like_pairs", "hopping_5m", "serve_card_requests",
                 "serve_leaderboard_requests", "running_mean_score"):
        plan = _plan(getattr(Q, name)(spark, small_dir))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_top_k_is_take_ordered(spark, small_dir):
    plan = _plan(Q.best_by_views(spark, small_dir))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(Q.replayed_records(spark, small_dir))
    assert "ReadSchema: struct<seq:bigint>" in plan


def test_windows_read_the_log_once(spark, small_dir):
    for name in ("hopping_1m", "hopping_5m"):
        assert _plan(getattr(Q, name)(spark, small_dir)).count("FileScan parquet") == 1


def test_windows_come_in_the_order_of_time(spark):
    """So files store them in little space. The views are made up for the test."""
    views = spark.range(2000).selectExpr(
        "cast(id % 50 as int) as _id", "timestamp_seconds(id * 7) as ts", "'half' as view_category")
    parts = PN.hopping_5m(views).select(
        F.floor(F.unix_seconds("window_start") / 300)).rdd.glom().collect()
    assert sum(len(rows) for rows in parts) > 300_000
    for rows in parts:
        assert rows == sorted(rows)


def test_time_index_is_cut_to_k_before_its_only_shuffle(spark):
    """The states are made up for the test."""
    pieces = spark.range(1000).selectExpr(
        "cast(id as int) as _id", "id as views", "0 as _level", "id % 3 as _node")
    plan = _plan(H.node_top_k(pieces, "views", True, 10))
    assert plan.count("Exchange ") == 1
    assert "WindowGroupLimit" in plan[plan.index("Exchange "):]
