"""Batch jobs that write tables: idempotent reruns, exactly-once merges, partitioning.
All records are made up for the tests."""

import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinetally.operators import decode as D
from cinetally.operators import pairs as PR
from cinetally.operators import panes as PN
from cinetally.plans import from_tables as Q
from cinetally.plans import jobs as J
from cinetally.plans import tables
from cinetally.streaming import movie_stores as S
from tests import fixtures as FX


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _time_encodings(spark, path):
    """How the files of a table store the starts of windows, in a session with Spark's own settings
    for times."""
    files = [p.removeprefix("file:") for p in spark.read.parquet(path).inputFiles()]
    groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files]
    return {e for g in groups for i in range(g.num_columns)
            if g.column(i).path_in_schema == "window_start" for e in g.column(i).encodings}


@pytest.fixture
def plain_times(spark):
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "INT96")
    yield
    assert spark.conf.get(name) == "INT96"
    spark.conf.set(name, before)


def test_written_windows_take_little_space(spark, plain_times):
    root = tempfile.mkdtemp(prefix="cinetally-space-")
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    for name in ("hopping_1m", "hopping_5m"):
        assert _time_encodings(spark, f"{root}/{name}") == {"DELTA_BINARY_PACKED"}


def test_windows_of_screened_logs_take_little_space(spark, plain_times):
    root = tempfile.mkdtemp(prefix="cinetally-space-")
    J.screen_viewers(spark, root, spark.createDataFrame([("a",)], "key STRING"))
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    assert _time_encodings(spark, f"{root}/hopping_5m") == {"DELTA_BINARY_PACKED"}


def test_windows_left_by_an_erasure_take_little_space(spark, plain_times):
    root, left = (tempfile.mkdtemp(prefix="cinetally-space-") for _ in range(2))
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    J.erase_viewers(spark, root, spark.createDataFrame([("a",)], "key STRING"), f"{left}/new")
    assert _time_encodings(spark, f"{left}/new/hopping_5m") == {"DELTA_BINARY_PACKED"}


def test_windows_with_recovered_records_take_little_space(spark, plain_times):
    root = tempfile.mkdtemp(prefix="cinetally-space-")
    text = FX.log_df(spark, [(98, FX.at(1), "z", '{"_id":"7","title":"G","view_category":"full"}')])
    J.build_movie_stores(spark, FX.view_log(spark).union(text), FX.like_log(spark), root)
    assert J.recover_quarantined_records(spark, root).count() == 1
    assert _time_encodings(spark, f"{root}/hopping_5m") == {"DELTA_BINARY_PACKED"}


def _check_window_tables(spark, root, log):
    """The tables have a row or two for each view, not one for each of its windows."""
    cols = ["_id", "window_start", "window_end", "start_only", "half", "full"]
    views = D.decode_views(log)
    for size, name in ((60, "hopping_1m"), (300, "hopping_5m")):
        assert spark.read.parquet(f"{root}/{name}").count() <= 2 * views.count()
        assert _rows(J.read_windows(spark, root, size), cols) == _rows(
            PN.hopping_windows(views, size), cols)


def test_window_tables_grow_with_views_not_with_window_length(spark):
    root = tempfile.mkdtemp(prefix="cinetally-space-")
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    _check_window_tables(spark, root, FX.view_log(spark))


def test_window_tables_of_screened_logs_grow_with_views(spark):
    root = tempfile.mkdtemp(prefix="cinetally-space-")
    J.screen_viewers(spark, root, spark.createDataFrame([("a",)], "key STRING"))
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    _check_window_tables(spark, root, FX.view_log(spark).where("key is null or key != 'a'"))


def test_window_tables_left_by_an_erasure_grow_with_views(spark):
    root, left = (tempfile.mkdtemp(prefix="cinetally-space-") for _ in range(2))
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    J.erase_viewers(spark, root, spark.createDataFrame([("b",)], "key STRING"), f"{left}/new")
    _check_window_tables(spark, f"{left}/new", FX.view_log(spark).where("key is null or key != 'b'"))


def test_window_tables_with_recovered_records_grow_with_views(spark):
    root = tempfile.mkdtemp(prefix="cinetally-space-")
    row = (98, FX.at(1), "z", '{"_id":%s,"title":"G","view_category":"full"}')
    text, number = (FX.log_df(spark, [(*row[:3], row[3] % i)]) for i in ('"7"', "7"))
    J.build_movie_stores(spark, FX.view_log(spark).union(text), FX.like_log(spark), root)
    J.recover_quarantined_records(spark, root)
    _check_window_tables(spark, root, FX.view_log(spark).union(number))


def test_ingest_rerun_writes_each_record_once(spark):
    root = tempfile.mkdtemp(prefix="cinetally-ingest-")
    bad = FX.log_df(spark, [(99, FX.at(1), "z", "{oops")])
    log = FX.view_log(spark).unionByName(bad)
    J.ingest(spark, log, "views", root)
    typed = J.ingest(spark, log, "views", root)
    assert typed.count() == len(FX.VIEWS)
    assert [r.seq for r in J.read_quarantine(spark, root, "views").collect()] == [99]


def test_upsert_score_totals_pairs_across_batches(spark):
    root = tempfile.mkdtemp(prefix="cinetally-scores-")
    vlog, llog = FX.view_log(spark), FX.like_log(spark)
    J.upsert_score_totals(spark, vlog.where(F.col("seq") <= 3), llog.where(F.col("seq") > 3), root)
    J.upsert_score_totals(spark, vlog.where(F.col("seq") > 3), llog.where(F.col("seq") <= 3), root)
    J.upsert_score_totals(spark, vlog, llog, root)  # everything again: no change
    cols = ["_id", "title", "score_sum", "total"]
    expected = PR.score_totals(PR.view_like_pairs(D.decode_views(vlog), D.decode_likes(llog)))
    assert _rows(J.read_score_totals(spark, root), cols) == _rows(expected, cols)


def test_a_merge_reads_only_the_records_of_near_dates(spark):
    root = tempfile.mkdtemp(prefix="cinetally-dates-")
    day = 86_400_000
    rows = [(n, "a", n * day, 1, "Alpha", "full") for n in range(6)]
    J.upsert_view_totals(spark, FX.view_log(spark, rows), root)
    records = J._records(spark, root, "views")
    files = records.added(["2024-01-03"]).inputFiles()
    assert files and all("_date=2024-01-03" in f for f in files)
    late = FX.view_log(spark, [(9, "a", 2 * day + 5, 1, "Alpha", "half"), rows[2]])
    totals = J.upsert_view_totals(spark, late, root)
    assert [r.views for r in totals.collect()] == [7]


def test_late_views_rewrite_only_the_panes_of_their_hours(spark):
    root = tempfile.mkdtemp(prefix="cinetally-panes-") + "/panes"
    views = D.decode_views(FX.view_log(spark))
    J.publish_window_panes(spark, views, root)

    def files(name):
        return set(spark.read.parquet(f"{root}/{name}").inputFiles())
    first, stored = files("view_panes"), files("views")
    late = D.decode_views(FX.view_log(spark, [(20, "x", 7_200_000, 1, "Alpha", "half"),
                                              (21, "x", 7_200_400, 1, "Alpha", "full")]))
    J.publish_window_panes(spark, late.where("seq = 20"), root)
    J.publish_window_panes(spark, late, root)  # one of them is stored already
    J.publish_window_panes(spark, late, root)
    cols = ["_id", "pane_start", "views", "start_only", "half", "full"]
    assert _rows(J.read_panes(spark, root), cols) == _rows(
        PN.view_panes(views.unionByName(late)), cols)
    assert first < files("view_panes") and stored < files("views")
    assert all("/date=2024-01-01/hour=2/" in f for f in files("view_panes") - first)
    read = spark.read.parquet(f"{root}/views").where(J._in_hours(late))
    # Nothing is left to filter once the partitions are chosen.
    assert ") Filter " not in read._jdf.queryExecution().executedPlan().toString()
    J.publish_window_panes(spark, views, root)  # a rerun leaves the same table
    assert J.read_panes(spark, root).count() == PN.view_panes(views).count() + 1
    one = J.read_panes(spark, root, movie_id=1, start=FX.at(7_000_000), end=FX.at(8_000_000))
    assert one.count() == 1
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "hour" in plan


def test_latest_view_time_passes_over_rejected_records(spark):
    """The newest accepted view may lie far behind newer records that were rejected."""
    folder = tempfile.mkdtemp(prefix="cinetally-latest-")
    for name, log, want in (
            ("far", FX.view_log(spark).unionByName(
                FX.log_df(spark, [(99, FX.at(9_000_000_000), "z", "{oops")])), FX.at(590_000)),
            ("none", FX.log_df(spark, [(99, FX.at(5), "z", "{oops")]), None),
            ("empty", FX.view_log(spark).limit(0), None)):
        log.write.parquet(f"{folder}/{name}/view_log.parquet")
        latest = spark.range(1).select(
            F.unix_micros(Q.latest_view_time(spark, f"{folder}/{name}"))).first()[0]
        assert latest == (want and round(want.timestamp() * 1_000_000))
        assert Q.last_minute(spark, f"{folder}/{name}").count() == (1 if want else 0)


def test_build_movie_stores_rerun_replaces(spark):
    root = tempfile.mkdtemp(prefix="cinetally-stores-")
    J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    out = J.build_movie_stores(spark, FX.view_log(spark), FX.like_log(spark), root)
    got = {r["_id"]: (r["views"], r["score_sum"], r["total"]) for r in out.collect()}
    assert got == {1: (5, 18.0, 4), 2: (2, 1.0, 1), 3: (1, None, 0), 4: (1, 4.0, 1)}
    assert J.read_windows(spark, root, 300).count() == 741 + 600 + 300 + 300


def test_erased_viewers_leave_every_table(spark):
    folder = tempfile.mkdtemp(prefix="cinetally-erase-")
    bad = FX.log_df(spark, [(99, FX.at(1), "a", "{oops"), (98, FX.at(1), "A", "{oops")])
    J.build_movie_stores(spark, FX.view_log(spark).unionByName(bad), FX.like_log(spark),
                         f"{folder}/0")

    def erase(step, *keys):
        rows = J.erase_viewers(spark, f"{folder}/{step}", spark.createDataFrame(
            [(k,) for k in keys], "key STRING"), f"{folder}/{step + 1}")
        return {r["_id"]: (r["views"], r["score_sum"], r["total"]) for r in rows.collect()}

    want = {2: (2, 1.0, 1), 3: (1, None, 0), 4: (1, 4.0, 1)}
    assert erase(0, "a", "nobody", None) == want
    # A copy of an erased record arrives later.
    (spark.read.parquet(f"{folder}/0/views").where("key = 'a'").limit(1)
     .write.mode("append").parquet(f"{folder}/1/views"))
    assert erase(1) == want
    for name in ("views", "likes", "views_rejected", "likes_rejected"):
        assert spark.read.parquet(f"{folder}/2/{name}").where("key = 'a'").isEmpty()
    assert [r.seq for r in J.read_quarantine(spark, f"{folder}/2", "views").collect()] == [98]
    windows = spark.read.parquet(f"{folder}/2/hopping_1m", f"{folder}/2/hopping_5m")
    assert windows.where("_id = 1").isEmpty()


def test_erased_viewers_stay_out_of_later_ingests(spark):
    """Batch and continuous ingest drop records of screened accounts, also rejected ones."""
    folder = tempfile.mkdtemp(prefix="cinetally-screen-")
    bad = FX.log_df(spark, [(99, FX.at(1), "a", "{oops"), (98, FX.at(1), "a ", "{oops")])
    log, likes = FX.view_log(spark).unionByName(bad), FX.like_log(spark)
    J.build_movie_stores(spark, log, likes, f"{folder}/old")
    keys = spark.createDataFrame([("a",), (None,)], "key STRING")
    J.erase_viewers(spark, f"{folder}/old", keys, f"{folder}/new")
    J.build_movie_stores(spark, log, likes, f"{folder}/new")  # all records arrive once more
    kept = [(r.log, r.seq) for r in J.read_records(spark, f"{folder}/new").collect()]
    want = [("view_log", s) for s, key, *_ in FX.VIEWS if key != "a"] + [("view_log", 98)] + [
        ("like_log", s) for s, key, *_ in FX.LIKES if key != "a"]
    assert sorted(kept) == sorted(want)

    J.screen_viewers(spark, f"{folder}/live", keys)
    log.write.parquet(f"{folder}/views")
    likes.write.parquet(f"{folder}/likes")
    S.run_movie_stores(spark, f"{folder}/views", f"{folder}/likes", f"{folder}/live",
                       parts=("views", "likes", "totals"))
    live = S.StoreLayout(f"{folder}/live")
    kept = [(log, r.seq) for log, kind in (("view_log", "views"), ("like_log", "likes"))
            for r in S.read_records(spark, live, kind).collect()]
    assert sorted(kept) == sorted(want)
    assert {r["_id"] for r in S.read_view_totals(spark, live).collect()} == {2, 3, 4}
