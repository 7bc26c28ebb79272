"""Taking back quarantined records with numbers written as text. All payloads are made up."""

import tempfile

from cinetally.plans import jobs as J
from cinetally.schemas import RAW_LOG_SCHEMA
from tests import fixtures as FX

VIEWS = [
    '{"_id": 1, "title": "Alpha", "view_category": "half"}',
    '{"_id": "1", "title": "Alpha", "view_category": "full"}',
    '{"_id": "12.0", "title": "Delta", "view_category": "half"}',
    '{"_id": " 12", "title": "Delta", "view_category": "half"}',
    '{"_id": "012", "title": "Delta", "view_category": "half"}',
    '{"_id": "12\\n", "title": "Delta", "view_category": "half"}',
    '{"_id": "12.5", "title": "Delta", "view_category": "half"}',
    '{"_id": "12", "title": 5, "view_category": "half"}',
    '{"_id": "NaN", "title": "Delta", "view_category": "half"}',
    '{"_id": null, "title": "Delta", "view_category": "half"}',
    '["12"]', "not json", None,
]
LIKES = ['{"_id": "1", "score": "4.5"}', '{"_id": 1, "score": ""}', '{"_id": 1, "score": 2}']


def _log(spark, payloads):
    return spark.createDataFrame([(i, FX.at(1000 * i), "k", p) for i, p in enumerate(payloads)],
                                 RAW_LOG_SCHEMA)


def test_recovered_records_count_once(spark):
    root = tempfile.mkdtemp(prefix="cinetally-recovery-")
    J.build_movie_stores(spark, _log(spark, VIEWS), _log(spark, LIKES), root)
    found = J.recover_quarantined_records(spark, root)
    assert sorted((r["log"], r["seq"], r["_id"], r["title"], r["score"])
                  for r in found.collect()) == [
        ("like_log", 0, 1, None, 4.5), ("view_log", 1, 1, "Alpha", None),
        ("view_log", 2, 12, "Delta", None)]
    for _ in range(2):  # a second run changes nothing
        stores = {r["_id"]: (r["views"], r["half"], r["full"], r["score_sum"], r["total"])
                  for r in J.read_movie_stores(spark, root).collect()}
        assert stores == {1: (2, 1, 1, 13.0, 4), 12: (1, 1, 0, 6.5, 2)}
        assert {r["seq"] for r in J.read_quarantine(spark, root, "views").collect()} == set(
            range(3, len(VIEWS)))
        assert [r["seq"] for r in J.read_quarantine(spark, root, "likes").collect()] == [1]
        assert J.recover_quarantined_records(spark, root).isEmpty()


def test_recovery_frees_shuffle_files(spark, tmp_path, shuffle_files):
    J.build_movie_stores(spark, _log(spark, VIEWS), _log(spark, LIKES), str(tmp_path))
    J.recover_quarantined_records(spark, str(tmp_path))
    assert not shuffle_files()
