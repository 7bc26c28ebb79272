"""Expected values worked out by hand on a 16-record fixture (tests/fixtures.py)."""

import pytest
from pyspark.sql import functions as F
from cinetally.operators import decode as D
from cinetally.operators import pairs as PR
from cinetally.operators import panes as PN
from tests import fixtures as FX


@pytest.fixture(scope="module")
def views(spark):
    return D.decode_views(FX.view_log(spark)).cache()


@pytest.fixture(scope="module")
def likes(spark):
    return D.decode_likes(FX.like_log(spark)).cache()


@pytest.fixture(scope="module")
def pairs(views, likes):
    return PR.view_like_pairs(views, likes).cache()


def as_of():
    return FX.at(FX.AS_OF_MS)


def rows_by_id(df, cols):
    return {r["_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_pairs_bounds_fanout_and_null_keys(pairs):
    got = sorted((r.view_seq, r.like_seq) for r in pairs.collect())
    # -30 s and +30 s are inside, 30.001 s is not; a like near two views pairs twice;
    # the like's own _id is ignored; null keys never match.
    assert got == [(1, 1), (2, 2), (2, 3), (3, 5), (4, 6), (5, 6)]


def test_score_totals(pairs):
    got = rows_by_id(PR.score_totals(pairs), ["title", "score_sum", "total"])
    assert got == {1: ("Alpha", 18.0, 4), 2: ("Beta", 1.0, 1), 4: ("Delta", 4.0, 1)}


def test_running_mean(pairs):
    got = [r.running_mean for r in PR.running_mean_score(pairs, chunk="1 minute")
           .where(F.col("_id") == 1).orderBy("pair_ts", "view_seq", "like_seq").collect()]
    assert got == [5.0, 4.5, 4.5, 4.5]


def test_window_row_counts(views):
    def per_movie(df):
        return rows_by_id(df.groupBy("_id").count(), ["count"])

    assert per_movie(PN.hopping_1m(views)) == {1: (182,), 2: (120,), 3: (60,), 4: (60,)}
    assert per_movie(PN.hopping_5m(views)) == {1: (741,), 2: (600,), 3: (300,), 4: (300,)}


def test_trailing_counts(views):
    last = rows_by_id(PN.last_minute(views, as_of()), ["start_only", "half", "full"])
    five = rows_by_id(PN.last_five_minutes(views, as_of()), ["start_only", "half", "full"])
    # Movie 2's view in the interval has an unknown category: a row of zeros.
    assert last == {1: (1, 0, 0), 2: (0, 0, 0)}
    assert five == {1: (1, 1, 1), 2: (0, 0, 0), 3: (0, 0, 1)}
