"""Spans of time in the top-k lists against lists ranked anew at every instant. All records are made up."""

import random

import pytest

from cinetally.operators import decode as D
from cinetally.operators import pairs as PR
from cinetally.operators import spans as SP
from cinetally.plans.from_tables import staged
from tests import fixtures as FX


def _records(seed):
    """Few movies and whole seconds, so that counts and times tie; some views are a day early."""
    draw = random.Random(seed)
    views = [(n, draw.choice(["a", "b", None]), 1000 * draw.choice([draw.randrange(240), 60, -86_400]),
              draw.choice([-3, 1, 1, 2, 3, 4, 5]), "Title", "full") for n in range(90)]
    likes = [(n, draw.choice(["a", "b", None]), 1000 * draw.randrange(240), 9, draw.randrange(5) / 2)
             for n in range(25)]
    return views, likes


def _spans(board, events, k):
    """``events``: (time, movie, score)."""
    best, spans, since = board.startswith("best"), [], {}
    for now in sorted({t for t, _, _ in events}):
        values = {}
        for t, movie, score in events:
            if t <= now:
                values.setdefault(movie, []).append(score)
        if board.endswith("score"):
            values = {m: sum(s) / len(s) for m, s in values.items()}
        else:
            values = {m: len(s) for m, s in values.items()}
        listed = {m for _, m in sorted(((v, m) for m, v in values.items()), reverse=best)[:k]}
        spans += [(board, m, since.pop(m), now) for m in set(since) - listed]
        since.update({m: now for m in listed - set(since)})
    return spans + [(board, m, t, None) for m, t in since.items()]


@pytest.mark.parametrize("seed, chunk", [(1, "1 second"), (2, "1 minute"), (3, "1 day")])
def test_spans_equal_lists_ranked_at_every_instant(spark, seed, chunk):
    view_rows, like_rows = _records(seed)
    views = D.decode_views(FX.view_log(spark, view_rows))
    pairs = PR.view_like_pairs(views, D.decode_likes(FX.like_log(spark, like_rows))).cache()
    viewed = [(r.ts, r._id, 0) for r in views.collect()]
    scored = [(max(r.view_ts, r.like_ts), r._id, r.score) for r in pairs.collect()]
    want = [s for board, events in (("best_views", viewed), ("worst_views", viewed),
                                    ("best_score", scored), ("worst_score", scored))
            for s in _spans(board, events, 2)]
    got = [tuple(r) for r in SP.leaderboard_history(
        views, pairs, 2, chunk, stage=lambda df, name: staged(spark, df, name)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_no_records_give_no_spans(spark):
    views = D.decode_views(FX.view_log(spark, []))
    pairs = PR.view_like_pairs(views, D.decode_likes(FX.like_log(spark, [])))
    assert SP.leaderboard_history(views, pairs).collect() == []
