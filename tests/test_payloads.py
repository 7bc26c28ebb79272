"""Payload validation: which JSON payloads decode, and why others are rejected.

Every payload here is made up for the test, including the deliberately broken ones.
"""

import datetime as dt

import pytest

from cinetally.operators import decode as D
from cinetally.schemas import RAW_LOG_SCHEMA

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

VIEW_CASES = [
    ('{"_id":1,"title":"A","view_category":"half","x":1}', (1, "A", "half")),
    ('{"_id":1.0,"title":"A","view_category":"half"}', (1, "A", "half")),
    ('{ "view_category" : "half" , "title":"A", "_id": 12 }', (12, "A", "half")),
    ('{"_id":1e3,"title":"","view_category":" half"}', (1000, "", " half")),
    ('{"_id":-2147483648,"title":"caf\\u00e9","view_category":"full"}',
     (-2147483648, "café", "full")),
    ('{"_id":1.5,"title":"A","view_category":"half"}', None),
    ('{"_id":"1","title":"A","view_category":"half"}', None),
    ('{"_id":3000000000,"title":"A","view_category":"half"}', None),
    ('{"_id":2147483648,"title":"A","view_category":"half"}', None),
    ('{"_id":1,"title":5,"view_category":"half"}', None),
    ('{"_id":1,"view_category":"half"}', None),
    ('{"_id":1,"title":null,"view_category":"half"}', None),
    ('{"_id":1,"title":"A"}', None),
    ('{"_id":null,"title":"A","view_category":"half"}', None),
    ("{'_id':1,'title':'A','view_category':'half'}", None),
    ('{"_id":1,"title":"A","view_category":"ha', None),
    ('[1]', None),
    ('"just a string"', None),
    (None, None),
]

LIKE_CASES = [
    ('{"_id":1,"score":4}', (1, 4.0)),
    ('{"_id":1,"score":4.0}', (1, 4.0)),
    ('{"_id":1,"score":4.5e0}', (1, 4.5)),
    ('{"_id":12.0,"score":-1}', (12, -1.0)),
    ('{"_id":1,"score":"4.5"}', None),
    ('{"_id":1,"score":"NaN"}', None),
    ('{"_id":1,"score":NaN}', None),
    ('{"_id":1,"score":null}', None),
    ('{"_id":1}', None),
    ('{"_id":12.25,"score":3}', None),
    ('{"_id":"12","score":3}', None),
]


def _log(spark, payloads):
    rows = [(i + 1, T0, "k", p) for i, (p, _) in enumerate(payloads)]
    return spark.createDataFrame(rows, RAW_LOG_SCHEMA)


@pytest.mark.parametrize("decode,reject,cases,cols", [
    (D.decode_views, D.rejected_views, VIEW_CASES, ["_id", "title", "view_category"]),
    (D.decode_likes, D.rejected_likes, LIKE_CASES, ["_id", "score"]),
])
def test_accept_or_reject(spark, decode, reject, cases, cols):
    log = _log(spark, cases)
    accepted = {r.seq: tuple(r[c] for c in cols) for r in decode(log).collect()}
    rejected = {r.seq: r.reason for r in reject(log).collect()}
    for i, (payload, expected) in enumerate(cases):
        seq = i + 1
        if expected is None:
            assert seq not in accepted, payload
            assert rejected.get(seq), payload
        else:
            assert accepted.get(seq) == expected, payload
            assert seq not in rejected, payload
    assert set(accepted) | set(rejected) == set(range(1, len(cases) + 1))


def test_replayed_copies_count_once_and_retries_twice(spark):
    payload = '{"_id":1,"title":"A","view_category":"half"}'
    rows = [(1, T0, "k", payload), (1, T0, "k", payload), (2, T0, "k", payload)]
    log = spark.createDataFrame(rows, RAW_LOG_SCHEMA)
    assert sorted(r.seq for r in D.decode_views(log).collect()) == [1, 2]


def test_fail_fast_stops_on_bad_record(spark):
    log = _log(spark, [('{"_id":1,"score":"x"}', None)])
    with pytest.raises(Exception, match="rejected record"):
        D.assert_no_rejects(D.validate_likes(log)).collect()


def test_reason_counts_cover_every_rejected_record(spark):
    views = _log(spark, VIEW_CASES)
    likes = _log(spark, LIKE_CASES)
    counts = D.rejected_reason_counts(D.rejected_views(views), D.rejected_likes(likes)).collect()
    total = {log: sum(r.records for r in counts if r.log == log) for log in ("view_log", "like_log")}
    assert total == {"view_log": sum(1 for _, e in VIEW_CASES if e is None),
                     "like_log": sum(1 for _, e in LIKE_CASES if e is None)}
    assert all(r.reason for r in counts)
