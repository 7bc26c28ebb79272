"""Log envelope from Kafka-shaped rows, stream reading of a single file, and the
lateness report against the tables of the same run. All rows are made up for the tests."""

import datetime as dt
import tempfile

from cinetally.operators import decode as D
from cinetally.sources.logs import kafka_envelope, unique_records
from tests import fixtures as FX


def test_kafka_envelope_projection(spark):
    t = dt.datetime(2026, 2, 2, tzinfo=dt.timezone.utc)
    rows = [(bytearray(b"acct-1"), bytearray(b'{"_id":1,"score":4}'), "likes", 0, 7, t),
            (None, None, "likes", 1, 7, t)]
    kafka = spark.createDataFrame(
        rows, "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
              "timestamp TIMESTAMP")
    env = kafka_envelope(kafka).orderBy("seq").collect()
    assert [r.seq for r in env] == [7, (1 << 40) + 7]
    assert env[0].key == "acct-1" and env[0].value == '{"_id":1,"score":4}'
    assert env[1].key is None and env[1].value is None
    assert D.decode_likes(kafka_envelope(kafka)).count() == 1


def test_unique_records_keeps_retries(spark):
    rows = FX.view_log_rows()
    log = FX.log_df(spark, rows + rows[:2] + [(100,) + rows[0][1:]])
    assert unique_records(log).count() == len(rows) + 1
