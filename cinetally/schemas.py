"""Declared schemas of the inputs and outputs. Nothing is inferred."""

from pyspark.sql import types as T

# One record of an exported topic: log position, record time, record key, JSON payload.
RAW_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# One request served by the read API.
API_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
])

VIEWS_DDL = "seq BIGINT, ts TIMESTAMP, key STRING, _id INT, title STRING, view_category STRING"
LIKES_DDL = "seq BIGINT, ts TIMESTAMP, key STRING, _id INT, score DOUBLE"
REJECTED_DDL = "seq BIGINT, ts TIMESTAMP, key STRING, value STRING, reason STRING"
PAIRS_DDL = ("view_seq BIGINT, like_seq BIGINT, view_ts TIMESTAMP, like_ts TIMESTAMP, "
             "_id INT, title STRING, score DOUBLE")
PANES_DDL = ("_id INT, pane_start TIMESTAMP, views BIGINT, start_only BIGINT, half BIGINT, "
             "full BIGINT")



def _struct(ddl: str) -> T.StructType:
    """Build a StructType from a flat "name TYPE, ..." list without a running session."""
    types = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
             "DOUBLE": T.DoubleType(), "TIMESTAMP": T.TimestampType()}
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, types[kind]))
    return T.StructType(fields)


VIEWS_SCHEMA = _struct(VIEWS_DDL)
LIKES_SCHEMA = _struct(LIKES_DDL)
REJECTED_SCHEMA = _struct(REJECTED_DDL)
PAIRS_SCHEMA = _struct(PAIRS_DDL)
PANES_SCHEMA = _struct(PANES_DDL)
