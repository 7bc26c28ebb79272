"""Readers for the two topic logs and the API request log.

A log can be read as stored files (batch), as a growing folder of files (stream), or
straight from a Kafka topic. Every reader returns the same envelope,
``seq BIGINT, ts TIMESTAMP, key STRING, value STRING``, with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.schemas import API_REQUEST_SCHEMA, RAW_LOG_SCHEMA

ENVELOPE = ("seq", "ts", "key", "value")


def read_log(spark: SparkSession, path: str, partitions: int | None = None) -> DataFrame:
    """Read a stored topic export (parquet) with the declared envelope schema.

    ``partitions`` deals the rows out to so many tasks before their payloads are parsed. It
    helps where an export is one file with one row group, which a single task would parse. Copies
    of a log position go to the same task, so removing them later takes no further shuffle.
    """
    log = spark.read.schema(RAW_LOG_SCHEMA).parquet(path)
    return log.repartition(partitions, "seq") if partitions else log


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                    ) -> DataFrame:
    """Read a folder of topic export files as a stream, same schema as ``read_log``.

    New files dropped into the folder are picked up as they arrive. A path naming a
    single file streams that file: its folder is watched with a name filter.
    """
    reader = spark.readStream.schema(RAW_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def kafka_envelope(kafka_records: DataFrame) -> DataFrame:
    """Project rows of Spark's Kafka source to the log envelope.

    The Kafka offset is the log position; topics with several partitions get a
    position that is unique across partitions by packing the partition number into
    the high bits.
    """
    seq = (F.col("partition").cast("long") * F.lit(1 << 40)) + F.col("offset")
    return kafka_records.select(
        seq.alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka_log(spark: SparkSession, bootstrap_servers: str, topic: str,
                   stream: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """Read a topic through Spark's Kafka connector (needs the connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return kafka_envelope(raw)


def unique_records(log: DataFrame) -> DataFrame:
    """One row per log position.

    A restarted sink writes a range of records again with the same ``seq``; those
    copies are identical, so any one of them stands for the record. Producer retries
    carry a new ``seq`` and are kept. The shuffle is on ``seq``, which is nearly unique,
    so it spreads evenly whatever the skew of keys or movies.
    """
    return log.distinct()


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the API request log with its declared schema."""
    return spark.read.schema(API_REQUEST_SCHEMA).parquet(path)


def table_path(data_dir: str, table: str) -> str:
    """Location of one stored table in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"
