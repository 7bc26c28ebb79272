"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written and read
again before the next stage. All but the last keep the columns of ``documents``, and further ones.
A null text counts as empty. Rows are told apart by themselves, not by ``doc_id``, which may be null
or reused. Every stage takes an empty table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import lines, packing, pii, quality, simhash
from cinetally.llm.staging import staged


# Bytes and rows that Spark hands to Python at once; longer texts go one at a time.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
                "spark.sql.execution.arrow.maxRecordsPerBatch": "2000"}


def _limit_batches(spark: SparkSession) -> None:
    for name, value in BATCH_LIMITS.items():
        spark.conf.set(name, value)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; cutoffs come from the table of labels.

    Null, empty and very short texts fail. Equal texts share their fate.
    """
    _limit_batches(spark)
    m = quality.measures(F.col("text"))  # worked out twice, as a copy of all texts costs more disk
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    cutoffs = quality.fit_cutoffs(docs.select("doc_id", m.alias("m")), labels)
    return (docs.withColumn("__m", m).where(quality.kept(F.col("__m"), cutoffs))
            .select(*docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of line runs that repeat across documents. No document goes; one whose
    lines all stand elsewhere is left with an empty text."""
    return _recounted(lines.without_repeated_runs(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the least doc_id, or any if none has one."""
    _limit_batches(spark)
    return simhash.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind. Null and empty texts stay as they are."""
    _limit_batches(spark)
    return _recounted(docs.withColumn("text", pii.redacted(F.col("text"), pii.fit_spans(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into sequences; each row is a piece of a document with its ids. A null or
    empty text is a piece with the end token alone."""
    _limit_batches(spark)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = packing.token_ids(F.col("text"), path)
    return packing.pack(packing.cut_pieces(docs.select("doc_id", ids.alias("ids"))))


def _recounted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents. The session's batch limits are as before
    afterwards."""
    before = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    try:
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        for name, stage in STAGES:
            docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
        return docs
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
