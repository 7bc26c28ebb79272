"""Jobs over a folder of stored corpus tables, one function per result.

Each takes ``(spark, data_dir)``. Files of public tokenizers are found in ``tokenizer_dir``, which
defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.llm import archives, bpe, codes, languages, lines, packing, pii, quality, scoring, \
    search, simhash, vectors
from cinetally.llm.staging import staged
from cinetally.session import scratch_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _remainder(n: int) -> Column:
    """A fixed split of the documents, by their number's check sum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % n


def packed_sequences(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a check sum."""
    ids = packing.token_ids(F.col("text"), _file("byte_bpe_50k.json", tokenizer_dir))
    pieces = packing.cut_pieces(
        _table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the least doc_id of its near-duplicate group."""
    groups = simhash.duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                         "component_id")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents, a seventh of them held out from training."""
    held_out = _remainder(7) == 2
    docs = _table(spark, data_dir, "documents").withColumn("train", ~held_out)
    return scoring.score_texts(docs).withColumn("held_out", held_out)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of pattern matches, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.personal_data(F.col("text"), pii.fit_spans(docs))
                        .alias("found"))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        own = F.filter(base, lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["by_pattern"])
    return found.select(
        "doc_id", *map(count, pii.KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures and whether it passes the rules."""
    docs = _table(spark, data_dir, "documents")
    measured = staged(docs.select("doc_id", quality.measures(F.col("text")).alias("m")), "measures")
    cutoffs = quality.fit_cutoffs(measured, _table(spark, data_dir, "labels"))
    m = F.col("m")
    return measured.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines",
                           "m.n_repeat_words", quality.base_failed(m).alias("base_failed"),
                           quality.kept(m, cutoffs).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near duplicates, and the least vec_id of its group."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without later copies of line runs that repeat in the corpus."""
    return lines.without_repeated_runs(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; a third is held out from learning."""
    held_out = _remainder(3) == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    prototypes = languages.learn_prototypes(docs.where(~held_out))
    found = docs.select("doc_id", languages.predict(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang")
                        .alias("lang_pred"), "found.score")


def encoded_documents(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the bytes decoded from them."""
    ranks = _file("byte_bpe_50k.tiktoken", tokenizer_dir)
    tokens = _table(spark, data_dir, "documents").select(
        "doc_id", bpe.encode(F.col("text"), ranks).alias("tokens"))
    return tokens.select(
        "doc_id", F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("tokens"), ranks), 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives that hold each payload once, as read back from them."""
    path = f"{scratch_dir(spark, 'archives')}/warc"
    archives.write_archives(_table(spark, data_dir, "pages"), path)
    return archives.resolved(archives.read_archives(spark, path))


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's compact code, with its error and that of all vectors with its label."""
    coded, books = codes.quantise(_table(spark, data_dir, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0")))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(code, "").alias("code"), "error", "label_error",
        F.lit(codes.codebook_digest(books)).alias("codebooks_sha256"))
