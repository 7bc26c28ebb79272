"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Distinct fingerprints meet in buckets that share chosen bit blocks: with ``max_bits`` differing
bits spread over ``max_bits + 2`` blocks, at least two blocks agree, so every pair of blocks is a
bucket key. Inside a bucket the fingerprints are sorted by Gray rank and indexed in a hierarchy.
An upper node stores the bit patterns all its members share. Two nodes whose shared patterns
differ too much are dropped with all their members; two nodes that cannot differ too much are
linked as a whole. Only a spanning forest of each bucket's links leaves the task.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.llm.components import connected_components, least_labels
from cinetally.llm.staging import staged
from cinetally.llm.workers import column_function

WORDS = 4
MAX_BITS = 4
SEED = 42
FAN = 4
FRONTIER = 1_000_000
BUCKET_ROWS = 50_000


def fingerprint_text(text: str | None, words: int = WORDS) -> int:
    """The 64-bit fingerprint of the lower-cased word shingles; 0 for a text without words."""
    found = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    stops = (ends[min(words, len(found)) - 1:] - 1).tolist()
    starts = [0, *ends[:len(stops) - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[i:i + 4096].view(np.uint8))
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint(text: Column, words: int = WORDS) -> Column:
    """The fingerprint of a text column as a (signed) long. Null texts count as empty."""
    def run(texts: pa.Array) -> pa.Array:
        codes = [fingerprint_text(t, words) for t in texts.to_pylist()]
        return pa.array(np.array(codes, np.uint64).view(np.int64))

    return column_function(run, T.LongType())(text)


def _levels(group: np.ndarray, codes: np.ndarray):
    """The hierarchy from the leaves up: (bits all members have, bits any has, first child)."""
    levels = [(codes, codes, np.arange(len(codes) + 1))]
    while True:
        ones, some, _ = levels[-1]
        new_group = np.concatenate(([True], group[1:] != group[:-1]))
        if new_group.all():
            return levels
        begin = np.flatnonzero(new_group)
        place = np.arange(len(group)) - np.repeat(begin, np.diff([*begin, len(group)]))
        first = np.flatnonzero(place % FAN == 0)
        levels.append((np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(some, first),
                       np.append(first, len(group))))
        group = group[first]


def bucket_forest(group: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code, the position of the first code that it is connected to in its group.

    Codes are unsigned 64-bit, sorted by group and Gray rank.
    """
    levels = _levels(group, codes)
    leaf = [np.arange(len(codes))]  # each node's first leaf
    for _, _, first in levels[1:]:
        leaf.append(leaf[-1][first[:-1]])
    label = np.arange(len(codes))
    top = np.arange(len(levels[-1][0]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        depth, a, b = todo.pop()
        ones, some, first = levels[depth]
        least = np.bitwise_count((ones[a] & ~some[b]) | (ones[b] & ~some[a]))
        most = np.bitwise_count((some[a] | some[b]) & ~(ones[a] & ones[b]))
        linked = (most <= max_bits) & (least <= max_bits)
        near = (least <= max_bits) & ~linked
        whole = linked & (a == b)
        begin = leaf[depth][a[whole]] + 1
        more = np.append(leaf[depth], len(codes))[a[whole] + 1] - begin
        inner = np.repeat(begin - np.cumsum(more) + more, more) + np.arange(more.sum())
        apart = linked & (a != b)
        label = least_labels(len(codes), np.concatenate((np.arange(len(codes)), inner,
                                                         leaf[depth][a[apart]])),
                             np.concatenate((label, inner - 1, leaf[depth][b[apart]])))
        a, b = a[near], b[near]
        if not len(a) or not depth:
            continue
        pairs = []
        for i in range(FAN):
            for j in range(FAN):
                x, y = first[a] + i, first[b] + j
                fits = (x < first[a + 1]) & (y < first[b + 1]) & ((a != b) | (i <= j))
                pairs.append((x[fits], y[fits]))
        x, y = (np.concatenate(p) for p in zip(*pairs))
        todo += [(depth - 1, x[i:i + FRONTIER], y[i:i + FRONTIER])
                 for i in range(0, len(x), FRONTIER)]
    return label


def _blocks(bits: list[int], n: int) -> list[int]:
    """``n`` masks that share out the given bit positions."""
    return [sum(1 << b for b in part.tolist()) for part in np.array_split(np.array(bits), n)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keyed(codes: DataFrame, max_bits: int) -> DataFrame:
    """(bucket, code) so that any two codes at most ``max_bits`` apart share a bucket.

    A bucket over ``BUCKET_ROWS`` rows is split again by blocks of its remaining bits.
    """
    masks = [x | y for x, y in combinations(_blocks(list(range(64)), max_bits + 2), 2)]
    rows = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("key"))
        for i, m in enumerate(masks)])).alias("at")).select("code", "at.*")
    large = (rows.groupBy("part", "key").count().where(F.col("count") > BUCKET_ROWS)
             .select("part", "key", F.lit(True).alias("large")))
    finer = [F.array(*[F.xxhash64("part", "key", F.lit(j), F.col("code").bitwiseAND(
        F.lit(_signed(sub)))) for j, sub in enumerate(
            _blocks([b for b in range(64) if not m >> b & 1], max_bits + 1))]) for m in masks]
    split = F.element_at(F.array(*finer), F.col("part") + 1)
    return rows.join(large, ["part", "key"], "left").select("code", F.explode(
        F.when(F.col("large"), split).otherwise(F.array(F.xxhash64("part", "key")))
    ).alias("bucket"))


def near_links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct codes at most ``max_bits`` apart."""
    def search(batches):
        rows = [(b["bucket"].to_numpy(), b["code"].to_numpy()) for b in batches]
        if not rows:
            return
        bucket, code = (np.concatenate(x) for x in zip(*rows))
        code = code.view(np.uint64)
        rank = code.copy()
        for shift in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(shift)
        order = np.lexsort((rank, bucket))
        bucket, code = bucket[order], code[order]
        shared = np.zeros(len(code), bool)  # codes alone in their bucket have no links
        shared[1:] |= bucket[1:] == bucket[:-1]
        shared[:-1] |= bucket[1:] == bucket[:-1]
        bucket, code = bucket[shared], code[shared]
        if len(code):
            label = bucket_forest(bucket, code, max_bits)
            own = label != np.arange(len(code))
            yield pa.RecordBatch.from_arrays([pa.array(code[own].view(np.int64)),
                                              pa.array(code[label[own]].view(np.int64))],
                                             ["a", "b"])

    return (_keyed(codes, max_bits).repartition("bucket").select("bucket", "code")
            .mapInArrow(search, "a long, b long"))


def _components(codes: DataFrame, max_bits: int) -> DataFrame:
    """Add to distinct codes the component that they belong to."""
    links = near_links(codes, max_bits)
    found = connected_components(links).select(F.col("node").alias("code"), "component")
    return (codes.join(found, "code", "left")
            .withColumn("component", F.coalesce("component", "code")))


def duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS, words: int = WORDS) -> DataFrame:
    """(doc_id, code, component_id) per document; the id is the least doc_id of its group.

    Rows with a null doc_id keep their code and join groups, but never name one, unless all
    rows of the group are null.
    """
    marked = staged(docs.select("doc_id", fingerprint(F.col("text"), words).alias("code")), "codes")
    codes = marked.groupBy("code").agg(F.min("doc_id").alias("least"))
    codes = staged(_components(codes, max_bits), "groups")
    names = codes.groupBy("component").agg(F.min("least").alias("component_id"))
    return marked.join(codes.join(names, "component").select("code", "component_id"), "code")


def without_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS,
                            words: int = WORDS) -> DataFrame:
    """One document of each near-duplicate group; same columns.

    The row with the least doc_id stays, and one without a doc_id only if its whole group has
    none. Of several such rows one stays. Rows that share a doc_id are separate documents.
    """
    # Written first: the rows' numbers must be the same each time they are read.
    rows = staged(docs.withColumn("__row", F.monotonically_increasing_id())
                  .withColumn("__code", fingerprint(F.col("text"), words)), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("__row").alias("row"))
    codes = staged(rows.groupBy(F.col("__code").alias("code")).agg(F.min(place).alias("first")),
                   "codes")
    first = _components(codes, max_bits).groupBy("component").agg(F.min("first").alias("first"))
    return (rows.join(first.select(F.col("first.row").alias("__row")), "__row", "left_semi")
            .select(*docs.columns))
