"""Packing tokenised documents into sequences of a fixed size with little padding.

Documents are cut at multiples of the sequence size. The pieces' length histogram, which has at
most one entry per possible length, is packed longest first, each length going to the packs with
the most free space. The result is a list of packing patterns with counts. Pieces then take their
places by their rank among the pieces of their length, so no task ever sees all documents.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cinetally.llm.staging import staged
from cinetally.llm.workers import column_function

# Spark runs a task per core; threads of the tokenizer would only hold more memory.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

SEQUENCE_TOKENS = 2048
CACHE_WORDS = 200_000
SLICE_ROWS = 250
JOINED_WORDS = 1000
# Between these two characters a token never spans, whatever surrounds them.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")


class WordTokenizer:
    """A tokenizer that encodes each distinct word once.

    Byte-level BPE never merges across a single space between two words, so a text's ids are
    its words' ids in a row.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings are ordinary text
        vocab = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocab.values()) + 1, np.int64)
        for token, number in vocab.items():  # one character stands for each byte
            self.bytes_of[number] = len(token)
        self.cache: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4")
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of distinct words; plain ones are joined into long texts, which is faster."""
        plain = [w for w in words
                 if len(w) > 1 and w[0] == " " and not w[1].isspace() and not w[-1].isspace()]
        rest = list(set(words) - set(plain))
        found = {w: ids.tobytes() for w, ids in zip(rest, self._encode(rest))}
        groups = [plain[i:i + JOINED_WORDS] for i in range(0, len(plain), JOINED_WORDS)]
        for group, ids in zip(groups, self._encode(["".join(g) for g in groups])):
            ends = np.cumsum([len(w.encode()) for w in group])
            cuts = np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1
            raw, start = ids.tobytes(), 0
            for word, end in zip(group, (4 * cuts).tolist()):
                found[word] = raw[start:end]
                start = end
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [SAFE_CUT.split(t) if "  " in t or "\0" in t or t.endswith(" ")
                 else t.replace(" ", "\0 ").split("\0") for t in texts]
        known = self.cache
        new = {w for words in split for w in words if w not in known}
        new.discard("")
        fresh = self._encode_words(list(new))
        fresh[""] = b""
        if len(known) + len(fresh) <= CACHE_WORDS:
            known.update(fresh)
            fresh = known
        get = known.get
        return [b"".join([get(w) or fresh[w] for w in words]) for words in split]


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_ids(text: Column, tokenizer_file: str, end_id: int = 1) -> Column:
    """A text's ids and ``end_id``, as a binary of little-endian unsigned 32-bit integers.

    A null text counts as empty.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(texts: pa.Array) -> pa.Array:
        words, done = _tokenizer(tokenizer_file), [pa.array([], pa.binary())]
        for i in range(0, len(texts), SLICE_ROWS):  # few Python objects at a time
            rows = [t or "" for t in texts.slice(i, SLICE_ROWS).to_pylist()]
            done.append(pa.array([ids + end for ids in words.encode(rows)], pa.binary()))
        return pa.concat_arrays(done)

    return column_function(run, T.BinaryType())(text)


def cut_pieces(docs: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Rows (doc_id, ids) cut into pieces: doc_id, start, length, doc_tokens and own ids."""
    docs = docs.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("doc_tokens"))
    return docs.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1,
                                                 F.lit(size).cast("long"))).alias("start")).select(
        "doc_id", "start", F.least(F.lit(size), F.col("doc_tokens") - F.col("start"))
        .alias("length"), "doc_tokens",
        F.substring("ids", (4 * F.col("start") + 1).cast("int"), F.lit(4 * size)).alias("ids"))


def packing_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """(count, lengths) of packs that hold the whole histogram, none over ``size``."""
    packs: list[list[tuple[int, tuple[int, ...]]]] = [[] for _ in range(size + 1)]  # by free space

    def put(count: int, lengths: tuple[int, ...]) -> None:
        if count:
            packs[size - sum(lengths)].append((count, lengths))

    for length in sorted(histogram, reverse=True):
        left, free = histogram[length], size
        while left and free >= length:  # the shortest pack first
            if not packs[free]:
                free -= 1
                continue
            count, lengths = packs[free].pop()
            used = min(count, left)
            put(count - used, lengths)
            put(used, (*lengths, length))
            left -= used
        per_pack = size // length
        put(left // per_pack, (length,) * per_pack)
        put(1 if left % per_pack else 0, (length,) * (left % per_pack))
    return [pack for same in packs for pack in same]


def _places(patterns: list[tuple[int, tuple[int, ...]]]):
    """(length, first rank, sequence of that rank, offset) of every place, sorted."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to pieces; all other columns stay.

    ``pieces`` has doc_id, start and length (1 to ``size``). It is written once, as the counts
    and the placement both read it. Equal rows are packed as separate pieces.
    """
    pieces = staged(pieces.withColumn("__block", F.spark_partition_id())
                    .withColumn("__row", F.monotonically_increasing_id()), "pieces")
    counts = staged(pieces.groupBy("length", "__block").agg(F.count("*").alias("__n")), "counts")
    histogram = {r["length"]: r["n"] for r in
                 counts.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    places = _places(packing_patterns(histogram, size))
    keys = (places[:, 0] << 48) + places[:, 1]

    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        row = np.searchsorted(keys, (lengths << 48) + ranks, side="right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(places[row, 2] + ranks - places[row, 1]), pa.array(places[row, 3])],
            ["sequence_id", "offset"])

    kind = T.StructType([T.StructField("sequence_id", T.LongType()),
                         T.StructField("offset", T.LongType())])
    before = counts.select("length", "__block", (F.sum("__n").over(
        Window.partitionBy("length").orderBy("__block")) - F.col("__n")).alias("__before"))
    within = F.row_number().over(Window.partitionBy("length", "__block").orderBy("__row")) - 1
    return (pieces.withColumn("__within", within).join(before, ["length", "__block"])
            .withColumn("__place", F.arrow_udf(place, kind)(
                F.col("length").cast("long"), F.col("__before") + F.col("__within")))
            .select(*[c for c in pieces.columns if not c.startswith("__")], "__place.*"))
