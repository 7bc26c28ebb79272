"""Scoring texts with a word bigram model kept in Elias-Fano tries.

Words are sent to shards by hash, together with the word before them. A shard counts its words
over the training texts and builds a trie: words on the upper level, and below each word the words
seen before it. The upper level points to where each word's range of the lower level begins. In the
lower level, each number counts on from the last one of the range before. So both are monotone, and
are stored in Elias-Fano form, with quantised smoothed probabilities, in memory-mapped files. The
shard then looks up all its word pairs, each in its word's range only, and returns one partial sum
per text.

The probability of w after v is (c(v, w) + m(v) * p(w)) / (c(v) + m(v)), with p(w) from single
words and m(v) from how frequent v is. Its logarithm is a term known where w is counted minus a
term known where v is counted, so each word needs only its own shard.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.staging import staged

END = np.uint64(xxhash.xxh64_intdigest(b"", 0))  # no word is empty
CHUNK_CHARS = 8_000_000
# Words with over 1 / FREQUENT_PARTS of all training tokens form classes by doubling frequency.
# There are fewer than FREQUENT_PARTS such words, whatever the input's size.
FREQUENT_PARTS = 1 << 18
RARE_WEIGHT = 30.0
CODE_BITS = 40  # of a previous word's hash and class, told apart per word
CLASS_BITS = 5
STEP = 1 / 4096  # of stored logarithms


class EliasFano:
    """A sorted array of integers as packed high bits and short low parts."""

    def __init__(self, values: np.ndarray, folder: str, name: str):
        self.n = len(values)
        top = int(values[-1]) if self.n else 0
        self.low_bits = np.uint64(max(0, (top // max(self.n, 1)).bit_length() - 1))
        mask = (np.uint64(1) << self.low_bits) - np.uint64(1)
        high = (values >> self.low_bits).astype(np.int64)
        bits = np.zeros(-(-(self.n + (int(high[-1]) if self.n else 0) + 2) // 64) * 64, bool)
        bits[high + np.arange(self.n)] = True
        low_type = next(t for t, b in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32),
                                       (np.uint64, 64)) if self.low_bits <= b)
        self.low = mapped((values & mask).astype(low_type), folder, name + "-low")
        self.bits = mapped(np.packbits(bits), folder, name + "-high")
        ones = np.concatenate(([0], np.cumsum(bits.reshape(-1, 64).sum(axis=1))))
        self.ones, self.zeros = ones, 64 * np.arange(len(ones)) - ones
        self.mask = mask

    def at(self, index: np.ndarray) -> np.ndarray:
        """The values at these positions."""
        word = np.searchsorted(self.ones, index, side="right") - 1
        left, place = index - self.ones[word], word * 64  # the value's one bit is the left-th here
        for byte in range(8):
            ones = np.bitwise_count(self.bits[place // 8])
            skip = (left >= ones) & (place == word * 64 + byte * 8) & (byte < 7)
            left, place = left - np.where(skip, ones, 0), place + np.where(skip, 8, 0)
        own, open_ = self.bits[place // 8], np.ones(len(index), bool)
        for bit in range(8):
            one = (own >> (7 - bit)) & 1 > 0
            open_ &= ~(one & (left == 0))
            left, place = left - (open_ & one), place + open_
        return (place - index).astype(np.uint64) << self.low_bits | self.low[index]

    def _before(self, high: np.ndarray) -> np.ndarray:
        """How many values have a high part below ``high``: the place of the high-th zero."""
        word = np.searchsorted(self.zeros, high, side="left") - 1
        word = np.maximum(word, 0)
        left = high - self.zeros[word]
        place = word * 64
        for byte in range(8):
            ones = np.bitwise_count(self.bits[np.minimum(word * 8 + byte, len(self.bits) - 1)])
            skip = (left > 8 - ones) & (place == word * 64 + byte * 8)
            left = left - np.where(skip, 8 - ones, 0)
            place = place + np.where(skip, 8, 0)
        own = self.bits[np.minimum(place // 8, len(self.bits) - 1)]
        for bit in range(8):
            more = left > 0
            left = left - (more & ((own >> (7 - bit)) & 1 == 0))
            place = place + more
        return np.where(high > 0, place - high, 0)

    def find(self, wanted: np.ndarray, start: np.ndarray | int = 0,
             stop: np.ndarray | int | None = None) -> np.ndarray:
        """Positions of values, or -1 where they are missing: the successor of each, compared.

        Only positions from ``start`` to before ``stop`` are searched.
        """
        if not self.n:
            return np.full(len(wanted), -1)
        high = (wanted >> self.low_bits).astype(np.int64)
        high_end = int(self.zeros[-1])
        inside = high < high_end
        low = wanted & self.mask
        first = self._before(np.where(inside, high, 0))
        last = self._before(np.where(inside, high + 1, 0))
        last = np.where(inside, np.minimum(last, self.n if stop is None else stop), first)
        first = np.minimum(np.maximum(first, start), last)
        end = last.copy()
        while (open_ := first < last).any():
            middle = (first + last) // 2
            below = open_ & (self.low[np.minimum(middle, self.n - 1)] < low)
            first, last = np.where(below, middle + 1, first), np.where(open_ & ~below, middle, last)
        hit = (first < end) & (self.low[np.minimum(first, self.n - 1)] == low)
        return np.where(hit, first, -1)


def mapped(values: np.ndarray, folder: str, name: str) -> np.ndarray:
    """The array, written to a file and mapped into memory; an empty one cannot be mapped."""
    if not values.size:
        return values
    path = os.path.join(folder, name + ".npy")
    np.save(path, values)
    return np.load(path, mmap_mode="r")


class Trie:
    """Words 0 to n - 1, and below each the codes of words before it, with quantised logarithms.

    The pairs (word, code) come sorted and once each, their codes as places in ``codes``.
    """

    def __init__(self, n: int, codes: np.ndarray, word: np.ndarray, place: np.ndarray,
                 logs: np.ndarray, folder: str):
        starts = np.concatenate(([0], np.cumsum(np.bincount(word, minlength=n))))
        self.pointers = EliasFano(starts.astype(np.uint64), folder, "pointers")
        self.codes = EliasFano(codes, folder, "codes")
        ends = starts[1:][np.diff(starts) > 0]
        used = np.cumsum(place[ends - 1] + 1)  # numbers that each range and those before take up
        base = np.repeat(np.concatenate(([0], used[:-1])), np.diff(np.concatenate(([0], ends)))) \
            if len(ends) else np.zeros(0, np.int64)
        self.before = EliasFano((place + 1 + base).astype(np.uint64), folder, "before")
        self.logs = mapped(np.round(logs / STEP).astype(np.int32), folder, "logs")

    def find(self, word: np.ndarray, times: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Stored logarithms of pairs, NaN for pairs never seen.

        Each word belongs to the next so many codes in ``before``.
        """
        if not self.before.n:
            return np.full(len(before), np.nan)
        start, stop = (self.pointers.at(word + i).astype(np.int64) for i in (0, 1))
        base = np.where(start > 0, self.before.at(np.maximum(start - 1, 0)), np.uint64(0))
        start, stop, base = (np.repeat(x, times) for x in (start, stop, base))
        place = self.codes.find(before)
        at = self.before.find((place + 1).astype(np.uint64) + base, start, stop)
        return np.where((place < 0) | (at < 0), np.nan, self.logs[np.maximum(at, 0)] * STEP)


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words, with END after each text, and tokens per text."""
    digest, words, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        own = (text or "").encode().lower().split()
        own.append(b"")
        words += own
        sizes.append(len(own))
    return np.fromiter(map(digest, words), np.uint64, len(words)), np.array(sizes)


def _chunks(batch: pa.RecordBatch):
    """Slices of a batch with a bounded number of characters, or one text."""
    sizes = [len(t) if t else 0 for t in batch["text"].to_pylist()]
    group = np.cumsum(sizes) // CHUNK_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return [batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): hashes and numbers of all tokens of the rows' texts."""
    def count(batches):
        for batch in batches:
            for part in _chunks(batch):
                words, n = np.unique(_tokens(part["text"].to_pylist())[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                                 ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


class Corpus:
    """Totals of the training texts, and their frequent words."""

    def __init__(self, counts: DataFrame, shards: int):
        self.tokens, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                                F.count("*")).first()
        rows = (counts.where(F.col("n") * FREQUENT_PARTS > self.tokens).toArrow())
        words = rows["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.frequent, self.n = words[order], rows["n"].to_numpy()[order]
        self.spread = self.n * 4 * shards > self.tokens  # too many for one shard
        self.shards = shards

    def look_up(self, words: np.ndarray) -> np.ndarray:
        """Positions among the frequent words, or -1."""
        if not len(self.frequent):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
        return np.where(self.frequent[at] == words, at, -1)

    def classes(self, n: np.ndarray) -> np.ndarray:
        """0 for rare words, else 1 or more by doubling frequency."""
        share = np.maximum(n, 1) * (FREQUENT_PARTS / max(self.tokens, 1))
        return np.where(share > 1, np.floor(np.log2(np.maximum(share, 1))) + 1, 0).astype(np.uint64)

    def weight(self, classes: np.ndarray) -> np.ndarray:
        """m(v) by class: about as many as the class's words have tokens."""
        level = 2.0 ** classes.astype(float) * self.tokens / FREQUENT_PARTS
        return np.where(classes > 0, np.maximum(level, RARE_WEIGHT), RARE_WEIGHT)


FIELDS = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("train", pa.binary()),
                    ("doc_ids", pa.binary()), ("words", pa.binary()), ("sizes", pa.binary()),
                    ("texts", pa.binary()), ("before", pa.binary())])
SUMS = pa.schema([("first", pa.int64()), ("doc_ids", pa.binary()), ("texts", pa.binary()),
                  ("sums", pa.binary())])
FIELDS_SQL = ("shard int, first long, train binary, doc_ids binary, words binary, sizes binary, "
              "texts binary, before binary")


def _send(corpus: Corpus):
    """Texts to one packed row per chunk and shard: occurrences sorted by word."""
    def run(batches):
        for batch in batches:
            for part in _chunks(batch):
                words, sizes = _tokens(part["text"].to_pylist())
                owner = np.repeat(np.arange(len(sizes), dtype=np.uint32), sizes)
                at = corpus.look_up(words)
                kind = np.where(at >= 0, corpus.classes(corpus.n[at]) if len(corpus.n) else 0, 0)
                code = (words >> np.uint64(64 - CODE_BITS + CLASS_BITS)
                        | kind.astype(np.uint64) << np.uint64(CODE_BITS - CLASS_BITS))
                before = np.roll(code, 1)  # the first word follows an END, as its text begins
                before[0] = code[-1]
                wide = (at >= 0) & corpus.spread[at] if len(corpus.n) else at >= 0
                shard = ((words ^ np.where(wide, before * np.uint64(0x9E3779B97F4A7C15),
                                           np.uint64(0)) >> np.uint64(7))
                         % np.uint64(corpus.shards)).astype(np.int32)
                order = np.lexsort((words, shard))
                cuts = np.searchsorted(shard[order], np.arange(corpus.shards + 1))
                first = part["row"][0].as_py()
                train = np.packbits(part["train"].to_numpy(zero_copy_only=False)).tobytes()
                ids = _pack_ids(part["doc_id"].cast(pa.int64()))
                rows = []
                for s in range(corpus.shards):
                    own = order[cuts[s]:cuts[s + 1]]
                    names = s == first % corpus.shards
                    if len(own) or names:
                        distinct, n = np.unique(words[own], return_counts=True)
                        rows.append((s, first, train, ids if names else None, distinct.tobytes(),
                                     n.astype(np.uint32).tobytes(), owner[own].tobytes(),
                                     np.ascontiguousarray(before[own].view(np.uint8).reshape(-1, 8)
                                                          [:, :CODE_BITS // 8]).tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), FIELDS)], schema=FIELDS)
    return run


def _pack_ids(ids: pa.Array) -> bytes:
    known = np.array([i is not None for i in ids.to_pylist()], np.int64)
    return np.stack((known, ids.fill_null(0).to_numpy())).tobytes()


def _score(corpus: Corpus):
    """One shard's packed rows to partial sums per text, one packed row per chunk."""
    def run(batches):
        rows = [row for batch in batches for row in batch.to_pylist()]
        if rows:
            yield from score_shard(rows)

    def score_shard(rows):
        distinct = [np.frombuffer(r["words"], np.uint64) for r in rows]
        sizes = [np.frombuffer(r["sizes"], np.uint32) for r in rows]
        owner = [np.frombuffer(r["texts"], np.uint32) for r in rows]
        words = np.unique(np.concatenate(distinct))
        place = [np.searchsorted(words, d) for d in distinct]
        word = [np.repeat(p, n) for p, n in zip(place, sizes)]
        train = [np.unpackbits(np.frombuffer(r["train"], np.uint8)).astype(bool) for r in rows]
        codes = []
        for r, w in zip(rows, word):
            wide = np.zeros((len(w), 8), np.uint8)
            wide[:, :CODE_BITS // 8] = np.frombuffer(r["before"], np.uint8).reshape(
                len(w), CODE_BITS // 8)
            codes.append(wide.view(np.uint64).ravel())
        learned = [t[o] for t, o in zip(train, owner)]
        words_learned = np.concatenate([w[t] for w, t in zip(word, learned)])
        n = np.bincount(words_learned, minlength=len(words))
        at = corpus.look_up(words)
        if len(corpus.n):
            n = np.where(at >= 0, corpus.n[at], n)  # spread words are counted elsewhere too
        single = (n + 1) / (corpus.tokens + corpus.distinct + 1)
        base, context = np.log10(single), np.log10(n + corpus.weight(corpus.classes(n)))

        def unseen(w, code):  # m(v) * p(w)
            return corpus.weight(code >> np.uint64(CODE_BITS - CLASS_BITS)) * single[w]

        known, code_at = np.unique(np.concatenate([c[t] for c, t in zip(codes, learned)]),
                                   return_inverse=True)
        # A task can't hold 2 ** 32 words or codes, so both fit into one number.
        pairs, seen = np.unique(words_learned << 32 | code_at, return_counts=True)
        first, second = pairs >> 32, pairs & 0xFFFFFFFF
        with tempfile.TemporaryDirectory() as folder:
            trie = Trie(len(words), known, first, second,
                        np.log10(seen + unseen(first, known[second])), folder)
            for r, p, times, w, code, o in zip(rows, place, sizes, word, codes, owner):
                logs = trie.find(p, times, code)
                logs = np.where(np.isnan(logs), np.log10(unseen(w, code)), logs) - context[w]
                total = np.stack([np.bincount(o, x) for x in (None, n[w] > 0, base[w], logs)])
                texts = np.flatnonzero(total[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], f.type) for x, f in zip(
                        (r["first"], r["doc_ids"], texts.astype(np.uint32).tobytes(),
                         total[:, texts].tobytes()), SUMS)], schema=SUMS)
    return run


def _add_up(batches):
    """The shards' partial sums of each chunk to one row per text."""
    chunks: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            chunk = chunks.setdefault(row["first"], [None, np.zeros((4, 0))])
            texts = np.frombuffer(row["texts"], np.uint32)
            if row["doc_ids"] is not None:
                chunk[0] = row["doc_ids"]
            if len(texts):
                missing = max(0, int(texts[-1]) + 1 - chunk[1].shape[1])
                chunk[1] = np.pad(chunk[1], ((0, 0), (0, missing)))
                chunk[1][:, texts] += np.frombuffer(row["sums"]).reshape(4, -1)
    for ids, sums in chunks.values():
        known, ids = np.frombuffer(ids, np.int64).reshape(2, -1)
        tokens, seen = sums[:2].astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, mask=known == 0), *map(pa.array, (tokens, seen, sums[2], sums[3]))],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Score all texts with a model of those marked for training.

    ``docs`` has doc_id, text and train (boolean). Returns one row per row of ``docs``: doc_id,
    n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score
    (log10, single words with one added to each count) and score (log10, the bigram model).
    A null text is an empty one; a null mark means no training.
    """
    spark = docs.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    counts = staged(word_counts(docs.where("train")), "words")
    corpus = Corpus(counts, shards)
    sent = (docs.withColumn("row", F.monotonically_increasing_id())
            .mapInArrow(_send(corpus), FIELDS_SQL))
    parts = sent.repartitionById(shards, F.col("shard")).mapInArrow(
        _score(corpus), "first long, doc_ids binary, texts binary, sums binary")
    return parts.repartition("first").mapInArrow(
        _add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(corpus.tokens).cast("long"))
