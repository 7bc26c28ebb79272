"""Byte-level BPE: texts to token ids and back, with pre-tokenisation by array scans.

Each character gets a class (letter, number, space that leads a word, ...). A small automaton
over these classes knows where tokens' pieces begin. Composing two of its transition functions
gives another of a small fixed set, so composition is one table lookup and associative: all
characters' states follow from a few doubling steps over whole arrays, without a regex. The
pieces are merged by rank once each and cached.
"""

from __future__ import annotations

import base64
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_CHARS = 2_000_000
CACHE_PIECES = 400_000

# Character classes. Lookahead is part of the class: LEAD is a space before a character that is
# not white space, INNER is white space before white space or the end, LONE any other white
# space; SHORT and LONG are apostrophes before the endings s, t, m, d and re, ve, ll.
LETTER, NUMBER, OTHER, LEAD, INNER, LONE, SHORT, LONG, BREAK = range(9)
# States after a character: in a run of letters, numbers, others or white space; after a leading
# space; after a finished piece; with one or two letters of an ending still to come.
IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACE, LED, DONE, ONE_MORE, TWO_MORE = range(8)

# Where a piece goes on: (state, class) -> next state. Any other pair begins a new piece.
CONTINUES = {
    (IN_LETTERS, LETTER): IN_LETTERS, (LED, LETTER): IN_LETTERS,
    (ONE_MORE, LETTER): DONE, (TWO_MORE, LETTER): ONE_MORE,
    (IN_NUMBERS, NUMBER): IN_NUMBERS, (LED, NUMBER): IN_NUMBERS,
    (IN_OTHERS, OTHER): IN_OTHERS, (LED, OTHER): IN_OTHERS,
    (IN_OTHERS, SHORT): IN_OTHERS, (LED, SHORT): IN_OTHERS,
    (IN_OTHERS, LONG): IN_OTHERS, (LED, LONG): IN_OTHERS,
    (IN_SPACE, INNER): IN_SPACE,
}
BEGINS = (IN_LETTERS, IN_NUMBERS, IN_OTHERS, LED, IN_SPACE, DONE, ONE_MORE, TWO_MORE, DONE)
# Unicode white space.
WHITE = (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
         0x205F, 0x3000)


@lru_cache(maxsize=1)
def _automaton():
    """(function per class, product table, value of constant functions or -1, piece starts)."""
    generators = [tuple(CONTINUES.get((s, c), BEGINS[c]) for s in range(8)) for c in range(9)]
    functions = list(dict.fromkeys(generators))
    for f in functions:  # grows until closed under composition
        for g in generators:
            if (h := tuple(g[s] for s in f)) not in functions:
                functions.append(h)
    number = {f: i for i, f in enumerate(functions)}
    product = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions],
                       np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else -1 for f in functions], np.int8)
    starts = np.array([[(s, c) not in CONTINUES for c in range(9)] for s in range(8)])
    return np.array([number[g] for g in generators], np.uint8), product, constant, starts


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER)
                      for c in range(0x110000)], np.uint8)
    table[list(WHITE)] = INNER
    return table


def piece_starts(codes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Positions where pieces begin, breaks included.

    ``codes`` are code points of several texts, each with a separator before it and one after
    the last; ``breaks`` are the separators' positions.
    """
    kind = _classes()[codes]
    kind[breaks] = BREAK
    white = kind == INNER
    before_word = np.append(~white[1:] & (kind[1:] != BREAK), False)
    kind[white & before_word] = LONE
    kind[white & before_word & (codes == 32)] = LEAD
    for i in np.flatnonzero(codes[:-1] == ord("'")):
        ending = "".join(map(chr, codes[i + 1:i + 3]))
        if kind[i] == OTHER and kind[i + 1] == LETTER:
            kind[i] = (SHORT if ending[0] in "stmd" else
                       LONG if ending in ("re", "ve", "ll") and kind[i + 2] == LETTER else OTHER)
    of_class, product, constant, starts = _automaton()
    scan, step = of_class[kind], 1
    while (constant[scan] < 0).any():
        scan = np.concatenate((scan[:step], product[scan[:-step], scan[step:]]))
        step *= 2
    state = constant[scan]
    return np.flatnonzero(np.concatenate(([True], starts[state[:-1], kind[1:]])))


class Vocabulary:
    """Token bytes by rank, with a cache of merged pieces."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        # The pattern takes a whole piece, so this object only merges.
        self.merge = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.cache: dict[str, bytes] = {}
        size = max(ranks.values()) + 1
        self.lengths, self.offsets = np.zeros(size, np.int64), np.zeros(size, np.int64)
        tokens = sorted(ranks, key=ranks.get)
        order = [ranks[t] for t in tokens]
        self.lengths[order] = [len(t) for t in tokens]
        self.offsets[order] = np.cumsum([0, *map(len, tokens)])[:-1]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def ids_of(self, piece: str) -> bytes:
        """The piece's ids as 32-bit integers."""
        ids = np.array(self.merge(piece), np.int32).tobytes()
        if len(self.cache) < CACHE_PIECES:
            self.cache[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and how many each text has."""
        joined = "\n" + "".join(t + "\n" for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        breaks = np.cumsum([0, *(len(t) + 1 for t in texts)])
        bounds = piece_starts(codes, breaks)
        first = np.searchsorted(bounds, breaks)  # the breaks are bounds themselves
        at, get, ids_of = bounds.tolist(), self.cache.get, self.ids_of
        ids, counts = [], []
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            own = b"".join([get(p := joined[s:e]) or ids_of(p)
                            for s, e in zip(at[a + 1:b], at[a + 2:b + 1])])
            ids.append(own)
            counts.append(len(own) // 4)
        return np.frombuffer(b"".join(ids), np.int32), np.array(counts, np.int64)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The bytes of ids in a row; ``ends`` are the byte positions after each token."""
        lengths = self.lengths[ids]
        place = np.repeat(self.offsets[ids] - (ends - lengths), lengths)
        return self.bytes[place + np.arange(len(place))]


@lru_cache(maxsize=2)
def vocabulary(rank_file: str) -> Vocabulary:
    """The vocabulary of a rank file, read once per Python process."""
    return Vocabulary(rank_file)


def _chunks(lengths: np.ndarray, limit: int):
    """(start, end) of runs of rows whose lengths add up to about ``limit``."""
    group = np.cumsum(lengths) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lengths)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if b > a]


def _offsets(counts: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())


def encode(text: Column, rank_file: str) -> Column:
    """A struct (ids, ends): token ids, and the UTF-8 byte offset after each token.

    A null or empty text has no tokens. Strings of special tokens are ordinary text.
    """
    def run(texts: pa.Array) -> pa.Array:
        words, rows = vocabulary(rank_file), [t or "" for t in texts.to_pylist()]
        all_ids, all_counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        for a, b in _chunks(np.array([len(t) for t in rows]), CHUNK_CHARS):
            ids, counts = words.encode(rows[a:b])
            all_ids.append(ids)
            all_counts.append(counts)
        ids, counts = np.concatenate(all_ids), np.concatenate(all_counts)
        ends = np.cumsum(words.lengths[ids])
        before = np.concatenate(([0], ends))[np.cumsum(counts) - counts]
        ends = (ends - np.repeat(before, counts)).astype(np.int32)
        offsets = _offsets(counts)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (ids, ends)],
            ["ids", "ends"])

    ints = T.ArrayType(T.IntegerType())
    kind = T.StructType([T.StructField("ids", ints), T.StructField("ends", ints)])
    return F.arrow_udf(run, kind)(text)


def decode(tokens: Column, rank_file: str) -> Column:
    """The text bytes of a struct that ``encode`` made (binary, as tokens may split letters)."""
    def run(rows: pa.Array) -> pa.Array:
        words, result = vocabulary(rank_file), []
        ids, ends = rows.field("ids"), rows.field("ends")
        counts = np.diff(ids.offsets.to_numpy())
        for a, b in _chunks(counts, CHUNK_CHARS):
            for own, own_ends in zip(ids[a:b], ends[a:b]):
                own = own.values.to_numpy() if own.is_valid else np.zeros(0, np.int32)
                result.append(words.decode(own, own_ends.values.to_numpy()).tobytes()
                              if len(own) else b"")
        return pa.array(result, pa.binary())

    return F.arrow_udf(run, T.BinaryType())(tokens)
