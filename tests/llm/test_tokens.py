"""Tokenising, decoding and packing against the public tokenizer libraries."""

import base64
import os
import zlib

import numpy as np
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinetally.llm import bpe, packing

from .conftest import ODD_TEXTS

PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
TRICKY = st.text(st.sampled_from(" \n\t'stmdrevlLa1.é _"), max_size=30)


def _reference(folder):
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(TRICKY, min_size=1, max_size=4))
def test_pieces_equal_the_pattern(texts):
    joined = "\n" + "".join(t + "\n" for t in texts)
    breaks = np.cumsum([0, *(len(t) + 1 for t in texts)])
    starts = bpe.piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), breaks)
    want, at = [], 1
    for t in texts:
        want += [at - 1, *(at + m.start() for m in regex.finditer(PATTERN, t))]
        at += len(t) + 1
    assert starts.tolist() == [*want, at - 1]


def test_encoding_and_decoding(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    rows = odd_docs.select("text", bpe.encode(F.col("text"), path).alias("t")).select(
        "text", "t", bpe.decode(F.col("t"), path).alias("back")).collect()
    reference = _reference(tokenizer_dir)
    assert len(rows) == len(ODD_TEXTS) + 2
    for text, tokens, back in rows:
        assert list(tokens["ids"]) == reference.encode_ordinary(text or "")
        assert bytes(back).decode() == (text or "")
        assert (tokens["ends"] or [0])[-1] == len((text or "").encode())


@settings(max_examples=200, deadline=None)
@given(st.lists(TRICKY, min_size=1, max_size=4))
def test_word_cache_changes_no_ids(texts):
    folder = os.environ["TOKENIZER_DIR"]
    words = packing._tokenizer(os.path.join(folder, "byte_bpe_50k.json"))
    want = [words.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(b, "<u4").tolist() for b in words.encode(texts)] == want


def test_packing_holds_every_token_once(odd_docs, tokenizer_dir):
    path, size = os.path.join(tokenizer_dir, "byte_bpe_50k.json"), 64
    docs = odd_docs.select("doc_id", packing.token_ids(F.col("text"), path).alias("ids"))
    packed = packing.pack(packing.cut_pieces(docs, size), size).collect()
    want = sorted((r["doc_id"] is None, r["doc_id"] or 0, bytes(r["ids"])) for r in docs.collect())
    total = sum(len(w[2]) // 4 for w in want)
    assert sum(r["length"] for r in packed) == total
    assert all(len(r["ids"]) == 4 * r["length"] and 0 < r["length"] <= size for r in packed)
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    assert len(sequences) <= total / size * 1.1 + 1
    own = sorted((r["start"], bytes(r["ids"])) for r in packed if r["doc_id"] == 15)
    assert b"".join(i for _, i in own) == next(w[2] for w in want if w[1] == 15)


def test_empty_table(spark, tokenizer_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ids = packing.token_ids(F.col("text"), os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    pieces = packing.cut_pieces(docs.select("doc_id", ids.alias("ids")))
    assert packing.pack(pieces.withColumn("c", F.crc32("ids"))).count() == 0
    assert zlib.crc32(b"") == 0


def test_patterns_hold_the_histogram():
    histogram = {2048: 5, 1500: 3, 700: 7, 100: 40, 1: 3}
    patterns = packing.packing_patterns(histogram, 2048)
    found = {}
    for count, lengths in patterns:
        assert sum(lengths) <= 2048
        for length in lengths:
            found[length] = found.get(length, 0) + count
    assert found == histogram
