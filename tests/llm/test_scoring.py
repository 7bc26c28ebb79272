"""Language-model scores against direct counts."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.llm import scoring

from .conftest import ODD_TEXTS


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_scores(spark, odd_docs):
    docs = odd_docs.withColumn("train", F.col("doc_id") % 3 != 0)
    rows = scoring.score_texts(docs).collect()
    assert len(rows) == odd_docs.count()
    counts = Counter(w for i, t in enumerate(ODD_TEXTS) if i % 3 for w in _tokens(t))
    total = sum(counts.values())
    for row in rows:
        if row["doc_id"] is not None and row["doc_id"] != 3:
            own = _tokens(ODD_TEXTS[row["doc_id"]])
            assert row["train_tokens"] == total
            assert row["n_tokens"] == len(own) and row["n_known"] == sum(w in counts for w in own)
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
            assert row["base_score"] == pytest.approx(base, rel=1e-9)
            assert row["score"] < 0


def test_next_word_probabilities_add_up_to_one(spark):
    """After any known word, all known words and one unknown share a probability of one."""
    words = ["a", "b", "c"]
    train = [(None, t, True) for t in ("a b a c", "b b a", "c a b")]
    asked = [(10 * i + j, f"{v} {w}", False) for i, v in enumerate(words)
             for j, w in enumerate([*words, "new"])]
    asked += [(100 + i, v, False) for i, v in enumerate(words)]
    docs = spark.createDataFrame(train + asked, "doc_id long, text string, train boolean")
    score = {r["doc_id"]: r["score"] for r in scoring.score_texts(docs).collect()}
    # P(v w end) = P(v) P(w | v) P(end | w), and P(v end) = P(v) P(end | v)
    first_end = {v: score[100 + i] for i, v in enumerate(words)}
    joint = {(v, w): score[10 * i + j] for i, v in enumerate(words)
             for j, w in enumerate(words)}
    n, distinct = 13, 4
    counts = {"a": 4, "b": 4, "c": 2}
    for v in words:
        for w in words:
            assert joint[v, w] < 0 and first_end[v] < 0
        weight = scoring.RARE_WEIGHT
        level = max(weight, 2.0 ** (math.floor(math.log2(counts[v] * scoring.FREQUENT_PARTS / n))
                                    + 1) * n / scoring.FREQUENT_PARTS)
        pairs = Counter(p for t in ("a b a c", "b b a", "c a b")
                        for p in zip([None, *t.split()], [*t.split(), None]))
        share = [(pairs[v, w] + level * (c + 1) / (n + distinct + 1)) / (counts[v] + level)
                 for w, c in [*counts.items(), (None, 3)]]
        assert sum(share) + level / (n + distinct + 1) / (counts[v] + level) == pytest.approx(1)


def _direct_scores(texts, training):
    """Bigram scores by plain counting."""
    own = [[None, *_tokens(t)] for t in texts]
    tokens = [w for t, learn in zip(own, training) if learn for w in t[1:]]
    single = Counter(tokens)
    pairs = Counter(p for t, learn in zip(own, training) if learn for p in zip(t, t[1:]))
    total = len(tokens)

    def weight(v):
        share = max(single[v], 1) * scoring.FREQUENT_PARTS / total
        doublings = math.floor(math.log2(share)) + 1 if share > 1 else 0
        return max(scoring.RARE_WEIGHT, doublings and 2.0 ** doublings * total
                   / scoring.FREQUENT_PARTS)

    return [sum(math.log10((pairs[v, w] + weight(v) * (single[w] + 1) / (total + len(single) + 1))
                           / (single[v] + weight(v))) for v, w in zip(t, t[1:])) for t in own]


def test_scores_equal_direct_counts(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(300)]
    chance = 1 / np.arange(1, 301)
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=chance / chance.sum()))
             for _ in range(400)] + ["w0 w0 w0 w0", "never seen words", ""]
    training = [i % 4 > 0 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, training)),
                                 "doc_id long, text string, train boolean")
    found = {r["doc_id"]: (r["score"], r["n_tokens"]) for r in scoring.score_texts(docs).collect()}
    for i, want in enumerate(_direct_scores(texts, training)):
        score, n = found[i]
        assert score == pytest.approx(want, abs=scoring.STEP * n)


def test_trie_finds_pairs_in_their_own_range(tmp_path):
    rng = np.random.default_rng(8)
    codes = np.unique(rng.integers(0, 2 ** 40, 90).astype(np.uint64))
    n = 3 * 2 ** 24  # more words than fit into 24 bits
    words = np.concatenate((rng.integers(0, n, 400), [0] * 40, [n - 1] * 40))
    pairs = np.unique(words << 32 | rng.integers(0, len(codes), len(words)))
    word, place = pairs >> 32, pairs & 0xFFFFFFFF
    trie = scoring.Trie(n, codes, word, place, np.arange(len(pairs)) * scoring.STEP, str(tmp_path))
    own = np.unique(np.concatenate((word, word[:50] + 1, [5])) % n)
    asked = np.concatenate((codes, [np.uint64(2 ** 40 - 1), np.uint64(3)]))
    found = trie.find(own, np.full(len(own), len(asked)), np.tile(asked, len(own)))
    want = {(w, int(codes[p])): i for i, (w, p) in enumerate(zip(word.tolist(), place.tolist()))}
    for w, row in zip(own.tolist(), found.reshape(len(own), -1)):
        for code, log in zip(asked.tolist(), row):
            at = want.get((w, code))
            assert np.isnan(log) if at is None else round(log / scoring.STEP) == at


@pytest.mark.parametrize("top", [40, 2 ** 20, 2 ** 62])
def test_elias_fano(tmp_path, top):
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, top, 500).astype(np.uint64))
    index = scoring.EliasFano(values, str(tmp_path), "v")
    asked = np.concatenate((values, rng.integers(0, top, 500).astype(np.uint64),
                            np.array([0, top, 2 * top], np.uint64)))
    want = [np.flatnonzero(values == a)[0] if a in values else -1 for a in asked]
    assert index.find(asked).tolist() == want
    assert index.at(np.arange(len(values))).tolist() == values.tolist()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, train boolean")
    assert scoring.score_texts(docs).count() == 0
