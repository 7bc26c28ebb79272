"""Near-duplicate texts, vectors and repeated lines against direct comparison."""

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from cinetally.llm import lines, simhash, vectors
from cinetally.llm.components import connected_components

from .conftest import ODD_TEXTS


def _groups(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    for text in ODD_TEXTS:
        assert simhash.fingerprint_text(text) == _fingerprint(text)


@pytest.mark.parametrize("split_from", [50_000, 20])
def test_links_equal_direct_comparison(spark, monkeypatch, split_from):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", split_from)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 40, np.uint64)
    codes = [int(c) for c in centres] + [0, 1, (1 << 64) - 1]
    for c in centres[:12]:  # groups of close codes, one large
        for _ in range(200 if c == centres[0] else 8):
            flips = rng.choice(64, rng.integers(1, 5), replace=False)
            codes.append(int(c) ^ sum(1 << int(b) for b in flips))
    codes = sorted(set(codes))
    frame = spark.createDataFrame([(int(np.uint64(c).view(np.int64)),) for c in codes], "code long")
    found = {r["node"]: r["component"] for r in
             connected_components(simhash.near_links(frame)).collect()}
    linked = [(i, j) for i in range(len(codes)) for j in range(i)
              if (codes[i] ^ codes[j]).bit_count() <= 4]
    label = _groups(len(codes), linked)
    signed = [int(np.uint64(c).view(np.int64)) for c in codes]
    mine = [found.get(c, c) for c in signed]
    pairs = set(zip(mine, label))
    assert len(pairs) == len(set(mine)) == len(set(label))


def test_duplicate_groups_of_odd_rows(odd_docs):
    rows = simhash.duplicate_groups(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    group = {r["doc_id"]: r["component_id"] for r in rows}
    assert group[21] == group[20] == 20 and group[1] == group[2] == group[0] == 0


def test_one_document_of_each_group_stays(spark):
    def text(topic, end=""):  # made up; an added word leaves the fingerprints near
        return " ".join(f"{topic}{i}" for i in range(400)) + end

    rows = [(None, text("a")), (None, text("b")), (None, text("b")), (5, text("c")), (5, text("c")),
            (5, text("d")), (7, text("e")), (7, text("e", " more")), (None, text("f")),
            (9, text("f")), (8, text("f", " more"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r["text"][0], r["doc_id"]) for r in kept.collect())
    assert found == [("a", None), ("b", None), ("c", 5), ("d", 5), ("e", 7), ("f", 8)]


def test_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    found = {r[0]: r[1] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.mark.parametrize("tile", [2048, 16])
def test_vectors(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 64))
    rows = np.concatenate((centres, centres[:20] + 0.2 * rng.standard_normal((20, 64)),
                           centres[0] + 0.15 * rng.standard_normal((60, 64)), centres[:5]))
    data = [(i, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 64), (902, [float("nan")] * 64), (903, [None, 1.0]),
           (904, [1.0, 1.0]), (905, [float("inf"), 1.0]), (906, [])]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vectors.near_vectors(frame).collect()}
    assert len(found) == len(data) + len(odd)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.9) & ~np.eye(len(rows), dtype=bool)
    links = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.9 * near.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i, _ in odd)
    assert all(found[i]["component_id"] == 0 for i in range(80, 140))


def test_vectors_without_or_with_reused_ids(spark):
    rng = np.random.default_rng(4)
    a, b, c = rng.standard_normal((3, 64)).tolist()
    rows = [(1, a), (2, a), (None, a), (5, b), (5, c), (5, c), (None, (np.array(b) * 3).tolist())]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted([
        (1, 2, 1, True), (2, 2, 1, False), (None, 2, 1, False), (5, 1, 5, True), (5, 1, 5, True),
        (5, 1, 5, True), (None, 1, 5, False)], key=repr)


def test_recall_just_above_the_threshold(spark):
    """Pairs of cosines from 0.90 to 0.92, and an index for a much larger table."""
    rng = np.random.default_rng(5)
    one, other = rng.standard_normal((2, 1000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    cosine = rng.uniform(0.9001, 0.92, (1000, 1))
    near = cosine * one + np.sqrt(1 - cosine ** 2) * other
    frame = spark.createDataFrame(list(enumerate([*one.tolist(), *near.tolist()])),
                                  "vec_id long, embedding array<double>")
    for rows in (2000, 20_000_000):
        found = vectors.near_vectors(frame, 0.9, *vectors.index_size(rows))
        assert found.where("n_links > 0").count() >= 0.95 * 2000


def test_lists_stay_short_in_large_tables():
    for rows in (10 ** 4, 10 ** 6, 10 ** 8, 10 ** 10):
        pivots, nearest = vectors.index_size(rows)
        assert rows * nearest * (nearest - 1) / (pivots * (pivots - 1)) <= vectors.LIST_ROWS


def _without_repeats(texts, min_words):
    """Direct comparison: a line goes if a long enough run around it occurred before."""
    parts = [[(i, x) for i, x in enumerate(t.split("\n")) if x.split()] for t in texts]
    seen, drop = set(), [set() for _ in texts]
    for d, own in enumerate(parts):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                run = tuple(x for _, x in own[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        drop[d].update(i for i, _ in own[a:b])
                    seen.add(run)
    return ["\n".join(x for i, x in enumerate(t.split("\n")) if i not in drop[d])
            for d, t in enumerate(texts)]


def test_repeated_lines(spark):
    rng = np.random.default_rng(3)
    pool = [" ".join([w] * n) for w, n in zip("abcdefgh", (1, 2, 3, 1, 6, 2, 1, 4))] + ["", " "]
    texts = ["\n".join(rng.choice(pool, rng.integers(1, 12))) for _ in range(40)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for words in (6, 12):
        found = dict(map(tuple, lines.without_repeated_runs(frame, words).collect()))
        assert [found[i] for i in range(40)] == _without_repeats(texts, words)


def test_repeated_lines_of_odd_rows(odd_docs):
    docs = odd_docs.withColumnRenamed("source", "line")
    kept = lines.without_repeated_runs(docs, 3)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    found = {r["doc_id"]: r["text"] for r in kept.collect() if r["doc_id"] != 3}
    assert found[0] is None and found[20] == "same text here" and found[21] == ""
