"""Ranked search against direct scoring of every document. All texts are made up."""

import math
import random
import re
from collections import Counter

from cinetally.llm import search as S

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def scored(docs, text, k=10):
    held = [(doc_id, Counter(terms(t))) for doc_id, t in docs]
    held = [(doc_id, c) for doc_id, c in held if c]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    found = []
    for doc_id, c in held:
        m = 100 - 75 + (75 * sum(c.values()) * n_docs) // length
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
                    * ((1000000000 * c[w]) // (1000 * c[w] + 8 * m)) for w in terms(text) if c[w])
        if score > 0:
            found.append((-score, doc_id is None, doc_id or 0))
    return [(rank, None if none else doc_id, -score)
            for rank, (score, none, doc_id) in enumerate(sorted(found)[:k], 1)]


def ranked(spark, docs, items, **options):
    found = S.search(spark.createDataFrame(docs, "doc_id long, text string"),
                     spark.createDataFrame(items, "item_id long, text string"), **options)
    out = {}
    for r in found.orderBy("item_id", "rank").collect():
        out.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return out


def test_equals_direct_scoring(spark, monkeypatch):
    monkeypatch.setattr(S, "FIRST_READ", 4)
    monkeypatch.setattr(S, "SHARD_POSTINGS", 700)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "漢字", "THE"]
    docs = [(i, " ".join(draw.choices(words, weights=[1 / (j + 1) for j in range(63)],
                                      k=draw.choice([1, 5, 40])))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(15)]  # equal scores
    docs += [(2000, None), (2001, ""), (2002, "...!"), (None, docs[3][1]), (2003, "w1 " * 5000)]
    items = [(i, " ".join(draw.choices(words, k=12))) for i in range(12)]
    items += [(20, docs[3][1]), (21, "w0 w0 w0"), (22, "nowhere"), (23, None), (24, "w59"),
              (21, "w0 w0 w0")]
    got = ranked(spark, docs, items)
    assert got == {i: want for i, text in items if (want := scored(docs, text))}
    monkeypatch.setattr(S, "BLOCK_BYTES", 100)
    assert ranked(spark, docs, items) == got


def test_nothing_to_search(spark):
    assert ranked(spark, [], [(1, "a")]) == {}
    assert ranked(spark, [(1, "a b")], []) == {}
    assert ranked(spark, [(1, None)], [(1, "a")]) == {}


def test_terms_of_odd_texts():
    for text in ("Don't STOP naïve_ÉTÉ x1y2\x7f3\x80 ", "\0a\0", "汉字 12.5%", ""):
        assert [t.decode() for t in S.terms_of(text.encode())] == terms(text)
