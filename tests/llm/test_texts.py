"""Quality rules, languages, personal data and chats on made-up rows."""

import re

import pytest
from pyspark.sql import functions as F

from cinetally.llm import chats, languages, pii, quality
from cinetally.llm.staging import hash_limit

from .conftest import ODD_TEXTS

# All made up for these tests.
PRIVATE = [
    "write to jo.doe+x@mail.example.org, or jo@x or @y.z now", "host 10.0.0.1 and 999.1.1.1",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "call +1 (555) 010-9999 or +12", "1.2.3.4.5.6.7.8",
    "a@b.c@d.e", "+49 30 1234567 4111111111111111", "x@y.z.", "..@a.b", "1" * 2000 + ".1.1.1", "@" * 500,
]


def _direct(text):
    """The patterns as plain regular expressions."""
    found = []
    for kind, pattern, good in (
            (0, r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
            (1, r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             lambda s: all(len(p) < 400 and int(p) < 256 for p in s.split("."))),
            (2, r"[0-9]([\x20-]?[0-9])+",
             lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and pii.luhn(d)),
            (3, r"\+[0-9][\x20().0-9-]+[0-9]",
             lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15)):
        found += [(kind, *m.span()) for m in re.finditer(pattern, text) if good(m.group())]
    return found


def test_patterns():
    for text in [*PRIVATE, *filter(None, ODD_TEXTS)]:
        assert pii.pattern_spans(text) == _direct(text), text[:60]
    assert pii.luhn("4111111111111111") and not pii.luhn("4111111111111112")


def test_learned_spans(spark, odd_docs):
    gap = " and then there was nothing else to say about "
    texts = [gap.join(("", f"a{i}@mail{i}.org", f"+1 (555) 010-{1000 + i}", f"10.0.{i}.7",
                       f"id {i}x{i}y", "")) for i in range(48)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = pii.fit_spans(docs)
    text = "please call 1 (555) 010-2345 today, not on the 9th"
    found = [(pii.KINDS[k], text[s:e]) for k, s, e, _ in pii.find_spans(text, model)]
    assert found == [("phone", "1 (555) 010-2345")]
    clean = "version 3.14 of 2024, chapter 12. 10 of 20"
    assert pii.find_spans(clean, model) == []
    rows = odd_docs.select("text", pii.personal_data(F.col("text"), model).alias("p"),
                           pii.redacted(F.col("text"), model).alias("r")).collect()
    assert all((r["r"] is None) == (r["text"] is None) for r in rows)
    one = spark.createDataFrame([("mail a@b.org now",)], "text string")
    assert one.select(pii.redacted(F.col("text"), model)).first()[0] == "mail <EMAIL> now"


def _taught(texts):
    """A function that lists the values found in a text by a model of these texts' patterns."""
    examples = dict.fromkeys((t, tuple(s)) for text in texts
                             for _, t, s in pii.training_examples(text))
    model = pii.SpanModel().learn([(t, list(s)) for t, s in examples])
    return lambda text: [(pii.KINDS[k], text[s:e]) for k, s, e, _ in pii.find_spans(text, model)]


def test_long_respelled_addresses_are_found_whole():
    # Made-up addresses.
    found = _taught([f"please write to a.b{i}@mail{i}.example.org about the other thing"
                     for i in range(40)])
    for value in ("jonathan.smithson @ mail.example.org",
                  "jonathan . smithson @ mail . example . org", "jo.smith7 @ mail3.example.org"):
        assert found(f"you could ask {value} about it") == [("email", value)]
    for text in ("see you @ home at 5", "we got 3 @ 20 each", "please follow @someone there"):
        assert found(text) == []


def test_short_respelled_ip_addresses_are_found():
    found = _taught([f"the host at 10.{i}.{5 * i}.{i % 10} did not answer" for i in range(40)])
    for value in ("10 . 0 . 0 . 1", "8-8-8-8"):
        assert found(f"we think {value} is down") == [("ip", value)]
    for value in ("1, 2, 3, 4", "1 2 3 4 5 6", "2-1, 3-2", "10:30, 11:45", "300-1-1-1"):
        assert found(f"we think {value} is right") == []


def test_examples_differ_and_show_all_kinds(spark, monkeypatch):
    # Made-up values; one passage stands in most texts.
    gap = " and then there was nothing else to say about "
    shared = gap.join(("", "a1@mail.org", "b2@mail.org", "c3@mail.org", ""))
    own = [gap.join(("", f"+1 (555) 010-{1000 + i}", f"10.0.{i}.7", "4111 1111 1111 1111", ""))
           for i in range(10)]
    docs = spark.createDataFrame([(f"{shared} x{i}x",) for i in range(300)] + [(t,) for t in own],
                                 "text string")
    monkeypatch.setattr(pii.SpanModel, "learn", lambda self, examples: examples)
    examples = pii.fit_spans(docs, examples=40)
    assert len({(t, tuple(s)) for t, s in examples}) == len(examples) == 40
    assert {s[0][0] for _, s in examples if s} == {0, 1, 2, 3}


def test_no_examples_no_learned_spans(spark):
    model = pii.fit_spans(spark.createDataFrame([(None,)], "text string"))
    assert pii.find_spans("call 1 (555) 010-2345", model) == []


def test_measures():
    text = "a b c a b c\n x \n\nx\n x \n#5 $|"
    assert quality.measure_text(text) == (13, 11, 3, 5, 1, 6)
    assert quality.measure_text("p q r p q r p q r")[5] == 9
    assert quality.measure_text(None) == quality.measure_text("") == (0,) * 6


def test_cutoffs_need_evidence():
    assert quality.certified(0, 300, 0.01, 0.05) and not quality.certified(0, 290, 0.01, 0.05)
    assert quality.certified(1, 480, 0.01, 0.05) and not quality.certified(1, 460, 0.01, 0.05)


def test_rules_reject_junk_and_keep_clean_texts(spark):
    clean = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(700)]
    junk = [" ".join(f"#{i}{j} | $" for j in range(40)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(clean + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 700)) for i in range(710)] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    measured = docs.select("doc_id", quality.measures(F.col("text")).alias("m"))
    cutoffs = quality.fit_cutoffs(measured, labels, max_false_rejection=0.01)
    kept = {r[0] for r in measured.where(quality.kept(F.col("m"), cutoffs)).collect()}
    assert kept == set(range(700))
    none = quality.fit_cutoffs(measured, labels.limit(0))
    assert none == {} and measured.where(quality.kept(F.col("m"), none)).count() == 720


def test_languages(spark, odd_docs):
    english = "the quick brown fox jumps over that lazy dog while this thing was with them"
    german = "der schnelle braune fuchs springt über den faulen hund und das ist nicht schön"
    rows = [(" ".join(t.split()[i % 7:i % 7 + 7]), lang) for i in range(40)
            for t, lang in ((english, "en"), (german, "de"))]
    learned = languages.learn_prototypes(spark.createDataFrame(rows + [(None, "fr"), ("x", None)],
                                                               "text string, lang string"))
    assert sorted(learned) == ["de", "en"]
    asked = spark.createDataFrame([("this is the thing over there",), ("das ist nicht der hund",),
                                   (None,), ("12 + 3",), ("",)], "text string")
    found = asked.select(languages.predict(F.col("text"), learned).alias("l")).collect()
    assert [r["l"]["lang"] for r in found] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["l"]["score"] <= 1 for r in found)
    assert odd_docs.select(languages.predict(F.col("text"), {})).distinct().count() == 1


def test_chats(spark):
    rows = [
        (1, 0, "user", "Where is it?\nI looked."), (1, 1, "assistant", "> where  is IT?\nHere."),
        (1, 2, "user", "New topic"), (1, 3, "user", "> > Where is it?\n> Here.\nThanks"),
        (1, 4, None, "> never said\nWhat?"), (2, 0, "user", "Here."), (2, None, "user", "> Here."),
        (2, 1, "user", None),
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [tuple(r)[:7] for r in chats.reply_ordered(messages).collect()]
    assert sorted(found, key=str) == sorted([
        (1, 0, 0, None, 0, "user", "Where is it?\nI looked."), (1, 0, 1, 0, 1, "assistant", "Here."),
        (1, 0, 3, 1, 2, "user", "Thanks"), (1, 2, 2, None, 0, "user", "New topic"),
        (1, 4, 4, None, 0, "user", "What?"), (2, None, None, None, 0, "user", ""),
        (2, 0, 0, None, 0, "user", "Here."), (2, 1, 1, None, 0, "user", "")], key=str)
    assert chats.reply_ordered(messages.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["> > a", ">>a", " > >a"])
def test_quote_levels(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(chats._lines(F.col("t"))[0]).first()
    assert tuple(row[0]) == (2, "a")


def test_samples_of_huge_tables_are_not_empty():
    """The share of hashes up to the limit is as asked for, also far below a millionth."""
    for rows, total in ((20_000, 10 ** 11), (20_000, 10 ** 15), (10, 10), (10, 0), (10, 20)):
        share = (hash_limit(rows, total) + 2 ** 63 + 1) / 2 ** 64
        assert share == pytest.approx(min(1, rows / max(total, 1)))
    assert hash_limit(10, 10) == 2 ** 63 - 1


def test_numbers_with_many_leading_zeros(spark):
    text = "0" * 5000 + ".1.1.1"
    assert pii.pattern_spans(text) == [(1, 0, len(text))]
    assert pii.pattern_spans("1.1.1." + "0" * 5000) == [(1, 0, 5006)]
    docs = spark.createDataFrame([(text,), ("1.1.1." + "0" * 5000,)], "text string")
    assert pii.fit_spans(docs).best("x", 0, 1) == []
