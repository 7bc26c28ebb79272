"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, payment cards and phone numbers in their usual
spelling. The random field then reads what they left over around digits and at-signs. It scores
whole candidate spans (their shape, digits, check sum and surroundings) for each kind, and one
dynamic program over spans of bounded length picks boundaries and kinds together. It learns from
the pattern matches of a sample of the texts and from respelled copies of them.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.llm.staging import sampled
from cinetally.llm.workers import column_function

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind skips starts inside a run of digits, which can never match if its start did not.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"[^0-9]")
NUMBER = re.compile(r"[0-9]+")

TRIGGER = re.compile(r"[0-9@]+")
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^\sA-Za-z0-9]")
MAX_TOKENS = 16
# Whole tokens; they read the same in a reversed text.
NEAR = re.compile(rf"(?:\s*(?:{TOKEN.pattern})){{0,{MAX_TOKENS}}}")
# A sign between two parts of one value, in a text or a reversed one.
JOINT = re.compile(r"( ?)[.@_%+-]\1[A-Za-z0-9]")
JOINED = re.compile(r"[A-Za-z0-9]+(?:( ?)[._%+-]\1[A-Za-z0-9]+)*")
RUNS = ((re.compile("[A-Za-z]+"), "a"), (re.compile("[0-9]+"), "9"), (re.compile(r"\s+"), " "))
# Other spellings of each kind, applied to pattern matches to make training examples.
RESPELLED = {
    "email": (("@", " @ "), ("@", "(at)@"), (".", " . ")),
    "ip": ((".", " . "), (".", "-")),
    "card": ((" ", "."), ("-", "."), ("", "")),
    "phone": (("+", ""), ("+", "00"), ("-", "/")),
}
# Four numbers written like this are lists, scores or times, not addresses.
NOT_IP = ("{}, {}, {}, {}", "{} {} {} {}", "{}-{}, {}-{}")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _octet(number: str) -> bool:
    """Whether digits, however many zeros they begin with, are at most 255."""
    value = number.lstrip("0")
    return len(value) < 4 and int(value or 0) < 256


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every pattern match, by kind and start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            found.append((0, start, done))
        else:
            done = max(done, at + 1)
        at = text.find("@", max(done, at + 1))
    found += [(1, *m.span()) for m in IP.finditer(text)
              if all(_octet(p) for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = DIGITS.sub("", m.group())
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text)
              if 8 <= len(DIGITS.sub("", m.group())) <= 15]
    return found


def windows(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Stretches with digits or at-signs that no span covers, with all tokens a span may take in.

    Only those that can hold a candidate span: one with an at-sign, or seven digits or four numbers
    in a row of tokens without letters.
    """
    mirrored = None
    cover = iter(sorted((s, e) for _, s, e in spans))
    current, result = next(cover, None), []
    low = 0  # end of the last span before the trigger
    for m in TRIGGER.finditer(text):
        while current and current[1] <= m.start():
            low = max(low, current[1])
            current = next(cover, None)
        if current and current[0] < m.end():
            continue
        mirrored = mirrored or text[::-1]
        high = NEAR.match(text, m.end(), current[0] if current else len(text)).end()
        start = len(text) - NEAR.match(mirrored, len(text) - m.start(), len(text) - low).end()
        if result and start <= result[-1][1] and result[-1][0] >= low:
            result[-1] = (result[-1][0], high)
        else:
            result.append((start, high))
    return [(a, b) for a, b in result
            if "@" in text[a:b] or any(len(n) >= 4 or sum(map(len, n)) >= 7 for n in
                                       map(NUMBER.findall, LETTERS.split(text[a:b])))]


def _address_form(span: str) -> str:
    """How an address is spelled, whatever its length: its signs, and if its domain has parts."""
    name, at, domain = span.rpartition("@")
    return JOINED.sub("a", name) + at + JOINED.sub(
        lambda m: "a.a" if JOINT.search(m.group()) else "a", domain)


def span_features(text: str, start: int, end: int) -> tuple[str, ...] | None:
    """Features of a whole candidate span; None if it cannot be personal data."""
    span = text[start:end]
    digits = DIGITS.sub("", span)
    numbers = NUMBER.findall(span)
    octets = len(numbers) == 4 and all(len(n) < 4 and int(n) < 256 for n in numbers)
    if "@" not in span and (len(digits) < 7 and not octets or LETTERS.search(span)):
        return None
    signs = {s.strip() for s in NUMBER.split(span)[1:-1]} if octets else {"none"}
    shape = span
    for run, sign in RUNS:
        shape = run.sub(sign, shape)
    cut = JOINT.match(text, end) or JOINT.match(text[max(0, start - 4):start][::-1])
    around = ("shape=" + shape[:40],
              "left=" + ("edge" if not start else "word" if text[start - 1].isalnum() else "gap"),
              "right=" + ("edge" if end == len(text) else "word" if text[end].isalnum() else "gap"))
    if "@" in span:
        return (*around, f"address={_address_form(span)[:40]} cut={bool(cut)}")
    return (*around, "bias", f"digits={min(len(digits), 20)}", f"cut={bool(cut)}",
            f"card={len(digits) >= 16 and luhn(digits)}",
            "octets=" + (signs.pop() if len(signs) == 1 else "mixed"))


def _lattice(text: str, low: int, high: int):
    """Token ends, and (first token, last token + 1, features) of the candidate spans."""
    tokens = [m.span() for m in TOKEN.finditer(text, low, high)]
    spans = []
    for i, (start, _) in enumerate(tokens):
        if text[start].isalnum() or text[start] in "+(":
            for j in range(i, min(i + MAX_TOKENS, len(tokens))):
                end = tokens[j][1]
                if text[end - 1].isalnum() and (found := span_features(text, start, end)):
                    spans.append((i, j + 1, found))
    return tokens, spans


class SpanModel:
    """Weights by kind and feature. Text outside spans scores zero."""

    def __init__(self):
        self.weights = [defaultdict(float) for _ in KINDS]

    def scores(self, features: tuple[str, ...]) -> list[float]:
        return [sum(w.get(f, 0.0) for f in features) for w in self.weights]

    def best(self, text: str, low: int, high: int) -> list[tuple[int, int, int]]:
        """The highest-scoring set of separate spans between two positions."""
        tokens, spans = _lattice(text, low, high)
        ending = defaultdict(list)
        for i, j, features in spans:
            scores = self.scores(features)
            kind = max(range(len(KINDS)), key=scores.__getitem__)
            if scores[kind] > 0:
                ending[j].append((i, scores[kind], kind))
        total, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            options = [(total[i] + s, i, kind) for i, s, kind in ending[j]]
            value, i, kind = max([*options, (total[j - 1], j - 1, -1)])
            total.append(value)
            back.append((i, kind))
        result, j = [], len(tokens)
        while j:
            i, kind = back[j]
            if kind >= 0:
                result.append((kind, tokens[i][0], tokens[j - 1][1]))
            j = i
        return result

    def learn(self, examples: list[tuple[str, list[tuple[int, int, int]]]], rounds: int = 8,
              rate: float = 0.3, decay: float = 1e-3) -> SpanModel:
        """Raise the conditional likelihood of the given spans, example by example."""
        lattices = []
        for text, gold in examples:
            tokens, spans = _lattice(text, 0, len(text))
            at = {(tokens[i][0], tokens[j - 1][1]): n for n, (i, j, _) in enumerate(spans)}
            wanted = {(at[s, e], kind) for kind, s, e in gold if (s, e) in at}
            lattices.append((len(tokens), spans, wanted))
        for _ in range(rounds):
            for n, spans, wanted in lattices:
                scores = [self.scores(f) for _, _, f in spans]
                ahead = self._sums(n, [(i, j, s) for (i, j, _), s in zip(spans, scores)])
                behind = self._sums(n, [(n - j, n - i, s)
                                        for (i, j, _), s in zip(spans, scores)])
                for m, (i, j, features) in enumerate(spans):
                    for kind, score in enumerate(scores[m]):
                        chance = math.exp(min(0, ahead[i] + score + behind[n - j] - ahead[n]))
                        step = rate * (((m, kind) in wanted) - chance)
                        if abs(step) > 1e-4:
                            weights = self.weights[kind]
                            for f in features:
                                weights[f] += step - decay * weights[f]
        return self

    @staticmethod
    def _sums(n: int, spans) -> list[float]:
        """Log of the summed weights of all segmentations of each prefix."""
        ending, total = defaultdict(list), [0.0]
        for i, j, scores in spans:
            ending[j] += [(i, s) for s in scores]
        for j in range(1, n + 1):
            terms = [total[j - 1], *(total[i] + s for i, s in ending[j])]
            top = max(terms)
            total.append(top + math.log(sum(math.exp(t - top) for t in terms)))
        return total


def training_examples(text: str) -> list[tuple[int, str, list[tuple[int, int, int]]]]:
    """(kind, stretch, spans) around pattern matches, as written and respelled, and around others.

    The kind is that of the match, also for a lookalike without spans; -1 stands for others.
    """
    spans, found = pattern_spans(text), []
    for kind, start, end in spans:
        left, right = text[max(0, start - 20):start], text[end:end + 20]
        if TRIGGER.search(left + right):
            continue
        for old, new in (("", ""), *RESPELLED[KINDS[kind]]):
            value = text[start:end].replace(old, new) if old else text[start:end]
            found.append((kind, left + value + right,
                          [(kind, len(left), len(left) + len(value))]))
        if KINDS[kind] == "email":  # a name at one word is no address
            name, domain = text[start:end].split("@")
            sign = (" @ ", " @")[len(name) % 2]
            found.append((kind, left + name + sign + domain.split(".")[0] + right, []))
        if KINDS[kind] == "ip":
            numbers = text[start:end].split(".")
            form = NOT_IP[int(numbers[-1][-3:]) % len(NOT_IP)]
            found.append((kind, left + form.format(*numbers) + right, []))
    return found + [(-1, text[a:b], []) for a, b in windows(text, spans)]


def fit_spans(docs: DataFrame, sample_rows: int = 20_000, examples: int = 600) -> SpanModel:
    """Learn from at most ``examples`` stretches of about ``sample_rows`` texts.

    They are all different, and the kinds take turns, so that no common passage crowds out others.
    """
    texts = docs.where("text is not null").select("text")

    def cut(batches):
        for batch in batches:
            rows = [e for t in batch["text"].to_pylist() for e in training_examples(t)]
            yield pa.RecordBatch.from_pylist(
                [{"kind": k, "text": t, "spans": [list(s) for s in g]} for k, t, g in rows],
                pa.schema([("kind", pa.int32()), ("text", pa.string()),
                           ("spans", pa.list_(pa.list_(pa.int32())))]))

    order = Window.partitionBy("kind").orderBy(F.xxhash64("text"), "text", "spans")
    rows = (sampled(texts, "text", sample_rows)
            .mapInArrow(cut, "kind int, text string, spans array<array<int>>").distinct()
            .withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= examples)
            .orderBy("turn", "kind").limit(examples).collect())
    return SpanModel().learn([(r["text"], [tuple(s) for s in r["spans"]]) for r in rows])


def find_spans(text: str, model: SpanModel) -> list[tuple[int, int, int, bool]]:
    """(kind, start, end, by pattern), by kind and start; no learned span meets another span."""
    if not TRIGGER.search(text):
        return []
    base = pattern_spans(text)
    more = [s for a, b in windows(text, base) for s in model.best(text, a, b)]
    return sorted([(*s, True) for s in base] + [(*s, False) for s in more])


def personal_data(text: Column, model: SpanModel) -> Column:
    """An array of (kind, start, end, by_pattern); offsets are code points, ends exclusive.

    Null and empty texts have none.
    """
    kind = T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
        T.StructField("end", T.IntegerType()), T.StructField("by_pattern", T.BooleanType())]))
    form = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("by_pattern", pa.bool_())]))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": b}
                          for k, s, e, b in find_spans(t or "", model)]
                         for t in texts.to_pylist()], form)

    return F.arrow_udf(run, kind)(text)


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with every span replaced by its kind in angle brackets. Null stays null."""
    def run(texts: pa.Array) -> pa.Array:
        result = []
        for text in texts.to_pylist():
            parts, done = [], 0
            for start, end, kind in sorted((s, e, k) for k, s, e, _ in find_spans(text or "",
                                                                                  model)):
                if start >= done:
                    parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
                done = max(done, end)
            result.append(text and "".join(parts) + text[done:])
        return pa.array(result, pa.string())

    return column_function(run, T.StringType())(text)
