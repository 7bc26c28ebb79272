"""Quality rules whose cutoffs come with a guarantee on labelled documents.

Every text is measured (symbols, repeated lines, repeated three-word windows, word length).
A rule rejects texts above a cutoff. Cutoffs are tried from loose to strict on labelled good
documents, separately per length band; a cutoff is accepted only while an exact binomial test
shows that it rejects at most ``max_false_rejection`` of the good ones. The allowed error is
divided by the number of tested (rule, band) pairs, so all accepted cutoffs hold together.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.llm.workers import column_function

MEASURES = ("word_chars", "n_words", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"

# Rule: its value from the measures, and cutoffs from loose to strict.
RULES = {
    "symbols_per_word": (("n_symbols", "n_words"), (1.0, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01)),
    "repeated_lines": (("n_dup_lines", "n_lines"), (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1)),
    "repeated_words": (("n_repeat_words", "n_words"), (0.45, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "word_length": (("word_chars", "n_words"), (40.0, 25.0, 15.0, 12.0, 10.0, 9.0, 8.0)),
}
# Lower ends of the length bands, in words.
BANDS = (0, 200, 1000)


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text, in the order of ``MEASURES``. A null text has no words."""
    if not text:
        return (0, 0, 0, 0, 0, 0)
    raw = text.encode()
    words = raw.split()  # bytes split at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts = Counter(windows)
        covered = 0  # words before this position are counted already
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    return (len(text) - sum(map(text.count, SPACES)), len(words),
            sum(raw.count(symbol) for symbol in SYMBOLS), len(lines),
            len(lines) - len(set(lines)), repeated)


def _measure(texts: pa.Array) -> pa.Array:
    rows = [measure_text(t) for t in texts.to_pylist()]
    columns = list(zip(*rows)) or [()] * len(MEASURES)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], list(MEASURES))


def measures(text: Column) -> Column:
    """A struct of the measures of a text column."""
    kind = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])
    return column_function(_measure, kind)(text)


def base_failed(m: Column) -> Column:
    """True for texts under 50 words, or with over half their words in repeated windows."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def _value(m: Column, rule: str) -> Column:
    over, under = RULES[rule][0]
    return m[over] / F.greatest(m[under], F.lit(1))


def _band(m: Column) -> Column:
    return sum((m["n_words"] >= low).cast("int") for low in BANDS[1:])


def certified(rejected: int, total: int, rate: float, error: float) -> bool:
    """Whether seeing at most ``rejected`` of ``total`` has probability ``error`` or less
    if the true rejection rate were above ``rate`` (exact binomial tail)."""
    if rejected > rate * total:
        return False
    log_n, p, q = math.lgamma(total + 1), math.log(rate), math.log1p(-rate)
    return math.fsum(math.exp(log_n - math.lgamma(k + 1) - math.lgamma(total - k + 1)
                              + k * p + (total - k) * q)
                     for k in range(rejected + 1)) <= error


def fit_cutoffs(measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.005,
                error: float = 0.05) -> dict[tuple[int, str], float]:
    """Accepted cutoffs by (band, rule).

    ``measured`` has doc_id and the struct ``m``; ``labels`` has doc_id and quality (1 is
    good). A document whose labels disagree, or are null, counts as not good. Rules without
    enough evidence get no cutoff and reject nothing. The limit on false rejections holds for each
    rule by itself, so all rules together may reject as many times that share. The driver receives
    one row per band.
    """
    good = (labels.groupBy("doc_id").agg(F.min(F.coalesce("quality", F.lit(0))).alias("quality"))
            .where("quality = 1").select("doc_id"))
    m = F.col("m")
    counts = [F.count_if(_value(m, rule) > cut).alias(f"{rule}:{i}")
              for rule, (_, cuts) in RULES.items() for i, cut in enumerate(cuts)]
    rows = (measured.join(good, "doc_id").where(~base_failed(m)).groupBy(_band(m).alias("band"))
            .agg(F.count("*").alias("total"), *counts).collect())
    cutoffs = {}
    for row in rows:
        for rule, (_, cuts) in RULES.items():
            for i, cut in enumerate(cuts):
                if not certified(row[f"{rule}:{i}"], row["total"], max_false_rejection,
                                 error / (len(RULES) * len(BANDS))):
                    break
                cutoffs[row["band"], rule] = cut
    return cutoffs


def kept(m: Column, cutoffs: dict[tuple[int, str], float]) -> Column:
    """Whether a measured text passes the base rules and every accepted cutoff."""
    passes = ~base_failed(m)
    for (band, rule), cut in sorted(cutoffs.items()):
        passes = passes & ~((_band(m) == band) & (_value(m, rule) > cut))
    return passes
