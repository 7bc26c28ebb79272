"""Language identification with hyperdimensional profiles.

Each letter has a random vector of +1 and -1. Three neighbouring letters are bound into one
vector: the first is rotated twice, the second once, and the three are multiplied element by
element. A text is the sum (bundle) of its three-letter vectors, a language the sum of its
texts, and a text gets the language whose vector has the greatest cosine with its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.llm.staging import sampled

DIMENSIONS = 512
UNKNOWN = "und"
CHUNK_CHARS = 2_000_000
CHUNK_TEXTS = 1000
BLOCK_GRAMS = 16_384


@lru_cache(maxsize=100_000)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    """The fixed random vector of a letter; 0 stands for everything between words."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), dimensions)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def bundle(texts: list[str], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One vector per text: the bundle of its letter triples. Texts without letters get zeros."""
    joined = "\0" + "".join(t.lower() + "\0\0" for t in texts)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t.lower()) + 2 for t in texts])
    owner = np.concatenate(([0], np.repeat(np.arange(len(texts)), lengths)))
    codes = np.where(_letters()[codes], codes, 0)
    single = np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))
    codes, owner = codes[single], owner[single]  # one gap between words
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    alphabet = np.flatnonzero(seen)
    small = np.zeros(0x110000, np.int64)
    small[alphabet] = np.arange(len(alphabet))
    letters, n = small[codes], len(alphabet)
    triples, owner = (letters[:-2] * n + letters[1:-1]) * n + letters[2:], owner[1:-1]
    inside = letters[1:-1] != 0  # a triple belongs to the text of its middle letter
    triples, owner = triples[inside], owner[inside]
    result = np.zeros((len(texts), dimensions), np.float32)
    if not len(triples):
        return result
    grams, column = np.unique(triples, return_inverse=True)
    vectors = np.stack([_letter_vector(int(c), dimensions) for c in alphabet])
    twice, once = np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)
    for low in range(0, len(grams), BLOCK_GRAMS):
        part = grams[low:low + BLOCK_GRAMS]
        here = (column >= low) & (column < low + len(part))
        counts = np.bincount(owner[here] * len(part) + column[here] - low,
                             minlength=len(texts) * len(part)).astype(np.float32)
        bound = twice[part // (n * n)] * once[part // n % n] * vectors[part % n]
        result += counts.reshape(len(texts), len(part)) @ bound.astype(np.float32)
    return result


def _chunks(texts: list[str]):
    """Runs of so many texts, and of bounded total length; a longer text is a run of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and (size + len(text) > CHUNK_CHARS or i - start == CHUNK_TEXTS):
            yield texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield texts[start:]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, sample_rows: int = 20_000) -> dict[str, np.ndarray]:
    """One vector per language from (text, lang) rows; null texts or languages are left out.

    Learning reads a sample of about ``sample_rows`` rows, chosen by a hash of the text, and takes
    equal rows once; this bound also limits the partial sums that reach the driver.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    sample = sampled(labelled, "text", sample_rows).distinct()

    def sums(batches):
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), np.array(batch["lang"].to_pylist(), object)
            done = 0
            for chunk in _chunks(texts):
                vectors, own = _unit(bundle(chunk)), langs[done:done + len(chunk)]
                done += len(chunk)
                for lang in sorted(set(own)):
                    yield pa.RecordBatch.from_pydict({
                        "lang": [lang], "total": [vectors[own == lang].sum(axis=0).tolist()]},
                        pa.schema([("lang", pa.string()), ("total", pa.list_(pa.float32()))]))

    prototypes: dict[str, np.ndarray] = {}
    for lang, vector in sample.mapInArrow(sums, "lang string, total array<float>").collect():
        prototypes[lang] = prototypes.get(lang, 0) + np.array(vector)
    return prototypes


def predict(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct (lang, score): the nearest language and its cosine, at least 0.

    Null texts and texts without a letter get ``und`` and 0, as does every text when nothing
    was learned. Ties go to the language that sorts first.
    """
    names = sorted(prototypes)
    table = _unit(np.array([prototypes[n] for n in names])) if names else None

    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for chunk in _chunks([t or "" for t in texts.to_pylist()]):
            vectors = _unit(bundle(chunk).astype(float))
            known = vectors.any(axis=1) & (table is not None)
            cosines = vectors @ table.T if table is not None else np.zeros((len(chunk), 1))
            best = cosines.argmax(axis=1)
            langs += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, cosines.max(axis=1).clip(0, 1), 0.0).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    kind = T.StructType([T.StructField("lang", T.StringType()),
                         T.StructField("score", T.DoubleType())])
    return F.arrow_udf(nearest, kind)(text)
