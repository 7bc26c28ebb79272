"""Ranked lexical search by sequential reads of impact-sorted postings (NRA).

Documents are cut into shards. In a shard, each term has a list of its documents, highest impact
first. A query reads its terms' lists in step and keeps two bounds for each document: what was seen,
and that plus the next impact of every list where the document has not come up yet. It reads on until
no other document can enter the best ones and every score in question is final. So results are exact,
and lists that can't change them are left unread.

Queries are worked off in blocks of bounded size, whose terms each task receives.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.llm.staging import staged
from cinetally.llm.workers import column_function

BLOCK_BYTES = 4 << 20  # of query texts that are searched for at once
SHARD_POSTINGS = 2_000_000
FIRST_READ = 1024  # postings of each list; every further read is four times as long
NO_ID = np.iinfo(np.int64).max  # documents without an id come last among equal scores

POSTINGS = T.StructType([T.StructField("n", T.LongType()),
                         T.StructField("terms", T.ArrayType(T.IntegerType())),
                         T.StructField("counts", T.ArrayType(T.IntegerType()))])
# ASCII letters in lower case, digits, and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def postings(text: Column, numbers: dict[bytes, int]) -> Column:
    """A text's number of terms, and which of the numbered terms it holds how often."""
    def run(texts: pa.Array) -> pa.Array:
        sizes, offsets, terms, counts = [], [0], [], []
        for value in texts.cast(pa.binary()).to_pylist():
            words = terms_of(value)
            found = Counter(map(numbers.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            terms.extend(found)
            counts.extend(found.values())
            offsets.append(len(terms))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()),
             *(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32()))
               for v in (terms, counts))], ["n", "terms", "counts"])

    return column_function(run, POSTINGS)(text)


class Shard:
    """Impact-sorted lists over some documents."""

    def __init__(self, table: pa.Table, documents: int, length: int):
        ids, n = table["doc_id"].combine_chunks(), table["n"].to_numpy()
        self.ids = ids.fill_null(NO_ID).to_numpy()
        terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        doc = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
        term = terms.flatten().to_numpy()
        tf = counts.flatten().to_numpy().astype(np.int64)
        m = 100 - 75 + (75 * n * documents) // length
        impact = (1_000_000_000 * tf) // (1000 * tf + 8 * m[doc])
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        kinds, starts = np.unique(term[order], return_index=True)
        ends = [*starts[1:].tolist(), len(term)]
        self.lists = dict(zip(kinds.tolist(), zip(starts.tolist(), ends)))

    def best(self, weights: dict[int, int], k: int, bar: int) -> list[tuple[int, int]]:
        """Up to k (-score, id) of the highest scores, best first; those below ``bar`` may lack."""
        lists = [(*self.lists[t], w) for t, w in weights.items() if w and t in self.lists]
        if not lists:
            return []
        at = [start for start, _, _ in lists]
        ahead = np.array([self.impact[start] * w for start, _, w in lists])
        low = np.zeros(len(self.ids), np.int64)
        seen = np.zeros((len(lists), len(self.ids)), bool)
        reading, step = range(len(lists)), FIRST_READ
        while True:
            for i in reading:
                _, end, w = lists[i]
                part = slice(at[i], min(at[i] + step, end))
                low[self.doc[part]] += self.impact[part] * w
                seen[i, self.doc[part]] = True
                at[i] = part.stop
                ahead[i] = self.impact[at[i]] * w if at[i] < end else 0
            if np.count_nonzero(low) >= k:
                bar = max(bar, int(np.partition(low, -k)[-k]))
            found = np.flatnonzero((low > 0) & (low + ahead.sum() >= bar))
            missing = ~seen[:, found] & (ahead > 0)[:, None]
            able = low[found] + ahead @ missing >= bar
            found, missing = found[able], missing[:, able]
            if ahead.sum() >= max(bar, 1):  # a document that did not come up yet may still enter
                reading = np.flatnonzero(ahead)
            elif missing.any():  # only scores are open, in these lists
                reading = np.flatnonzero(missing.any(axis=1))
            else:
                return sorted(zip((-low[found]).tolist(), self.ids[found].tolist()))[:k]
            step *= 4


def _search(queries: list[dict[int, int]], documents: int, length: int, k: int):
    """Postings to the best documents of each query among those of the task."""
    def run(batches):
        best: list[list[tuple[int, int]]] = [[] for _ in queries]

        def add(part: list[pa.RecordBatch]) -> None:
            shard = Shard(pa.Table.from_batches(part), documents, length)
            for q, weights in enumerate(queries):
                bar = -best[q][-1][0] if len(best[q]) == k else 1
                best[q] = sorted(best[q] + shard.best(weights, k, bar))[:k]

        part, size = [], 0
        for batch in batches:
            part.append(batch)
            size += len(batch["terms"].flatten()) + len(batch)
            if size > SHARD_POSTINGS:
                add(part)
                part, size = [], 0
        if part:
            add(part)
        rows = [(q, None if doc == NO_ID else doc, -score)
                for q, found in enumerate(best) for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(v, kind) for v, kind in zip(zip(*rows), (pa.int32(), pa.int64(),
                                                                   pa.int64()))],
                ["query", "doc_id", "score"])

    return run


def _search_block(documents: DataFrame, items: list, k: int) -> DataFrame:
    spark = documents.sparkSession
    texts = [Counter(terms_of((item["text"] or "").encode())) for item in items]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
    index = staged(documents.select("doc_id", postings(F.col("text"), numbers).alias("p"))
                   .select("doc_id", "p.*").where("n > 0"), "postings")
    n, length = index.agg(F.count("*"), F.sum("n")).first()
    held = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for t, df in held.items()}
    queries = [{numbers[t]: c * weight[numbers[t]] for t, c in text.items() if numbers[t] in weight}
               for text in texts]
    found = index.mapInArrow(_search(queries, n, length, k), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    named = spark.createDataFrame([(q, item["item_id"]) for q, item in enumerate(items)],
                                  "query int, item_id long")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(named, "query").select("item_id", "rank", "doc_id", "score"))


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k best rows of documents (doc_id, text) for each of items (item_id, text), with rank and
    score; fewer if fewer hold a term that tells documents apart.

    Equal scores are ordered by doc_id. Null texts hold no term. Repeated documents each count, and
    may each be listed. Equal items count once; an item_id with several texts has a list for each.
    """
    items = staged(items.select("item_id", "text").distinct(), "items")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    return reduce(DataFrame.union, (_search_block(documents, items.where(block == b).collect(), k)
                                    for b in range(blocks)))
