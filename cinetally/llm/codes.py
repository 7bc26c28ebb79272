"""Compact codes for embeddings: product quantisation with codebooks fitted by ball k-means.

Vectors of whole numbers are cut into parts, and each part has a codebook. A part that belonged to an
entry lies in that entry's ball. With d the part's distance to the entry's new place, only entries at
most 2 d away from that place can be as near. So the ball's radius gives the entry's neighbours; parts
in the stable core, with no entry that close, skip all comparisons; and the rings further out are
compared with the first few neighbours only. All distances are exact whole numbers.

Each round is one pass over the vectors, which also sums up what the next codebooks need.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.staging import staged

SCALE = 1024
LARGEST = 1 << 20  # of a scaled component: squared distances stay exact in doubles
ROWS = 1 << 16  # vectors that a task holds at once


def nearest(x: np.ndarray, entries: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of x its nearest entry (ties: the first) and the squared distance.

    ``own`` is any entry for each row to begin with. The nearer it is, the less is compared.
    """
    between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
    neighbours = np.argsort(between, axis=1, kind="stable")
    best, distance = own.copy(), ((x - entries[own]) ** 2).sum(axis=1)
    order = np.argsort(own, kind="stable")
    balls, starts = np.unique(own[order], return_index=True)
    for ball, rows in zip(balls, np.split(order, starts[1:])):
        ring = np.searchsorted(between[ball, neighbours[ball]], 4 * distance[rows], "right")
        lower, upper = 1, 8  # the first neighbour is the entry itself
        while lower < len(entries):
            part = rows[(ring > lower) & (ring <= upper)]
            if len(part):
                near = np.sort(neighbours[ball, :upper])
                apart = (entries[near] ** 2).sum(axis=1) - 2 * (x[part] @ entries[near].T)
                first = apart.argmin(axis=1)
                best[part] = near[first]
                distance[part] = (x[part] ** 2).sum(axis=1) + apart[np.arange(len(part)), first]
            lower, upper = upper, 4 * upper
    return best, distance


def _assign(books: np.ndarray):
    """(vec_id, label, cells, code) with new codes and errors; then a row with the task's sums."""
    parts, entries, width = books.shape

    def run(batches):
        totals = np.zeros((parts, entries, width + 1))

        def coded(rows: pa.Table) -> pa.RecordBatch:
            x = rows["cells"].combine_chunks().flatten().to_numpy().astype(float)
            x = x.reshape(-1, parts, width)
            old = rows["code"].combine_chunks().flatten().to_numpy().reshape(-1, parts)
            code, error = np.empty_like(old), np.zeros(len(x))
            for p in range(parts):
                code[:, p], distance = nearest(x[:, p], books[p], old[:, p])
                error += distance
                np.add.at(totals[p], code[:, p], np.column_stack([x[:, p], np.ones(len(x))]))
            columns = [rows["vec_id"].combine_chunks(), rows["label"].combine_chunks(),
                       rows["cells"].combine_chunks(),
                       pa.ListArray.from_arrays(np.arange(0, code.size + 1, parts, np.int32),
                                                code.ravel()),
                       pa.array(error.astype(np.int64)),
                       pa.nulls(len(x), pa.list_(pa.int64()))]
            return pa.RecordBatch.from_arrays(columns, NAMES)

        held = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS:
                yield coded(pa.Table.from_batches(held))
                held = []
        if held:
            yield coded(pa.Table.from_batches(held))
        if totals.any():
            kinds = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, kind) for kind in kinds),
                 pa.array([totals.ravel().astype(np.int64)], pa.list_(pa.int64()))], NAMES)

    return run


NAMES = ["vec_id", "label", "cells", "code", "error", "totals"]
STATE = ("vec_id long, label long, cells array<int>, code array<int>, error long, "
         "totals array<long>")


def quantise(vectors: DataFrame, parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of vectors (vec_id, embedding, label), and the codebooks by part and entry.

    Rows are vec_id, label, code (an entry for each part) and error (the squared distance to them).
    Codebooks begin as the vectors with the least vec_id, null last. Left out are vectors that are
    null, empty or hold null or non-finite components, and those of another length than the first.
    A component of 1024 or more in size is an error, as distances would not be exact.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    cell = F.transform("embedding", lambda x: F.when(
        F.abs(x) < LARGEST / SCALE, F.floor(x.cast("double") * SCALE).cast("int"))
        .otherwise(F.raise_error(F.lit("embeddings need components below 1024 in size"))))
    kept = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    state = staged(kept.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), cell.alias("cells"),
        F.array_repeat(F.lit(0), parts).alias("code")), "cells")
    first = state.orderBy(F.asc_nulls_last("vec_id"), "cells").limit(entries).select("cells").collect()
    size = len(first[0][0]) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = np.array([row[0] for row in first if len(row[0]) == size], float)
    books = books.reshape(len(books), parts, size // parts).swapaxes(0, 1)
    state = state.where(F.size("cells") == size)
    for _ in range(rounds if first else 0):
        state = staged(state.mapInArrow(_assign(books), STATE), "coded")
        sums = dict(state.select(F.posexplode("totals").alias("at", "n")).groupBy("at")
                    .agg(F.sum("n")).collect())
        totals = np.array([sums[i] for i in range(books.size + books[..., 0].size)], np.int64)
        totals = totals.reshape(*books.shape[:2], -1)
        count = totals[..., -1:]
        books = np.where(count > 0, totals[..., :-1] // np.maximum(count, 1), books).astype(float)
        state = state.where("totals is null").drop("error", "totals")
    coded = staged(state.mapInArrow(_assign(books), STATE) if first else state.selectExpr(
        "*", "0L as error", "array(0L) as totals"), "coded")
    return (coded.where("totals is null").select("vec_id", "label", "code", "error"),
            books.astype(np.int64))


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
