"""Near-duplicate embeddings through a pivot-permutation index.

Each vector is described by its nearest reference points, in order. It is entered in an inverted
list for every pair of them, so two vectors that meet in a list share at least two pivots. Pairs
that meet are verified by their exact cosine. A list is one matrix product, and long lists are
split into tiles. A pair that meets in several lists counts in the one with the least pivots.

Larger tables get more reference points, so lists stay as short. To find as many pairs then, vectors
are described by a few more points.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinetally.llm.components import connected_components, least_labels
from cinetally.llm.staging import staged

LEAST_PIVOTS = 128
LIST_ROWS = 200  # rows of a list, on average
TILE_ROWS = 2048


def index_size(rows: int) -> tuple[int, int]:
    """How many reference points, and how many of them describe a vector.

    At a cosine of 0.9, over 97 % of pairs of 64 components share two points at any of these sizes.
    """
    pivots, nearest = LEAST_PIVOTS, 6
    while rows * nearest * (nearest - 1) > LIST_ROWS * pivots * (pivots - 1):
        pivots, nearest = 2 * pivots, nearest + 1
    return pivots, nearest


@lru_cache(maxsize=16)
def reference_points(dimensions: int, pivots: int) -> np.ndarray:
    """Fixed random directions."""
    points = np.random.default_rng(dimensions).standard_normal((pivots, dimensions))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def nearest_pivots(embedding: Column, pivots: int, nearest: int) -> Column:
    """The numbers of the nearest reference points, nearest first."""
    def run(rows: pa.Array) -> pa.Array:
        vectors, result = rows.to_pylist(), [None] * len(rows)
        for size in {len(v) for v in vectors}:
            own = [i for i, v in enumerate(vectors) if len(v) == size]
            near = np.array([vectors[i] for i in own]) @ reference_points(size, pivots).T
            for i, order in zip(own, np.argsort(-near, axis=1, kind="stable")[:, :nearest]):
                result[i] = order.tolist()
        return pa.array(result, pa.list_(pa.int32()))

    return F.arrow_udf(run, T.ArrayType(T.IntegerType()))(embedding)


def _verify(threshold: float, pivots: int):
    """Lists' members to (a, b, n): partial link counts, and links that keep groups connected."""
    words = -(-pivots // 64)

    def bits(members: np.ndarray) -> np.ndarray:
        table = np.zeros((len(members), words), np.uint64)
        for column in members.T:
            table[np.arange(len(members)), column // 64] |= np.uint64(1) << (
                column % 64).astype(np.uint64)
        return table

    def run(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by(
            [(k, "ascending") for k in ("size", "low", "high", "tile")])
        size, low, high, tile = (table[k].to_numpy() for k in ("size", "low", "high", "tile"))
        change = np.flatnonzero((np.diff(size) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
                                | (np.diff(tile) != 0)) + 1
        for a, b in zip([0, *change.tolist()], [*change.tolist(), len(table)]):
            if b - a > 1:
                part = table.slice(a, b - a).combine_chunks()
                yield from links(part, int(size[a]), int(low[a]), int(high[a]))

    def links(part, size, low, high):
        ids, weight, side = (part[k].to_numpy() for k in ("node", "copies", "side"))
        own = part["embedding"].combine_chunks().flatten().to_numpy().astype(float)
        own = own.reshape(-1, size)
        own = own / np.linalg.norm(own, axis=1, keepdims=True)
        members = part["near"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        upto = np.zeros(words, np.uint64)
        upto[:high // 64] = ~np.uint64(0)
        upto[high // 64] = (2 << high % 64) - 1
        meets, both = bits(members) & upto, bits(np.array([[low, high]]))
        count, left, right = np.zeros(len(ids), np.int64), [], []
        for i in range(0, len(ids), TILE_ROWS):
            rows = slice(i, i + TILE_ROWS)
            near = own[rows] @ own.T >= threshold
            if side.any():  # a tile of two different parts: only pairs across
                near &= side[rows, None] != side[None, :]
            x, y = np.nonzero(near)
            x += i
            x, y = x[x != y], y[x != y]
            for w in range(words):
                first = (meets[x, w] & meets[y, w]) == both[0, w]
                x, y = x[first], y[first]
            count += np.bincount(x, weight[y], len(ids)).astype(np.int64)
            left.append(x)
            right.append(y)
        linked = count > 0
        if linked.any():
            label = least_labels(len(ids), np.concatenate(left), np.concatenate(right))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(count[linked])],
                ["a", "b", "n"])

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.9, pivots: int | None = None,
                 nearest: int | None = None) -> DataFrame:
    """One row per row of (vec_id, embedding): vec_id, n_links, component_id and kept.

    Null and zero vectors, and those with null or non-finite components, link with nothing, as do
    vectors of different lengths. Equal vectors are compared once and counted as often as they
    occur. Rows with a null or reused vec_id are compared like all others; a null vec_id never names
    a component.
    """
    vectors = staged(vectors.select("vec_id", "embedding"), "vectors")
    usual = index_size(vectors.count())
    pivots, nearest = pivots or usual[0], nearest or usual[1]
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    comparable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = staged(vectors.where(comparable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("near", nearest_pivots(F.col("embedding"), pivots, nearest)), "classes")
    pairs = F.array(*[F.struct(F.least(F.get("near", i), F.get("near", j)).alias("low"),
                               F.greatest(F.get("near", i), F.get("near", j)).alias("high"))
                      for i in range(nearest) for j in range(i)])
    columns = ["node", "copies", "near", "embedding", "size", "low", "high"]
    entries = classes.select("*", F.size("embedding").alias("size"), F.explode(pairs).alias("p")
                             ).select("*", "p.*").select(columns)
    long = (entries.groupBy("size", "low", "high").count().where(F.col("count") > TILE_ROWS)
            .withColumn("parts", F.ceil(F.col("count") / TILE_ROWS).cast("int")).drop("count"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        (F.least("part", other) * F.col("parts") + F.greatest("part", other)).alias("tile"),
        F.when(other == F.col("part"), 0).when(F.col("part") < other, 1).otherwise(2)
        .alias("side")))
    entries = (entries.join(long, ["size", "low", "high"], "left")
               .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
               .select(*columns, F.explode(tiles).alias("t")).select(*columns, "t.*"))
    found = staged(entries.repartition("size", "low", "high", "tile")
                   .mapInArrow(_verify(threshold, pivots), "a long, b long, n long"), "found")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    groups = connected_components(found.select("a", "b"))
    names = (groups.join(classes.select("node", "vec_id"), "node").groupBy("component")
             .agg(F.min("vec_id").alias("component_id")))
    named = (classes.drop("near").join(counts, "node", "left")
             .join(groups.join(names, "component"), "node", "left")
             .select("embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component_id", "vec_id").alias("component_id")))
    own = vectors.where(comparable).join(named, "embedding").drop("embedding")
    alone = vectors.where(~comparable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return own.union(alone).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
