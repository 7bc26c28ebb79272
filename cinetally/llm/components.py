"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinetally.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) links; a component is its least node.

    In each round every node joins its least neighbour, and links are redrawn between what the
    nodes joined. Usually most nodes vanish in a round; in a chain in ascending order, few do.
    """
    links = staged(edges.where("a <> b").select("a", "b").distinct(), "links")
    rounds = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = staged(both.groupBy("a").agg(F.min("b").alias("b"))
                        .select(F.col("a").alias("node"), F.least("a", "b").alias("to")), "joined")
        rounds.append(joined)
        first = joined.select(F.col("node").alias("a"), F.col("to").alias("a_to"))
        second = joined.select(F.col("node").alias("b"), F.col("to").alias("b_to"))
        links = staged(links.join(first, "a").join(second, "b").where("a_to <> b_to")
                       .select(F.col("a_to").alias("a"), F.col("b_to").alias("b")).distinct(),
                       "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = rounds[0].select("node", F.col("to").alias("component"))
    for later in rounds[1:]:
        step = later.select(F.col("node").alias("component"), "to")
        found = found.join(step, "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
    return found


def least_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b, the least node of each node's component."""
    label = np.arange(n)
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b, low, high = a[apart], b[apart], low[apart], high[apart]
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    return label
