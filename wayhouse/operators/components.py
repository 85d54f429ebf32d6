"""Connected components by iterative graph contraction.

Each task runs union-find on its own edges and picks a root node for every local component. Local
components that share a node become the edges of the next, smaller graph. Roots are picked by a hash
that is reseeded on each iteration, so a long chain shrinks by a constant factor per iteration instead
of by one edge, and the edges of a high-degree node can be split across any number of tasks.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from wayhouse.operators.joins import Lookup
from wayhouse.session import materialize

# With Spark's 10,000 rows per Arrow batch, a task holds two million edges at a time.
MAX_BATCHES_PER_MERGE = 200

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, batches_at_a_time: int = MAX_BATCHES_PER_MERGE
) -> DataFrame:
    """Return ``node``, ``component`` (its smallest node ID) and ``component_size`` for every node in ``edges``.

    ``edges`` has two columns of non-null integer IDs. Edge direction and duplicate edges are ignored.
    """
    edges = edges.toDF("a", "b").select(
        col("a").cast("bigint"), col("b").cast("bigint")
    )
    label_mappings = []
    for seed in count():
        union_find = _merge_locally(seed, batches_at_a_time)
        # Sort the edges so that a retried task produces the same local components as its first attempt.
        sorted_edges = edges.hint("rebalance", "b").sortWithinPartitions("b", "a")
        members = sorted_edges.mapInArrow(
            union_find, "node bigint, name bigint, priority bigint"
        )
        # A node has at most one row per task and chunk of edges, regardless of its degree.
        min_priority_root = min_by("name", "priority").over(Window.partitionBy("node"))
        members = materialize(
            members.withColumn("label", min_priority_root).drop("priority").distinct(),
            "components",
        )
        label_mappings.append(members.filter("name = label").select("node", "label"))
        edges = members.filter("name <> label").select(
            col("name").alias("a"), col("label").alias("b")
        )
        if edges.isEmpty():
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        relabeled = Lookup(labels.toDF("label", "later_label"), "label").attach(mapping)
        labels = materialize(
            relabeled.select("node", coalesce("later_label", "label").alias("label")),
            "components",
        )
    summary = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        Lookup(materialize(summary, "components"), "label").attach(labels).drop("label")
    )


def _merge_locally(seed: int, batches_at_a_time: int) -> Callable[[Batches], Batches]:
    # Multiplying by an odd number permutes the 64-bit integers, so this hash has no collisions.
    hash_multiplier = random.Random(seed).getrandbits(63) | 1

    def union_find(batches: Batches) -> Batches:
        while chunk := list(islice(batches, batches_at_a_time)):
            ids = np.concatenate(
                [batch[column].to_numpy() for column in ("a", "b") for batch in chunk]
            )
            priority, first_index, endpoints = np.unique(
                ids * hash_multiplier, return_index=True, return_inverse=True
            )
            endpoints = endpoints.reshape(2, -1)
            root = np.arange(len(priority))
            while (endpoints := root[endpoints[:, endpoints[0] != endpoints[1]]]).size:
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            nodes = ids[first_index]
            yield pa.record_batch(
                {"node": nodes, "name": nodes[root], "priority": priority[root]}
            )

    return union_find
