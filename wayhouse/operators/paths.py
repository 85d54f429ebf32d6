"""All-pairs shortest paths in a weighted directed graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from wayhouse.operators.joins import salted_join
from wayhouse.session import IterationCheckpointer


def all_pairs_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target``, the minimum ``cost`` and the fewest ``hops`` at that cost for each reachable pair.

    ``edges`` must be materialized and have three columns: source, target and a positive cost, in a type
    wide enough for the sums. There is one row per pair of distinct nodes. Each iteration extends the paths
    found or improved in the previous one by one edge; paths ending at a high-degree node are salted across tasks.
    """
    next_edges = edges.toDF("via", "target", "step")
    cost_type = next_edges.schema["step"].dataType
    checkpointer = IterationCheckpointer("paths")
    best_paths = edges.toDF("source", "target", "cost").withColumn("hops", lit(1))
    for hops in count(1):
        frontier = best_paths.filter(col("hops") == hops).withColumnRenamed(
            "target", "via"
        )
        if frontier.isEmpty():
            return best_paths
        extended_paths = salted_join(frontier, next_edges, ["via"], "inner").select(
            "source",
            "target",
            (col("cost") + col("step")).cast(cost_type),
            col("hops") + 1,
        )
        candidates = best_paths.union(extended_paths.filter("source <> target"))
        shortest = candidates.groupBy("source", "target").agg(
            F.min(struct("cost", "hops")).alias("path")
        )
        best_paths = checkpointer.store(shortest.select("source", "target", "path.*"))
