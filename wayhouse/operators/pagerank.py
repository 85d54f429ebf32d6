"""Weighted PageRank using joins and aggregations.

A node's score is one plus the damped contributions of the nodes that link to it. Normalized to sum
to one, these scores equal PageRank with uniform restarts, where dangling nodes distribute their
score evenly. Each pass runs several power iterations in one query plan and keeps the scores from each.
The next pass starts from the linear combination of those scores with the smallest residual (reduced
rank extrapolation), which skips most of the slow geometric convergence.
"""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from wayhouse.operators.joins import Lookup, union_all
from wayhouse.session import IterationCheckpointer, materialize

DAMPING = 0.85
TOLERANCE = 1e-13
STEPS_PER_PASS = 8
EDGES_PER_SALT_BUCKET = 100_000

_SCORE_COLUMNS = [f"score_{step}" for step in range(STEPS_PER_PASS + 1)]


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    edges_per_slice: int = EDGES_PER_SALT_BUCKET,
) -> DataFrame:
    """Return ``node`` and ``score`` for materialized ``edges`` with three columns: source, target and positive weight.

    A high-degree node's outgoing edges are salted across tasks, and its incoming edges are pre-aggregated
    before the shuffle. Iteration stops once a step's L1 change is within ``tolerance`` of the total score.
    """
    edges = edges.toDF("node", "target", "weight").selectExpr(
        "bigint(node)", "bigint(target)", "double(weight)"
    )
    endpoints_by_node = union_all(
        [edges.drop("target"), edges.selectExpr("target AS node")]
    ).groupBy("node")
    num_salt_buckets = (1 + F.count("weight") / edges_per_slice).cast("int")
    nodes = materialize(
        endpoints_by_node.agg(
            F.sum("weight").alias("total"), num_salt_buckets.alias("slices")
        ),
        "nodes",
    )
    out_links = (
        Lookup(nodes, "node")
        .attach(edges)
        .selectExpr(
            "node",
            "pmod(hash(target), slices) AS slice",
            "target",
            f"{damping}D * weight / total AS share",
        )
    )
    # Zero-weight self-loops contribute no score. They carry each node's earlier scores into the next step.
    self_loops = nodes.selectExpr(
        "node", "0 AS slice", "node AS target", "0D AS share", "slices"
    )
    links = materialize(union_all([out_links, self_loops]), "links")

    checkpointer = IterationCheckpointer("pagerank")
    scores = nodes.withColumn(_SCORE_COLUMNS[0], lit(1.0))
    use_extrapolation = True
    for num_steps in count(STEPS_PER_PASS, STEPS_PER_PASS):
        score_history = checkpointer.store(_run_power_iterations(scores, links))
        num_nodes, total_score, residual, dot_products = _compute_convergence_stats(
            score_history
        )
        if not num_nodes or residual <= tolerance * total_score:
            return score_history.select(
                "node", (col(_SCORE_COLUMNS[-1]) / (total_score or 1.0)).alias("score")
            )
        # Plain power iteration always meets this convergence bound, so fall back to it if extrapolation ever misses it.
        use_extrapolation = (
            use_extrapolation and residual <= 2 * num_nodes * damping**num_steps
        )
        weighted_columns = (
            zip(_extrapolation_weights(dot_products).tolist(), _SCORE_COLUMNS[1:])
            if use_extrapolation
            else [(1.0, _SCORE_COLUMNS[-1])]
        )
        scores = score_history.withColumn(
            _SCORE_COLUMNS[0],
            sum(weight * col(name) for weight, name in weighted_columns),
        )


def _run_power_iterations(scores: DataFrame, links: DataFrame) -> DataFrame:
    for step, (prev_column, next_column) in enumerate(
        pairwise(_SCORE_COLUMNS), start=1
    ):
        replicated_scores = scores.selectExpr(
            "node", "explode(sequence(0, slices - 1)) AS slice", *_SCORE_COLUMNS[:step]
        )
        passthrough_aggs = [
            f"max({name}) FILTER (WHERE slices IS NOT NULL) AS {name}"
            for name in ("slices", *_SCORE_COLUMNS[:step])
        ]
        contributions = replicated_scores.join(links, ["node", "slice"]).groupBy(
            col("target").alias("node")
        )
        scores = contributions.agg(
            *map(
                expr,
                [*passthrough_aggs, f"1 + sum({prev_column} * share) AS {next_column}"],
            )
        )
    return scores


def _compute_convergence_stats(
    score_history: DataFrame,
) -> tuple[int, float, float, list[float]]:
    """Return the node count, the last step's total score and L1 change, and the dot products of all step deltas."""
    deltas = [f"({after} - {before})" for before, after in pairwise(_SCORE_COLUMNS)]
    dot_products = [
        f"sum({deltas[i]} * {deltas[j]})"
        for i, j in zip(*np.triu_indices(STEPS_PER_PASS))
    ]
    aggs = [
        "count(*)",
        f"sum({_SCORE_COLUMNS[-1]})",
        f"sum(abs{deltas[-1]})",
        f"array({', '.join(dot_products)}) AS products",
    ]
    return tuple(score_history.selectExpr(*aggs).first())


def _extrapolation_weights(dot_products: list[float]) -> np.ndarray:
    """Return the weights, summing to one, that minimize the norm of the weighted sum of step deltas."""
    gram = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    upper_indices = np.triu_indices(STEPS_PER_PASS)
    gram[upper_indices] = gram.T[upper_indices] = dot_products
    scales = gram.diagonal() ** -0.5
    weights = scales * np.linalg.solve(
        gram * np.outer(scales, scales) + 1e-14 * np.eye(STEPS_PER_PASS), scales
    )
    return weights / weights.sum()
