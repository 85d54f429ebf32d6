"""Brute-force reference implementations for validating the distributed graph and text algorithms."""

from __future__ import annotations

from itertools import product

import numpy as np


def reference_page_rank(
    edges: list[tuple[int, int, int]], damping: float = 0.85
) -> dict[int, float]:
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(target), nodes.index(source)] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
            ),
        )
    )


def reference_connected_components(
    edges: list[tuple[int, int]],
) -> list[tuple[int, int, int]]:
    """Return each node with the minimum node ID and the size of its connected component."""
    components: list[set[int]] = []
    for edge in map(set, edges):
        merged = edge.union(
            *(component for component in components if component & edge)
        )
        components = [
            merged,
            *(component for component in components if not component & edge),
        ]
    return sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def reference_shortest_paths(
    edges: list[tuple[int, int, int]],
) -> list[tuple[int, int, int, int]]:
    shortest = {(source, target): (cost, 1) for source, target, cost in edges}
    for via, source, target in product(
        {node for pair in shortest for node in pair}, repeat=3
    ):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target]))
            )
            shortest[source, target] = min(
                candidate, shortest.get((source, target), candidate)
            )
    return sorted(pair + path for pair, path in shortest.items())


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
