"""Single-machine reference implementations for verifying the distributed algorithms."""

from collections import Counter, defaultdict

import numpy as np


def group_by_label(labels) -> set[frozenset]:
    """Group (member, label) pairs into sets of members that share a label."""
    members_by_label = defaultdict(set)
    for member, label in labels:
        members_by_label[label].add(member)
    return set(map(frozenset, members_by_label.values()))


def components(edges) -> set[frozenset]:
    component_by_node = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def page_rank(edges, damping: float = 0.85) -> dict:
    """Solve PageRank as a linear system; dangling nodes distribute their score uniformly."""
    nodes = sorted({node for edge in edges for node in edge})
    node_index = {node: i for i, node in enumerate(nodes)}
    out_degree = Counter(src for src, _ in edges)
    n = len(nodes)
    transition_matrix = np.zeros((n, n))
    for src, dst in edges:
        transition_matrix[node_index[dst], node_index[src]] = 1 / out_degree[src]
    transition_matrix[
        :, [node_index[node] for node in nodes if not out_degree[node]]
    ] = (1 / n)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(n) - damping * transition_matrix, np.full(n, (1 - damping) / n)
            ),
        )
    )
