"""Brute-force reference implementation of connected components."""


def find_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = list(range(num_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return dict(enumerate(labels))
