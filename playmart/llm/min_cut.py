"""Compute the minimum cut of a small graph using max flow with shortest augmenting paths."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def compute_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the sink side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. ``edges`` are undirected ``(u, v, capacity)`` tuples.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    # Nodes that are reachable from the source but cannot reach the sink never carry flow again.
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _find_augmenting_path(start, excess, residual, source_side)
            if end is None:
                for node in parents:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start, excess, residual, source_side
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the nearest node with residual capacity to the sink, if any."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
