"""Brute-force reference implementations used to verify the algorithms in tests."""

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def find_closest_entry(text, entries):
    """Return (entry, distance) for the closest entry within two edits, or (None, None)."""
    candidates = (entry for entry in entries if abs(len(entry) - len(text)) <= 2)
    distance, entry = min(
        ((edit_distance(text, entry), entry) for entry in candidates), default=(3, None)
    )
    return (entry, distance) if distance <= 2 else (None, None)


def label_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def page_rank(edges, damping=0.85):
    """Return the stationary distribution of a random walk over (source, target, weight) edges."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    transition = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition[nodes.index(source), nodes.index(target)] += weight
    transition[transition.sum(axis=1) == 0] = 1
    transition = damping * transition / transition.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transition, 512)[0]))


def segment_distance(point, start, end):
    (x, y), (x1, y1), (x2, y2) = point, start, end
    length_sq = (x2 - x1) ** 2 + (y2 - y1) ** 2
    projection = (
        ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length_sq if length_sq else 0
    )
    projection = min(max(projection, 0), 1)
    return math.dist(point, (x1 + projection * (x2 - x1), y1 + projection * (y2 - y1)))


def douglas_peucker(track, tolerance):
    """Return the indices of the points retained by Douglas-Peucker simplification."""
    retained_indices = {0, len(track) - 1}
    spans = [(0, len(track) - 1)]
    while spans:
        first, last = spans.pop()
        interior_indices = range(first + 1, last)
        distances = [
            segment_distance(track[i], track[first], track[last])
            for i in interior_indices
        ]
        if distances and max(distances) > tolerance:
            pivot = interior_indices[distances.index(max(distances))]
            retained_indices.add(pivot)
            spans += [(first, pivot), (pivot, last)]
    return sorted(retained_indices)


def locate_point_in_ring(x, y, ring):
    """Return 'in', 'out' or 'on', using northward ray casting with exact arithmetic."""
    x, y = Fraction(x), Fraction(y)
    vertices = [(Fraction(vertex["lon"]), Fraction(vertex["lat"])) for vertex in ring]
    crossings = 0
    for (x1, y1), (x2, y2) in pairwise(vertices):
        collinear = (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        if (
            collinear
            and min(x1, x2) <= x <= max(x1, x2)
            and min(y1, y2) <= y <= max(y1, y2)
        ):
            return "on"
        crossings += (x1 > x) != (x2 > x) and y < y1 + (x - x1) * (y2 - y1) / (x2 - x1)
    return "in" if crossings % 2 else "out"


def polygon_contains(x, y, rings):
    exterior, *holes = (locate_point_in_ring(x, y, ring) for ring in rings)
    return exterior == "in" and all(hole == "out" for hole in holes)
