"""Linear separability test for two sets of 2D points."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from itertools import pairwise

import numpy as np

Point = tuple[float, float]

_ROUNDING_TOLERANCE = 1e-12


def are_linearly_separable(
    points_a: Collection[Point], points_b: Collection[Point]
) -> bool:
    """Return whether a line separates the two sets. Points may lie on the line.

    If a separating line exists, one lies along an edge of one of the two convex hulls.
    """
    if not points_a or not points_b:
        return True
    points_a = sorted(set(points_a))
    points_b = sorted(set(points_b))
    half_hulls = map(
        _half_convex_hull, (points_a, reversed(points_a), points_b, reversed(points_b))
    )
    normals = [
        (q[1] - p[1], p[0] - q[0]) for hull in half_hulls for p, q in pairwise(hull)
    ]
    for normal in normals or [(1, 0)]:
        projected_a = np.dot(points_a, normal)
        projected_b = np.dot(points_b, normal)
        overlap = min(
            projected_a.max() - projected_b.min(), projected_b.max() - projected_a.min()
        )
        if overlap <= _ROUNDING_TOLERANCE * (1 + np.abs(projected_a).max()):
            return True
    return False


def _half_convex_hull(points: Iterable[Point]) -> list[Point]:
    """Return the lower or upper convex hull of sorted points (monotone chain algorithm)."""
    hull: list[Point] = []
    for x, y in points:
        while len(hull) > 1:
            (ax, ay), (bx, by) = hull[-2:]
            if (bx - ax) * (y - ay) > (by - ay) * (x - ax):
                break
            hull.pop()
        hull.append((x, y))
    return hull
