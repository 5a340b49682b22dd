"""Singular values and right singular vectors of a small matrix, by quotient-difference steps.

The matrix becomes bidiagonal by Householder reflections. Shifted differential qd
steps (dqds) find the singular values to high relative accuracy, and a twisted
factorisation at each value gives its vector.
"""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
TINY = 1e-290


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and upper diagonal of a square matrix, and its reflections from the right."""
    work, size, right = np.array(matrix, float), len(matrix), []

    def mirror(column: np.ndarray) -> np.ndarray:
        normal = column.copy()
        normal[0] += math.copysign(np.linalg.norm(column), column[0])
        length = np.linalg.norm(normal)
        return normal / length if length else normal

    for k in range(size):
        normal = mirror(work[k:, k])
        work[k:, k:] -= 2 * np.outer(normal, normal @ work[k:, k:])
        normal = mirror(work[k, k + 1:]) if k + 2 < size else np.zeros(size - k - 1)
        work[k:, k + 1:] -= 2 * np.outer(work[k:, k + 1:] @ normal, normal)
        right.append(normal)
    return np.diagonal(work).copy(), np.diagonal(work, 1).copy(), right


def _shift(q: list[float], e: list[float]) -> float:
    """Laguerre's lower bound of the smallest eigenvalue, from traces of the inverse and its square."""
    d, slope, bend, first, second = q[0], -1.0, 0.0, 0.0, 0.0
    for i in range(len(q)):
        off = e[i] if i < len(e) else 0.0
        pivot = d + off or TINY
        ratio = slope / pivot
        first -= ratio
        second += ratio * ratio - bend / pivot
        if i < len(e):
            factor = q[i + 1] / pivot
            d, slope, bend = d * factor, factor * off * slope / pivot - 1, factor * off * (bend - 2 * slope * ratio) / pivot
    n = len(q)
    bound = first + math.sqrt(max(0.0, (n - 1) * (n * second - first * first)))
    return n / bound if 0 < bound < math.inf else 0.0


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One dqds step; none if ``shift`` exceeds the smallest eigenvalue."""
    new_q, new_e, d = [], [], q[0] - shift
    for off, following in zip(e, q[1:]):
        if d < 0:
            return None
        pivot = d + off or TINY
        factor = following / pivot
        new_q.append(pivot)
        new_e.append(off * factor)
        d = d * factor - shift
    return (new_q + [d], new_e) if d >= 0 else None


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first."""
    found, open_ = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while open_:
        q, e, taken = open_.pop()
        while len(q) > 1:
            # An off-diagonal element too small to matter cuts the matrix in two.
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (taken + min(q[i], q[i + 1])) + TINY), None)
            if cut is not None:
                open_.append((q[:cut + 1], e[:cut], taken))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _shift(q, e) * (1 - 8 * EPS)
            stepped = _step(q, e, shift)
            while stepped is None:
                shift = shift / 2 if shift > EPS * taken else 0.0
                stepped = _step(q, e, shift)
            (q, e), taken = stepped, taken + shift
        found.append(taken + q[0])
    return np.sort(found)[::-1]


class Twisted:
    """The matrix L D L' - value as a twisted product: factored from both ends, meeting where it is nearly singular."""

    def __init__(self, pivots: list[float], ratios: list[float], value: float):
        n = len(pivots)
        small = EPS * value or TINY
        self.top, self.down, rest = [], [], [-value]
        for pivot, ratio in zip(pivots[:-1], ratios):
            self.top.append(rest[-1] + pivot or small)
            self.down.append(pivot * ratio / self.top[-1])
            rest.append(self.down[-1] * ratio * rest[-1] - value)
        self.bottom, self.up, tail = [0.0] * n, [0.0] * n, [0.0] * n
        tail[-1] = pivots[-1] - value
        for i in range(n - 2, -1, -1):
            self.bottom[i + 1] = pivots[i] * ratios[i] ** 2 + tail[i + 1] or small
            factor = pivots[i] / self.bottom[i + 1]
            self.up[i] = ratios[i] * factor
            tail[i] = tail[i + 1] * factor - value
        middle = [a + b + value for a, b in zip(rest, tail)]
        self.twist = min(range(n), key=lambda i: abs(middle[i]))
        self.middle = middle[self.twist] or small

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Solve for one right-hand side, up to a factor."""
        x, twist = right.tolist(), self.twist
        for i in range(twist):
            x[i + 1] -= self.down[i] * x[i]
        for i in range(len(x) - 2, twist - 1, -1):
            x[i] -= self.up[i] * x[i + 1]
        x = [v / self.top[i] if i < twist else v / (self.middle if i == twist else self.bottom[i]) for i, v in enumerate(x)]
        for i in range(twist - 1, -1, -1):
            x[i] -= self.down[i] * x[i + 1]
        for i in range(twist, len(x) - 1):
            x[i + 1] -= self.up[i] * x[i]
        x = np.array(x)
        return x / np.abs(x).max()


def _vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit vector for each of a bidiagonal matrix's squared singular values, as columns."""
    pivots, ratios = (diagonal**2).tolist(), (upper / diagonal[:-1]).tolist()
    columns, rng = np.zeros((len(diagonal), len(values))), np.random.default_rng(1)
    for k, value in enumerate(values):
        factors = Twisted(pivots, ratios, float(value))
        near = columns[:, :k][:, np.abs(values[:k] - value) <= 1e-3 * value]
        start = np.zeros(len(diagonal))
        start[factors.twist] = 1
        vector = factors.solve(start)
        # Vectors of values close together are kept apart: the part they share is removed, and the rest solved again.
        for _ in range(3 if near.shape[1] else 0):
            vector = vector / np.linalg.norm(vector)
            for _ in range(2):
                vector = vector - near @ (near.T @ vector)
            if np.linalg.norm(vector) < 1e-6:
                vector = rng.normal(size=len(vector))
                vector -= near @ (near.T @ vector)
            vector = factors.solve(vector / np.linalg.norm(vector))
        for _ in range(2 if near.shape[1] else 0):
            vector = vector - near @ (near.T @ vector)
        columns[:, k] = vector / np.linalg.norm(vector)
    return columns


def largest_singular(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All singular values of a square matrix, largest first, and the right vectors of the first ``count`` as columns."""
    scale = float(np.abs(matrix).max()) if matrix.size else 0.0
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))[:, :count]
    diagonal, upper, right = bidiagonalise(matrix / scale)
    least = EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    diagonal[np.abs(diagonal) < least * EPS] = least * EPS
    ends = np.concatenate([[0], np.flatnonzero(np.abs(upper) <= least) + 1, [len(diagonal)]])
    blocks = [slice(a, b) for a, b in zip(ends[:-1], ends[1:])]
    values = [squared_values(diagonal[b], upper[b.start:b.stop - 1]) for b in blocks]
    order = np.argsort(-np.concatenate(values), kind="stable")
    wanted, vectors = np.isin(np.arange(len(order)), order[:count]), np.zeros((len(diagonal), len(order)))
    for block, found in zip(blocks, values):
        keep = wanted[block]
        vectors[block, np.arange(block.start, block.stop)[keep]] = _vectors(
            diagonal[block], upper[block.start:block.stop - 1], found[keep])
    vectors = vectors[:, order[:count]]
    for k in range(len(right) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(right[k], right[k] @ vectors[k + 1:])
    return scale * np.sqrt(np.concatenate(values)[order]), vectors
