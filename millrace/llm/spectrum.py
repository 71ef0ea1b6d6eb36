"""Incremental eigendecomposition of a scatter matrix by rank-one updates, without materializing the matrix.

Each update follows Bunch, Nielsen and Sorensen (1978): deflate, then solve the secular equation. Eigenvectors are
computed as in Gu and Eisenstat (1994), so they stay orthogonal even for tightly clustered eigenvalues.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 200


@dataclass
class Spectrum:
    """Count and mean of a point set, with its scatter matrix's eigenvalues (ascending) and eigenvectors (columns)."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dim: int) -> Spectrum:
        return cls(0, np.zeros(dim), np.zeros(dim), np.eye(dim))

    def add_points(self, points: np.ndarray) -> None:
        """Apply a rank-one update for each centred point.

        If there are more points than dimensions, a QR decomposition first reduces them to one row per dimension.
        This preserves the scatter matrix and avoids most of the updates.
        """
        mean = points.mean(axis=0)
        centred = points - mean
        self._absorb(
            len(points),
            mean,
            np.linalg.qr(centred, mode="r") if len(points) > len(mean) else centred,
        )

    def add_spectrum(self, other: Spectrum) -> None:
        """Merge another spectrum by applying a rank-one update for each of its eigenpairs."""
        self._absorb(other.count, other.mean, (other.vectors * np.sqrt(other.values)).T)

    def _absorb(self, count: int, mean: np.ndarray, update_vectors: np.ndarray) -> None:
        total_count = self.count + count
        mean_delta = mean - self.mean
        for update_vector in [
            *update_vectors,
            mean_delta * np.sqrt(self.count * count / total_count),
        ]:
            self.values, self.vectors = rank_one_update(
                self.values, self.vectors, update_vector
            )
        self.count, self.mean = total_count, self.mean + mean_delta * (
            count / total_count
        )


def rank_one_update(
    values: np.ndarray, vectors: np.ndarray, update_vector: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of a positive semidefinite matrix after adding `outer(update_vector, update_vector)`."""
    weights = vectors.T @ update_vector
    if not (squared_norm := weights @ weights):
        return values, vectors
    scale = max(values[-1], squared_norm)
    values = values / scale
    weights = weights / np.sqrt(scale)
    vectors = vectors.copy()
    if len(active := _deflate(values, weights, vectors)):
        poles = values[active]
        values[active], gaps = _secular_roots(poles, weights[active] ** 2)
        vectors[:, active] = vectors[:, active] @ _eigenvectors(
            poles, gaps, np.sign(weights[active])
        )
    order = np.argsort(values, kind="stable")
    return values[order] * scale, vectors[:, order]


def _deflate(
    values: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs affected by the update, excluding those with negligible weight.

    Eigenvectors of repeated eigenvalues get in-place Givens rotations that move all their weight to the last one.
    """
    tolerance = 8 * _EPSILON
    active = np.flatnonzero(np.abs(weights) * np.linalg.norm(weights) > tolerance)
    ties = np.flatnonzero(np.diff(values[active]) <= tolerance)
    for tie in ties:
        pair = active[tie : tie + 2]
        pair_norm = np.hypot(*weights[pair])
        sine, cosine = weights[pair] / pair_norm
        vectors[:, pair] = vectors[:, pair] @ np.array(
            [[cosine, sine], [-sine, cosine]]
        )
        weights[pair] = 0, pair_norm
    return np.delete(active, ties)


def _secular_roots(
    poles: np.ndarray, squared_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all roots x of `1 + sum(squared_weights / (poles - x))` and the matrix of `poles[j] - roots[i]`.

    One root lies after each pole. It is stored as an offset from the nearer pole to keep small differences accurate.
    Each iteration fits a two-pole approximation to the function's value and slopes, falling back to bisection if
    the step would leave the bracket.
    """
    if len(poles) == 1:
        return poles + squared_weights, -squared_weights[None]
    indices = np.arange(len(poles))
    is_last = indices == indices[-1]
    left_idx = np.minimum(indices, indices[-2])
    left_mask = (indices <= left_idx[:, None]).astype(np.float64)
    bracket_width = np.append(np.diff(poles) / 2, squared_weights.sum())
    use_next_pole = (
        (1 / (poles - poles[:, None] - bracket_width[:, None])) @ squared_weights < -1
    ) & ~is_last
    origins = poles[indices + use_next_pole]
    shifted_poles = poles - origins[:, None]
    low = np.where(use_next_pole, -bracket_width, 0)
    high = np.where(use_next_pole, 0, bracket_width)
    offsets = low + high
    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - offsets[:, None]
        inverse = 1 / gaps
        residual = 1 + inverse @ squared_weights
        converged = np.abs(residual) <= 8 * _EPSILON * (
            1 + np.abs(inverse) @ squared_weights
        )
        converged |= high - low <= 2 * _EPSILON * np.abs(offsets)
        if converged.all():
            return origins + offsets, gaps
        low = np.where(residual < 0, offsets, low)
        high = np.where(residual < 0, high, offsets)
        inverse *= inverse
        slope = inverse @ squared_weights
        left_slope = (inverse * left_mask) @ squared_weights
        left_gap = gaps[indices, left_idx]
        right_gap = gaps[indices, left_idx + 1]
        a = residual - left_gap * left_slope - right_gap * (slope - left_slope)
        b = (left_gap + right_gap) * residual - left_gap * right_gap * slope
        c = left_gap * right_gap * residual
        with np.errstate(divide="ignore", invalid="ignore"):
            radical = np.where(is_last, -1, 1) * np.sqrt(np.abs(b * b - 4 * a * c))
            trial = offsets + np.where(
                b * radical > 0, 2 * c / (b + radical), (b - radical) / (2 * a)
            )
        offsets = np.where(
            converged,
            offsets,
            np.where((low < trial) & (trial < high), trial, (low + high) / 2),
        )
    raise ArithmeticError("the secular equation did not converge")


def _eigenvectors(poles: np.ndarray, gaps: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Compute the updated eigenvectors in the old eigenbasis, using weights for which the computed roots are exact."""
    spacings = poles - poles[:, None]
    np.fill_diagonal(spacings, -1)
    vectors = signs * np.sqrt(np.prod(gaps / spacings, axis=0)) / gaps
    return vectors.T / np.linalg.norm(vectors, axis=1)
