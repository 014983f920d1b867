"""Weighted least-squares solver for a batch of listening histories.

An owner is the user or track being solved for; its partners are the tracks or users it interacted with on
the fixed side. With G the Gramian of all fixed vectors and n the owner's positive row count, its vector v solves

    (G + sum(alpha * count * w w') + reg_param * n * I) v = sum((1 + alpha * count) * w)

(Hu, Koren and Volinsky, ICDM 2008). In the eigenbasis of G every term but the sum is diagonal, so a
history shorter than the rank needs only a system as large as the history (the Woodbury identity).
When the fixed side is large, the sum is small relative to G, and the conjugate gradient (CG) method
solves a long history in a few iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from playfactor.kernels.arrow import ArrowColumn, to_matrix, to_ragged

# Array elements gathered per batched solve; small enough to fit in the CPU cache.
_BATCH_ELEMENTS = 1 << 17

# Minimum system size, and minimum fixed-side vectors per dimension, for CG to outperform a direct solve.
_LARGE_SYSTEM, _LARGE_SIDE = 28, 200

# CG converges once the residual bounds the relative error by this value, about 1/60 of float32 rounding error.
_TOLERANCE = 1e-9


class Objective:
    """State shared by all owners in a solve: the Gramian's eigendecomposition, ``reg_param`` and ``alpha``."""

    def __init__(self, gramian: np.ndarray, reg_param: float, alpha: float):
        self._gramian = gramian
        self.spectrum, self.axes = np.linalg.eigh(gramian)
        self.rank = len(gramian)
        self.reg_param = reg_param
        self.alpha = alpha

    def plus(self, gramian: np.ndarray) -> "Objective":
        """Return a new objective that includes the Gramian of additional fixed vectors."""
        return Objective(self._gramian + gramian, self.reg_param, self.alpha)

    def diagonals(self, positive_rows: np.ndarray) -> np.ndarray:
        """Return the eigenvalues of ``G + reg_param * n * I`` for each n.

        They are floored to keep the matrix invertible even without regularization.
        """
        floor = max(self.spectrum.max(initial=0.0) * 1e-15, 1e-100)
        return np.maximum(
            self.spectrum.clip(0) + self.reg_param * positive_rows[:, None], floor
        )

    def rotated(self, equations: np.ndarray) -> np.ndarray:
        """Rotate ``Histories.equations`` from the basis of the stored vectors into the eigenbasis."""
        lhs = (
            self.axes.T
            @ equations[:, : self.rank**2].reshape(-1, self.rank, self.rank)
            @ self.axes
        )
        rhs = equations[:, self.rank**2 : -1] @ self.axes
        return np.hstack([lhs.reshape(len(equations), -1), rhs, equations[:, -1:]])

    def solve_summed(self, equations: np.ndarray) -> np.ndarray:
        """Solve for each owner's vector from its summed ``Histories.equations``."""
        lhs = equations[:, : self.rank**2].reshape(-1, self.rank, self.rank)
        return (
            _solve(
                lhs, self.diagonals(equations[:, -1]), equations[:, self.rank**2 : -1]
            )
            @ self.axes.T
        )


def _sort_vectors_by_id(table: pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    order = np.argsort(ids)
    return ids[order], to_matrix(table["features"]).reshape(len(ids), rank).take(
        order, axis=0
    )


class FixedSide:
    """Partner vectors, sorted by id and rotated into the objective's eigenbasis."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, objective: Objective):
        self.ids = ids
        self.vectors = vectors @ objective.axes
        self.objective = objective

    @classmethod
    def whole(
        cls, table: pa.Table, rank: int, reg_param: float, alpha: float
    ) -> "FixedSide":
        """Build the fixed side and its Gramian from the full ``(id, features)`` table."""
        ids, vectors = _sort_vectors_by_id(table, rank)
        return cls(ids, vectors, Objective(vectors.T @ vectors, reg_param, alpha))

    def rows_of(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, skipping the lookup if the stored ids are contiguous from 0."""
        if len(self.ids) and self.ids[0] == 0 and self.ids[-1] == len(self.ids) - 1:
            return ids
        return np.searchsorted(self.ids, ids)


class Histories:
    """A column of ``(partner, weight, repeats)`` lists, holding the total play count and row count per partner."""

    def __init__(self, column: ArrowColumn, fixed: FixedSide):
        self._fixed = fixed
        self._lengths, entries = to_ragged(column)
        ends = np.cumsum(self._lengths)
        self._starts = ends - self._lengths
        repeats = entries.field("repeats").to_numpy()
        self._rows = fixed.rows_of(entries.field("partner").to_numpy())
        self._confidences = fixed.objective.alpha * entries.field("weight").to_numpy()
        self._targets = repeats + self._confidences
        cumulative_repeats = np.concatenate([[0], np.cumsum(repeats)])
        self.positive_rows = cumulative_repeats[ends] - cumulative_repeats[self._starts]

    def solve(self) -> np.ndarray:
        """Solve for each owner's vector (zero for an empty history). A float64 fixed side is always solved directly."""
        objective = self._fixed.objective
        vectors = self._fixed.vectors
        can_use_cg = (
            vectors.dtype == np.float32 and len(vectors) >= _LARGE_SIDE * objective.rank
        )
        min_cg_size = _LARGE_SYSTEM if can_use_cg else np.inf
        solutions = np.zeros((len(self._lengths), objective.rank))
        for owners, partners, *weights in self._batches():
            size, batch = min(partners.shape[1:]), [
                partners,
                *weights,
                objective.diagonals(self.positive_rows[owners]),
            ]
            if size >= min_cg_size:
                solutions[owners], unconverged = _solve_conjugate_gradient(*batch)
                owners, batch = owners[unconverged], [
                    array[unconverged] for array in batch
                ]
                if unconverged.mean() > 0.5:
                    min_cg_size = 2 * size
            solutions[owners] = _solve_direct(*batch)
        return solutions @ objective.axes.T

    def equations(self) -> np.ndarray:
        """Return each history's normal equations as one flat row: matrix, right-hand side and n.

        Rows computed from partial histories of the same owner can be summed.
        """
        rank = self._fixed.objective.rank
        flat = np.zeros((len(self._lengths), rank**2 + rank + 1))
        for owners, *batch in self._batches():
            lhs, rhs = _normal_equations(*batch)
            flat[owners, :-1] = np.hstack([lhs.reshape(len(owners), -1), rhs])
        flat[:, -1] = self.positive_rows
        return flat

    def _batches(self) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of owners bucketed by history length, padded to equal width with zero-weight entries."""
        steps = 1 << np.maximum(np.frexp(self._lengths)[1] - 4, 0)
        widths = -(-self._lengths // steps) * steps
        for width in np.unique(widths[widths > 0]).tolist():
            bucket = np.flatnonzero(widths == width)
            batch_size = max(1, _BATCH_ELEMENTS // (width * self._fixed.objective.rank))
            for start in range(0, len(bucket), batch_size):
                owners = bucket[start : start + batch_size]
                is_valid = np.arange(width) < self._lengths[owners, None]
                indices = self._starts[owners, None] + np.arange(width) * is_valid
                partners = self._fixed.vectors.take(self._rows[indices], axis=0).astype(
                    np.float64, copy=False
                )
                yield owners, partners, self._confidences[
                    indices
                ] * is_valid, self._targets[indices] * is_valid


def _solve_direct(
    partners: np.ndarray,
    confidences: np.ndarray,
    targets: np.ndarray,
    diagonals: np.ndarray,
) -> np.ndarray:
    if partners.shape[1] >= partners.shape[2]:
        lhs, rhs = _normal_equations(partners, confidences, targets)
        return _solve(lhs, diagonals, rhs)
    scaled = partners * (1 / diagonals)[:, None, :]
    lhs = scaled @ partners.swapaxes(1, 2)
    lhs *= confidences[:, :, None]
    return (_solve(lhs, 1.0, targets)[:, None, :] @ scaled)[:, 0]


def _solve_conjugate_gradient(
    partners: np.ndarray,
    confidences: np.ndarray,
    targets: np.ndarray,
    diagonals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run CG preconditioned by ``diagonals`` and return the solutions with a mask of the unconverged systems.

    Each matrix is its preconditioner plus a positive semidefinite term, so ``rho`` (the residual dotted with
    the preconditioned residual) divided by the smallest diagonal entry bounds the squared error.
    """
    residual = (targets[:, None, :] @ partners)[:, 0]
    direction = residual / diagonals
    solutions = np.zeros_like(residual)
    rho = np.vecdot(residual, direction)
    threshold = _TOLERANCE**2 * diagonals.min(axis=1)
    unconverged = np.ones(len(solutions), bool)
    with np.errstate(all="ignore"):
        for _ in range(min(partners.shape[1:]) // 3):
            weighted = (partners @ direction[:, :, None])[:, :, 0] * confidences
            matvec = (weighted[:, None, :] @ partners)[:, 0] + diagonals * direction
            step = (rho / np.vecdot(direction, matvec))[:, None]
            solutions += step * direction
            residual -= step * matvec
            preconditioned = residual / diagonals
            prev_rho, rho = rho, np.vecdot(residual, preconditioned)
            unconverged = ~(rho <= threshold * np.vecdot(solutions, solutions))
            if 8 * np.count_nonzero(unconverged) <= len(solutions):
                break
            direction = preconditioned + (rho / prev_rho)[:, None] * direction
    return solutions, unconverged


def _normal_equations(
    partners: np.ndarray, confidences: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lhs = (partners * confidences[:, :, None]).swapaxes(1, 2) @ partners
    return lhs, (targets[:, None, :] @ partners)[:, 0]


def _solve(
    lhs: np.ndarray, diagonals: np.ndarray | float, rhs: np.ndarray
) -> np.ndarray:
    index = np.arange(lhs.shape[1])
    lhs[:, index, index] += diagonals
    return np.linalg.solve(lhs, rhs[:, :, None])[:, :, 0]
