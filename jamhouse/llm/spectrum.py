"""The leading eigenpairs of a covariance matrix, by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorisation of ``A - shift * I`` equals the
number of eigenvalues of A above the shift. Bisection on these counts isolates the k-th eigenvalue, Rayleigh quotient
iteration then converges to it cubically, and two more counts certify that the result is the k-th eigenvalue.
"""

import math

import numpy as np

EPSILON = float(np.finfo(float).eps)
# An isolating interval is narrowed to this relative width before Rayleigh quotient iteration starts.
_STARTING_WIDTH = 1e-3
_MAX_STEPS = 100


class EigenvalueCounter:
    """Counts eigenvalues. Householder reflections tridiagonalise the matrix, making LDL^T stable and linear-time."""

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self._diagonal = []
        self._squares_beside = [0.0]
        while len(submatrix):
            self._diagonal.append(float(submatrix[0, 0]))
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._squares_beside.append(float(reflector @ reflector))
            if self._squares_beside[-1] > EPSILON**4:
                reflector[0] += math.copysign(
                    math.sqrt(self._squares_beside[-1]), reflector[0]
                )
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = 2 * np.outer(
                    reflector, product - (reflector @ product) * reflector
                )
                submatrix -= update + update.T

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        count, pivot = 0, 1.0
        for diagonal, off_diagonal_sq in zip(self._diagonal, self._squares_beside):
            pivot = diagonal - shift - off_diagonal_sq / pivot or -(EPSILON**2)
            count += pivot > 0
        return count


def compute_leading_eigenpairs(
    covariance: np.ndarray, count: int, floor: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` of the largest eigenvalues in descending order, and their unit eigenvectors as rows.

    Eigenvalues that do not exceed ``floor``, or are numerically zero, are omitted. Repeated eigenvalues get orthogonal
    vectors. The largest-magnitude entry of each vector is positive.
    """
    size = len(covariance)
    trace = np.trace(covariance)
    values, vectors = [], np.empty((0, size))
    if trace > floor:
        matrix = covariance / trace
        tolerance = 4 * size * EPSILON
        counter = EigenvalueCounter(matrix)
        for _ in range(min(count, counter.above(max(tolerance, floor / trace)))):
            value, vector = _compute_next_eigenpair(matrix, counter, vectors, tolerance)
            values.append(value * trace)
            vectors = np.vstack(
                [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
            )
    return np.array(values), vectors


def _compute_next_eigenpair(
    matrix: np.ndarray,
    counter: EigenvalueCounter,
    previous_vectors: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Compute the next eigenpair after ``previous_vectors``. The eigenvalues of ``matrix`` must lie between 0 and 1."""
    k = len(previous_vectors) + 1

    def bisect(low: float, high: float) -> tuple[float, float]:
        middle = (low + high) / 2
        return (middle, high) if counter.above(middle) >= k else (low, middle)

    def is_isolated(low: float, high: float) -> bool:
        return (
            high - low <= _STARTING_WIDTH * high
            and counter.above(low) - counter.above(high) == 1
        )

    low, high = 0.0, 2.0
    while high - low > EPSILON * max(high, EPSILON) and not is_isolated(low, high):
        low, high = bisect(low, high)

    vector = np.random.default_rng(k).standard_normal(len(matrix))
    value = math.inf
    was_certified = False
    for _ in range(_MAX_STEPS):
        if not low <= value <= high:
            # The Rayleigh quotient would converge to a neighbouring eigenvalue, so shift by the interval midpoint.
            low, high = bisect(low, high)
            value = (low + high) / 2
        vector = _inverse_iteration_step(matrix, value, vector)
        for _ in range(2):
            vector -= previous_vectors.T @ (previous_vectors @ vector)
            vector /= np.linalg.norm(vector)
        product = matrix @ vector
        value = float(vector @ product)
        has_converged = np.linalg.norm(product - value * vector) <= tolerance
        is_certified = has_converged and counter.above(
            value - tolerance
        ) >= k > counter.above(value + tolerance)
        # Run one more iteration after the first certification to refine the last digits.
        if is_certified and was_certified:
            return value, vector
        was_certified = is_certified
    raise ArithmeticError(f"Eigenvalue {k} could not be certified.")


def _inverse_iteration_step(
    matrix: np.ndarray, shift: float, vector: np.ndarray
) -> np.ndarray:
    """Solve the shifted system, minimally perturbing ``shift`` if it is exactly an eigenvalue."""
    perturbation = EPSILON * shift
    while True:
        try:
            return np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift, perturbation = shift + perturbation, 2 * perturbation
