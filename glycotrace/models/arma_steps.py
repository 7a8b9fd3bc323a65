"""Task-level ARMA fitting routines: per-chunk residuals and single optimizer iterations.

The parameter vector holds the constant, then ``p`` AR and ``q`` MA coefficients. A chunk's *system*
has one row per position: the one-step residual, followed by its Jacobian row. All columns follow
linear recurrences, so the last ``q`` rows are the only *state* the next chunk needs. Each chunk can
therefore be processed from a zero initial state and corrected for the actual state afterwards.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from operator import mul

import numpy as np

from glycotrace.models.lagged import lag_matrix
from glycotrace.models.least_squares import RANK_TOLERANCE, triangular_factor

SEARCHING = "searching"
CONVERGED = "ok"
STEP_LIMIT = "step_limit"
OVERFLOW = "overflow"
MAX_STEPS = 200
# Prefer a stationary model unless its squared error exceeds this multiple of an explosive model's.
STATIONARY_ALLOWANCE = 1.04

_MIN_IMPROVEMENT = 1e-5
_LEAST_DAMPING, _MOST_DAMPING = 1e-9, 1e6
_ROWS_PER_PRODUCT = 64

# Beyond these thresholds the fast paths lose precision, so the slower fallbacks are used.
_MAX_IMPULSE_RESPONSE = 1e5
_MIN_PIVOT = 1e-4
_STABILITY_MARGIN = 1e-4

_NEGLIGIBLE_MAGNITUDE = 1e-40
_BLOCK_SIZE = 32
_LAG_INDICES = np.maximum(np.arange(_BLOCK_SIZE) - np.arange(_BLOCK_SIZE)[:, None], -1)


def invert_moving_average(
    ma: np.ndarray, inputs: np.ndarray, initial_state: np.ndarray
) -> np.ndarray:
    """Solve ``y[t] + ma * lagged y = inputs[t]`` per column, with ``initial_state`` prepended."""
    q, size = len(ma), len(ma) + _ROWS_PER_PRODUCT
    filtered = np.concatenate([initial_state, inputs])
    if q:
        recurrence = np.eye(size)
        recurrence[q:] += sum(
            value * np.eye(size, k=-lag) for lag, value in enumerate(ma, 1)
        )[q:]
        inverse = np.linalg.inv(recurrence)
        for start in range(0, len(inputs), _ROWS_PER_PRODUCT):
            rows = filtered[start : start + size]
            rows[q:] = inverse[q : len(rows), : len(rows)] @ rows
    return filtered


def build_zero_state_system(
    design: np.ndarray, parameters: np.ndarray, p: int
) -> np.ndarray:
    """Build the system with a zero state prepended; ``design`` holds target, constant and lags."""
    regressors = design[:, 1 : p + 2]
    ma = parameters[p + 1 :]
    inputs = np.column_stack(
        [design[:, 0] - regressors @ parameters[: p + 1], -regressors]
    )
    filtered = invert_moving_average(ma, inputs, np.zeros((len(ma), p + 2)))
    return np.hstack([filtered, _moving_average_jacobian(ma, filtered[:, 0])])


def summarize_series(
    design: np.ndarray, parameters: np.ndarray, p: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the triangular factor and final residuals of ``build_zero_state_system``.

    ``design`` must hold consecutive rows of one series. Each lag is then the previous lag shifted
    by one row, as are their derivatives, so only four columns need filtering for any model order.
    """
    columns, ma = design.T, parameters[p + 1 :]
    q, count = len(ma), len(design)
    if not 0 < q <= min(count, _BLOCK_SIZE):
        system = build_zero_state_system(design, parameters, p)
        return triangular_factor(system[q:]), system[count:, 0]
    inverse_filter = _make_inverse_ma_filter(ma, count)
    inputs = np.zeros((3, count))
    inputs[0] = columns[0] - parameters[: p + 1] @ columns[1 : p + 2]
    inputs[1], inputs[2, 0] = -columns[0], -1
    errors, previous_derivatives, impulse_response = inverse_filter(inputs)
    system = np.zeros((p + q + 2, count))
    system[0], system[1] = errors, design[0, 1] * impulse_response.cumsum()
    for derivatives, initial_value in zip(system[2 : p + 2], design[0, 2:]):
        np.multiply(initial_value, impulse_response, out=derivatives)
        derivatives[1:] += previous_derivatives[:-1]
        previous_derivatives = derivatives
    (ma_derivatives,) = inverse_filter(-errors[None])
    for lag in range(1, q + 1):
        system[p + 1 + lag, lag:] = ma_derivatives[:-lag]
    return _factorize_columns(system), errors[-q:].copy()


def _make_inverse_ma_filter(
    ma: np.ndarray, count: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a zero-state ``invert_moving_average`` filter for rows of ``count`` values.

    All blocks of a row are solved at once, then a prefix scan propagates state between them.
    """
    q, n_blocks = len(ma), -(-count // _BLOCK_SIZE)
    weights = (-ma[::-1]).tolist()
    impulse_response = [0.0] * q + [1.0]
    for _ in range(_BLOCK_SIZE - 1):
        impulse_response.append(sum(map(mul, weights, impulse_response[-q:])))
    block_filter = np.array([*impulse_response[q:], 0.0])[_LAG_INDICES]
    state_response = (
        np.array([*weights, 0.0])[_LAG_INDICES[:q, :q].T] @ block_filter[:q]
    )
    transitions, transition = [], state_response[:, -q:]
    while (
        1 << len(transitions) < n_blocks
        and not (squared_norm := np.vdot(transition, transition))
        < _NEGLIGIBLE_MAGNITUDE
    ):
        if not squared_norm < _MAX_IMPULSE_RESPONSE:
            return lambda rows: invert_moving_average(
                ma, rows.T, np.zeros((q, len(rows)))
            )[q:].T
        transitions.append(transition)
        transition = transition @ transition

    def apply_filter(rows: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(rows), n_blocks * _BLOCK_SIZE))
        padded[:, :count] = rows
        blocks = (padded.reshape(-1, _BLOCK_SIZE) @ block_filter).reshape(
            len(rows), n_blocks, _BLOCK_SIZE
        )
        states = blocks[:, :-1, -q:].copy()
        for level, transition in enumerate(transitions):
            states[:, 1 << level :] += states[:, : -(1 << level)] @ transition
        blocks[:, 1:] += states @ state_response
        return blocks.reshape(len(rows), -1)[:, :count]

    return apply_filter


def _factorize_columns(columns: np.ndarray) -> np.ndarray:
    """Compute ``triangular_factor`` of the transpose, using Cholesky when well-conditioned."""
    gram = columns @ columns.T
    norms = np.sqrt(gram.diagonal())
    scale = np.where(norms > 0, norms, 1)
    cosines = gram / scale / scale[:, None]
    np.fill_diagonal(cosines, 1)
    with suppress(np.linalg.LinAlgError):
        lower = np.linalg.cholesky(cosines)
        if lower.diagonal().min() > _MIN_PIVOT and np.isfinite(norms).all():
            return lower.T * norms
    return triangular_factor(columns.T)


def summarize_chunk(
    design: np.ndarray, parameters: np.ndarray, p: int
) -> dict[str, np.ndarray]:
    """Return the factor and tail of the zero-state system augmented with unit-state responses."""
    ma = parameters[p + 1 :]
    state_responses = invert_moving_average(
        ma, np.zeros((len(design), len(ma))), np.eye(len(ma))
    )
    jacobians = (
        _moving_average_jacobian(ma, response) for response in state_responses.T
    )
    augmented = np.hstack(
        [build_zero_state_system(design, parameters, p), state_responses, *jacobians]
    )
    return {
        "factor": triangular_factor(augmented[len(ma) :]),
        "tail": augmented[len(design) :],
    }


def merge_chunk_summaries(
    summaries: list[tuple], p: int, q: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the factor of the full series' system and each chunk's corrected final residuals."""
    width = p + q + 2
    merged_factor = np.zeros((0, width))
    state = np.zeros((q, width))
    end_errors = []
    for factor, tail in summaries:
        weights = np.vstack(
            [np.eye(width), state, np.kron(state[:, :1], np.eye(width)[p + 2 :])]
        )
        merged_factor = triangular_factor(merged_factor, factor @ weights)
        state = tail @ weights
        end_errors.append(state[:, 0])
    return merged_factor, np.concatenate(end_errors)


@dataclass
class Search:
    """Levenberg-Marquardt optimizer that starts from the OLS AR fit and only accepts improvements.

    The caller computes the factor of the system at ``trial`` and passes it to ``step``. The MA
    component stays invertible, and the AR component stays stationary if it was initially.
    """

    p: int
    q: int
    trial: np.ndarray
    best: np.ndarray
    factor: np.ndarray
    end_errors: np.ndarray
    squares: float = np.inf
    damping: float = 1e-3
    stationary: bool = True
    steps: int = 0
    status: str = SEARCHING

    SCHEMA = """trial array<double>, best array<double>, factor array<double>,
        end_errors array<double>, squares double, damping double, stationary boolean, steps int,
        status string"""

    @classmethod
    def start(cls, p: int, q: int) -> "Search":
        return cls(
            p, q, np.zeros(p + q + 1), np.zeros(p + q + 1), np.zeros(0), np.zeros(0)
        )

    def step(self, factor: np.ndarray, end_errors: np.ndarray) -> None:
        self.steps += 1
        if self.steps == 1:
            return self._begin(factor, end_errors)
        rss = factor[:, 0] @ factor[:, 0]
        improvement = self.squares - rss
        self.damping = (
            max(self.damping / 10, _LEAST_DAMPING)
            if improvement > 0
            else self.damping * 10
        )
        if improvement > 0:
            self.best, self.squares = self.trial, rss
            self.factor, self.end_errors = factor, end_errors
        if (
            not self.q
            or abs(improvement) <= _MIN_IMPROVEMENT * self.squares
            or not self._propose()
        ):
            self.status = CONVERGED
        elif self.steps >= MAX_STEPS:
            self.status = STEP_LIMIT

    def _begin(self, factor: np.ndarray, end_errors: np.ndarray) -> None:
        if not np.isfinite(np.square(factor).sum()):
            self.status, self.end_errors = OVERFLOW, np.zeros_like(end_errors)
            return
        target = factor[:, 0]
        regressors = -factor[:, 1 : self.p + 2]
        unconstrained = np.linalg.lstsq(regressors, target, rcond=RANK_TOLERANCE)[0]
        stabilized = unconstrained / _growth_rate(-unconstrained[1:]) ** np.arange(
            len(unconstrained)
        )
        rss = [
            np.square(target - regressors @ candidate).sum()
            for candidate in (unconstrained, stabilized)
        ]
        self.stationary = bool(rss[1] <= STATIONARY_ALLOWANCE * rss[0])
        self.trial = np.pad(
            stabilized if self.stationary else unconstrained, (0, self.q)
        )

    def _propose(self) -> bool:
        n_params = len(self.best)
        factor = self.factor.reshape(-1, n_params + 1)
        damped = np.concatenate([factor, np.zeros((n_params, n_params + 1))])
        norms = np.linalg.norm(factor[:, 1:], axis=0)
        target = damped[:, 0]
        jacobian = damped[:, 1:]
        while self.damping < _MOST_DAMPING:
            np.fill_diagonal(jacobian[-n_params:], np.sqrt(self.damping) * norms)
            self.trial = (
                self.best - np.linalg.lstsq(jacobian, target, rcond=RANK_TOLERANCE)[0]
            )
            ar = self.trial[1 : self.p + 1]
            ma = self.trial[self.p + 1 :]
            if _is_stable(ma) and _is_stable(-ar * self.stationary):
                return True
            self.damping *= 4
        return False


def search_orders(
    design: np.ndarray, orders: Sequence[tuple[int, int]]
) -> Iterator[Search]:
    """Yield a completed search for each ``(p, q)`` order, given a full series' design matrix."""
    design = np.asfortranarray(design)
    # Searches start at zero, where the residuals are the target and the Jacobian its negated lags.
    initial_factor = triangular_factor(design)
    initial_factor[:, 1:] *= -1
    for p, q in orders:
        search = Search.start(p, q)
        search.step(initial_factor[: p + 2, : p + 2], np.zeros(q))
        while search.status == SEARCHING:
            search.step(*summarize_series(design, search.trial, p))
        yield search


def _moving_average_jacobian(ma: np.ndarray, errors: np.ndarray) -> np.ndarray:
    q = len(ma)
    lagged_errors = lag_matrix(errors, q)[q:, 1:] if q else np.zeros((len(errors), 0))
    return invert_moving_average(ma, -lagged_errors, np.zeros((q, q)))


def _is_stable(coefficients: np.ndarray) -> bool:
    """Check recurrence stability with the Schur-Cohn test, computing roots in borderline cases."""
    values, margin = coefficients.tolist(), 1.0
    while values:
        reflection = values.pop()
        denominator = 1 - reflection * reflection
        margin *= denominator
        if not abs(margin) > _STABILITY_MARGIN:
            return _growth_rate(coefficients) < 1 + 1e-9
        if denominator < 0:
            return False
        values = [
            (forward - reflection * backward) / denominator
            for forward, backward in zip(values, values[::-1])
        ]
    return True


def _growth_rate(coefficients: np.ndarray) -> float:
    """Return the spectral radius of the recurrence with these lag coefficients, floored at 1."""
    return np.abs(np.roots(np.append(1, coefficients))).max(initial=1)
