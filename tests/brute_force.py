"""Brute-force reference implementations of the numerical methods, on whole in-memory series."""

import math
from collections import defaultdict
from operator import itemgetter

import numpy as np

AXES = ("acc_x", "acc_y", "acc_z")


def butterworth(values: np.ndarray, cutoff_hz: float = 0.5) -> np.ndarray:
    """Apply a Butterworth high-pass filter (two second-order sections) forward, then backward."""
    if len(values) <= 15:
        return np.full(len(values), np.nan)

    def apply_sections(signal: list[float]) -> list[float]:
        k = math.tan(math.pi * cutoff_hz / 32)
        for damping in (2 * math.cos(math.pi / 8), 2 * math.cos(3 * math.pi / 8)):
            a0 = 1 + damping * k + k * k
            a1 = 2 * k * k - 2
            a2 = 1 - damping * k + k * k
            x1 = signal[0]
            x2 = signal[0]
            y1 = 0.0
            y2 = 0.0
            output = []
            for x in signal:
                y1, y2 = (x - 2 * x1 + x2 - a1 * y1 - a2 * y2) / a0, y1
                x1, x2 = x, x1
                output.append(y1)
            signal = output
        return signal

    padding = 2 * values[0] - values[15:0:-1], 2 * values[-1] - values[-2:-17:-1]
    padded = np.concatenate([padding[0], values, padding[1]]).tolist()
    return np.array(apply_sections(apply_sections(padded)[::-1])[::-1][15:-15])


def single_pole(values: np.ndarray, cutoff_hz: float = 0.5) -> np.ndarray:
    decay = math.exp(-2 * math.pi * cutoff_hz / 32)
    output = [0.0]
    for delta in np.diff(values).tolist():
        output.append(decay * output[-1] - (1 + decay) / 2 * delta)
    return np.array(output)


def filtered_axes(
    samples: list[dict], filter_fn, order_by=("ts", "row_no")
) -> list[dict]:
    rows_by_subject, result = defaultdict(list), []
    for row in samples:
        if row["ts"] and all(
            row[a] is not None and math.isfinite(row[a]) for a in AXES
        ):
            rows_by_subject[row["subject_id"]].append(row)
    for rows in rows_by_subject.values():
        rows.sort(key=itemgetter(*order_by))
        axes = [
            filter_fn(np.array([r[a] * 2 * 9.81 / 127 for r in rows])).tolist()
            for a in AXES
        ]
        for row, *values in zip(rows, *axes):
            result.append(
                row | {a: None if v != v else v for a, v in zip(AXES, values)}
            )
    return result


def compute_magnitudes(filtered_rows: list[dict]) -> list[dict]:
    return [
        {name: row[name] for name in ("subject_id", "row_no", "ts")}
        | {"acc": None if row["acc_x"] is None else math.hypot(*(row[a] for a in AXES))}
        for row in filtered_rows
    ]


def to_matrix(rows: list[dict], columns) -> np.ndarray:
    values = [[row[name] for name in columns] for row in rows]
    return np.array(values, dtype=float).reshape(len(rows), len(columns))


def column_values(rows: list[dict], name: str) -> np.ndarray:
    return to_matrix(rows, [name])[:, 0]


def finite_or_none(value: float) -> float | None:
    return float(value) if np.isfinite(value) else None


def add_intercept(features: np.ndarray) -> np.ndarray:
    return np.insert(features, 0, 1.0, axis=1)


def fit_linear_regression(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the intercept and the minimum-norm least-squares slopes."""
    centered = (features - features.mean(axis=0)) * (np.ptp(features, axis=0) > 0)
    slopes = np.linalg.lstsq(centered, target - target.mean(), rcond=1e-10)[0]
    return np.append(target.mean() - features.mean(axis=0) @ slopes, slopes)


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the coefficients by damped iteratively reweighted least squares (IRLS)."""
    design_matrix = add_intercept(features)
    coefficients = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
        )
        coefficients += (
            0.3 * np.linalg.pinv(hessian) @ design_matrix.T @ (labels - probabilities)
        )
    return coefficients


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def auc(scores: np.ndarray, labels: np.ndarray) -> float | None:
    margins = np.round(scores[labels == 1][:, None] - scores[labels == 0], 10)
    return float(np.mean(np.sign(margins) + 1) / 2) if margins.size else None


class LagRegression:
    """An autoregressive distributed-lag model of glucose, fitted on the first ``n_train`` rows."""

    def __init__(
        self, glucose: np.ndarray, predictors: np.ndarray, p: int, q: int, n_train: int
    ):
        ar_lags = [np.roll(glucose, lag) for lag in range(1, p + 1)]
        exog_lags = [
            np.roll(values, lag) for values in predictors.T for lag in range(q + 1)
        ]
        self.glucose, self.p = glucose, p
        self.terms = np.column_stack([np.ones(len(glucose)), *ar_lags, *exog_lags])
        self.x = self.terms[max(p, q) : n_train]
        self.y = glucose[max(p, q) : n_train]
        self.possible = len(self.x) > self.x.shape[1]
        self.coefficients = np.full(self.x.shape[1], np.nan)
        if self.possible:
            self.coefficients, _, self.rank, _ = np.linalg.lstsq(
                self.x, self.y, rcond=1e-10
            )

    def std_errors(self) -> np.ndarray:
        if self.rank < self.x.shape[1]:
            return np.full(self.x.shape[1], np.nan)
        variance = np.mean((self.y - self.x @ self.coefficients) ** 2)
        return np.sqrt(variance * np.square(np.linalg.pinv(self.x)).sum(axis=1))

    def forecast(self, start: int, stop: int) -> np.ndarray:
        if not self.possible:
            return np.full(stop - start, np.nan)
        history = self.glucose[:start].tolist()
        ar_coefficients = self.coefficients[1 : self.p + 1].tolist()
        exog_effects = (
            self.terms[start:stop, self.p + 1 :] @ self.coefficients[self.p + 1 :]
        )
        for offset in (exog_effects + self.coefficients[0]).tolist():
            history.append(
                offset
                + sum(c * history[-lag] for lag, c in enumerate(ar_coefficients, 1))
            )
        return np.array(history[start:])
