"""Brute-force reference implementations of the statistics that have no SQL definition."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd


def fit_isotonic(x, y):
    """Fit an isotonic regression of ``y`` on ``x`` and return its prediction function."""
    points = defaultdict(list)
    for x_value, y_value in zip(x, y):
        points[x_value].append(y_value)
    blocks = []
    for x_value in sorted(points):
        blocks.append(([x_value], points[x_value]))
        while len(blocks) > 1 and np.mean(blocks[-2][1]) > np.mean(blocks[-1][1]):
            (xs, ys), (next_xs, next_ys) = blocks[-2:]
            blocks[-2:] = [(xs + next_xs, ys + next_ys)]
    fitted = [np.mean(ys) for xs, ys in blocks for _ in xs]
    return lambda x_new: np.interp(x_new, sorted(points), fitted)


def calibrator(cases: pd.DataFrame):
    """Fit a calibration curve on ``cases`` and return a function that applies it to new cases."""
    curve = fit_isotonic(cases.predicted_wqi, cases.actual_wqi)
    return lambda new_cases: curve(new_cases.predicted_wqi)


def mae(cases: pd.DataFrame, predictions) -> float:
    """Return the mean absolute error of the predictions against ``actual_wqi``."""
    return float(np.abs(cases.actual_wqi - predictions).mean())


def r2(actual, predictions) -> float:
    """Return the coefficient of determination (R-squared)."""
    return 1 - np.mean((actual - predictions) ** 2) / np.var(actual)


def jarque_bera(values) -> float:
    """Compute the Jarque-Bera statistic from population moments."""
    z = (values - np.mean(values)) / np.std(values)
    return len(z) / 6 * (np.mean(z**3) ** 2 + (np.mean(z**4) - 3) ** 2 / 4)


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value of Student's t by numerically integrating its density."""
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    grid = np.linspace(0, min(abs(t), 60), 2_000_001)
    density = scale / math.sqrt(dof * math.pi) * (1 + grid**2 / dof) ** (-(dof + 1) / 2)
    return 1 - 2 * np.trapezoid(density, grid)


def roc_auc(is_safe: np.ndarray, probability: np.ndarray) -> float:
    """Compute ROC AUC as the fraction of safe/unsafe pairs ranked correctly; ties count as half."""
    return float(
        np.mean(np.sign(probability[is_safe, None] - probability[~is_safe]) + 1) / 2
    )


def great_circle_miles(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Compute the great-circle distance in miles between two points from their chord length."""

    def to_cartesian(latitude: float, longitude: float) -> tuple[float, ...]:
        lat = math.radians(latitude)
        lon = math.radians(longitude)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * math.asin(min(1, math.dist(to_cartesian(*a), to_cartesian(*b)) / 2))
        * 6371
        * 0.621371
    )
