"""Robust linear voltage regression using the Huber loss, which grows only linearly for outliers.

The coefficients and error scale are estimated jointly (Owen, 2007) with a damped Newton method. Each iteration
runs one aggregation over the readings, and meter data typically converges in about four.
"""

from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit

from meterloom.models.linear import (
    MODEL_COLUMNS,
    TERMS_SCHEMA,
    fit_least_squares,
    rmse_from_moments,
    solve_min_norm,
    terms,
)
from meterloom.models.model import ConvergenceError, VoltageModel
from meterloom.operators.moments import Moments, compute_moments, to_symmetric_matrix
from meterloom.schema import FEATURES, VOLTAGE
from meterloom.session import cached, create_small_dataframe

HUBER_EPSILON = 1.35

_MAX_ITERATIONS = 100
_MIN_SCALE = 1e-10
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_SHRINK = 0.9


class _Trial(NamedTuple):
    """A candidate model and scale, with the objective value and its derivatives in standardised units.

    ``downhill`` is the negative gradient, ``curvature`` the Hessian and ``cautious_curvature`` the damping matrix.
    """

    model: VoltageModel
    scale: float
    objective: float
    downhill: np.ndarray
    curvature: np.ndarray
    cautious_curvature: np.ndarray


class _Objective:
    """The Huber objective, ``scale * (1 + mean loss)``, over readings with precomputed ``moments``."""

    def __init__(self, readings: DataFrame, moments: Moments):
        self._readings = readings
        self._count = moments.count
        self._centre = moments.means[:-1]
        self._unit = moments.inverse_spreads()[:-1]
        standardised = (
            (col(name) - float(c)) * float(u)
            for name, c, u in zip(FEATURES, self._centre, self._unit)
        )
        self._factors = [lit(1.0), *standardised, col("z")]
        pairs = combinations_with_replacement(self._factors, 2)
        self._products = array(*(F.sum(col("weight") * a * b) for a, b in pairs))

    def at(self, model: VoltageModel, scale: float) -> _Trial:
        """Evaluate the objective and its derivatives in one pass. Only inliers contribute to the Hessian."""
        prediction = model.intercept + sum(
            c * col(name) for c, name in zip(model.coefficients, FEATURES)
        )
        sums_by_outlier_flag = (
            self._readings.withColumn("z", (col(VOLTAGE) - prediction) / scale)
            .withColumn(
                "weight", HUBER_EPSILON / greatest(F.abs("z"), lit(HUBER_EPSILON))
            )
            .groupBy((col("weight") < 1).cast("int"))
            .agg(F.count("*"), self._products)
        )
        n = len(self._factors)
        fractions = np.zeros(2)
        products = np.zeros((2, n, n))
        for is_outlier, count, sums in sums_by_outlier_flag.collect():
            fractions[is_outlier], products[is_outlier] = (
                count / self._count,
                to_symmetric_matrix(sums, n) / self._count,
            )
        (inlier_gram, outlier_gram), outlier_offset = (
            products,
            HUBER_EPSILON**2 * fractions[1],
        )
        loss = inlier_gram[-1, -1] + 2 * outlier_gram[-1, -1] - outlier_offset
        neg_gradient = np.append(
            (inlier_gram + outlier_gram)[:-1, -1],
            (inlier_gram[-1, -1] + outlier_offset - 1) / 2,
        )
        return _Trial(
            model,
            scale,
            float(scale * (1 + loss)),
            neg_gradient,
            inlier_gram,
            inlier_gram + outlier_gram,
        )

    def after(self, trial: _Trial, step: np.ndarray) -> _Trial:
        """Apply ``step`` and evaluate the result, shortening the step if it would shrink the scale too much."""
        level_step, *coef_steps, scale_step = (
            trial.scale * step / max(1, -step[-1] / _MAX_SHRINK)
        )
        coef_steps = self._unit * coef_steps
        intercept, *coefs = (
            trial.model.terms()
            + np.append(level_step - coef_steps @ self._centre, coef_steps)
        ).tolist()
        return self.at(
            VoltageModel(intercept, tuple(coefs)), float(trial.scale + scale_step)
        )


def _minimise(objective: _Objective, best: _Trial) -> _Trial:
    """Run damped Newton iterations, lowering the damping after an accepted step and raising it after a rejected one."""
    damping = 0.1
    for _ in range(_MAX_ITERATIONS):
        step = solve_min_norm(
            best.curvature + damping * best.cautious_curvature, best.downhill
        )
        can_improve = (
            best.scale * (step @ best.downhill)
            > _CONVERGENCE_TOLERANCE * best.objective
        )
        if best.scale <= _MIN_SCALE or not can_improve:
            return best
        trial = objective.after(best, step)
        if trial.objective < best.objective:
            best, damping = trial, damping / 10
        else:
            damping = max(damping * 10, 0.01)
    raise ConvergenceError(
        f"The robust fit has not settled after {_MAX_ITERATIONS} passes."
    )


def robust_fit(readings: DataFrame) -> DataFrame:
    """Jointly fit a linear model and error scale to complete readings under Huber loss. Return a one-row DataFrame."""
    schema = (
        f"reading_count bigint, {TERMS_SCHEMA}, error_scale double, objective double"
    )
    with cached(readings.select(*MODEL_COLUMNS)) as train_df:
        moments = compute_moments(train_df, MODEL_COLUMNS)
        if not moments.count:
            return create_small_dataframe(
                readings.sparkSession, [(0, *terms(None), None, None)], schema
            )
        objective = _Objective(train_df, moments)
        ols_model = fit_least_squares(moments)
        best = _minimise(
            objective,
            objective.at(
                ols_model, max(rmse_from_moments(ols_model, moments), _MIN_SCALE)
            ),
        )
    return create_small_dataframe(
        readings.sparkSession,
        [(moments.count, *terms(best.model), best.scale, best.objective)],
        schema,
    )
