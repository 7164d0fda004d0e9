"""Linear voltage models (least squares and lasso) fitted from aggregated moments.

All moments in this module are ordered with the features first and the voltage last.
"""

import math
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, greatest, lit, sqrt, when

from meterloom.models.model import VoltageModel
from meterloom.operators.moments import (
    VARIANCE_TOLERANCE,
    Moments,
    covariance_from_moments,
    compute_moments,
)
from meterloom.schema import FEATURES, VOLTAGE
from meterloom.session import create_small_dataframe

MODEL_COLUMNS = (*FEATURES, VOLTAGE)
TERM_NAMES = ("intercept", "coef_active", "coef_reactive", "coef_intensity")
TERMS_SCHEMA = ", ".join(f"{name} double" for name in TERM_NAMES)

# Minimum number of readings required to fit a model for a household or period.
MIN_TRAIN_ROWS = 100

LASSO_PENALTIES = (0.001, 0.01, 0.1, 1.0)

# Directions in the standardised feature space with less variance than this are treated as rounding noise.
_RANK_TOLERANCE = 1e-12


def solve_min_norm(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of a symmetric, possibly rank-deficient system over standardised features."""
    return (
        np.linalg.pinv(np.nan_to_num(matrix), rtol=_RANK_TOLERANCE, hermitian=True)
        @ vector
    )


def _standardised_covariances(
    moments: Moments, scale: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature-feature and feature-voltage covariances, with each feature multiplied by its ``scale``."""
    covariance = np.nan_to_num(moments.covariance, posinf=0, neginf=0)
    return covariance[:-1, :-1] * np.outer(scale, scale), covariance[:-1, -1] * scale


def _model_from_coefficients(
    moments: Moments, coefficients: np.ndarray
) -> VoltageModel:
    return VoltageModel(
        float(moments.means[-1] - coefficients @ moments.means[:-1]),
        tuple(coefficients.tolist()),
    )


def fit_least_squares(moments: Moments) -> VoltageModel | None:
    """Fit a least-squares model with an intercept, or return None if there are no rows.

    With constant or collinear features, return the solution whose standardised coefficients have minimum norm.
    """
    if not moments.count:
        return None
    scale = moments.inverse_spreads()[:-1]
    return _model_from_coefficients(
        moments, scale * solve_min_norm(*_standardised_covariances(moments, scale))
    )


def with_least_squares(moments_df: DataFrame) -> DataFrame:
    """Fit least squares from each row's ``moments``, adding ``terms`` (intercept first) and an ``is_unique`` flag.

    Uses Gauss-Jordan elimination with one projection per pivot. A feature that is constant, or linearly dependent
    on earlier features, gets a coefficient of 0.
    """
    num_cols = len(MODEL_COLUMNS)
    moments = col("moments")
    feature_indices = range(num_cols - 1)
    means = [moments["means"][i] for i in range(num_cols)]
    names = {
        (row, column): f"_entry_{row}_{column}"
        for row in feature_indices
        for column in range(num_cols)
    }
    entry = {index: col(name) for index, name in names.items()}
    covariances = {
        name: covariance_from_moments(moments, *index, num_cols)
        for index, name in names.items()
    }
    system_df = moments_df.withColumns({**covariances, "is_unique": lit(True)})
    for pivot in feature_indices:
        tol = greatest(
            _RANK_TOLERANCE * covariances[names[pivot, pivot]],
            (VARIANCE_TOLERANCE * means[pivot]) ** 2,
        )
        is_independent = entry[pivot, pivot] > tol
        updates = {"is_unique": col("is_unique") & is_independent}
        for column in range(pivot + 1, num_cols):
            scaled = when(
                is_independent, entry[pivot, column] / entry[pivot, pivot]
            ).otherwise(0.0)
            for row in feature_indices:
                updates[names[row, column]] = (
                    scaled
                    if row == pivot
                    else entry[row, column] - entry[row, pivot] * scaled
                )
        system_df = system_df.withColumns(updates)
    coefficients = [entry[row, num_cols - 1] for row in feature_indices]
    intercept = means[-1] - sum(
        coefficient * mean for coefficient, mean in zip(coefficients, means)
    )
    return system_df.select(
        *moments_df.columns, array(intercept, *coefficients).alias("terms"), "is_unique"
    )


def terms(model: VoltageModel | None) -> tuple:
    """Return the intercept and coefficients in ``TERM_NAMES`` order, or all None if ``model`` is None."""
    return (
        (model.intercept, *model.coefficients) if model else (None,) * len(TERM_NAMES)
    )


def rmse_from_moments(model: VoltageModel, moments: Moments) -> float:
    """Compute a linear model's RMSE from moments, without rescanning the data."""
    weights = np.array([*model.coefficients, -1.0])
    bias = model.intercept + weights @ moments.means
    return math.sqrt(max(weights @ moments.covariance @ weights, 0) + bias * bias)


def rmse_column(terms: Column, moments: Column) -> Column:
    """Build ``rmse_from_moments`` as a column expression over ``terms`` (intercept first) and ``moments``."""
    weights = [*(terms[i] for i in range(1, len(TERM_NAMES))), lit(-1.0)]
    bias = terms[0] + sum(
        weight * moments["means"][i] for i, weight in enumerate(weights)
    )
    variance = sum(
        weights[a]
        * weights[b]
        * covariance_from_moments(moments, a, b, len(weights))
        * (1 if a == b else 2)
        for a, b in combinations_with_replacement(range(len(weights)), 2)
    )
    return sqrt(greatest(variance, lit(0.0)) + bias * bias)


def fit_lasso(moments: Moments, penalty: float) -> tuple[VoltageModel, float]:
    """Fit a lasso model and return it with its objective value.

    The objective is half the MSE plus ``penalty`` times the L1 norm of the standardised coefficients.
    For fixed coefficient signs, the optimum solves a linear system. Three features have only 27 sign patterns,
    so an exhaustive search is exact even when intensity and power are highly correlated.
    """
    bessel_factor = math.sqrt(moments.count / max(moments.count - 1, 1))
    stddev = moments.spreads()[:-1] * bessel_factor
    scale = moments.inverse_spreads()[:-1] / bessel_factor
    gram, target_cov = _standardised_covariances(moments, scale)

    def fit_for_signs(signs: np.ndarray) -> tuple[VoltageModel, float]:
        active = signs != 0
        coefs = np.where(
            active,
            scale
            * solve_min_norm(
                gram * np.outer(active, active), target_cov - penalty * signs
            ),
            0.0,
        )
        model = _model_from_coefficients(moments, coefs)
        return model, rmse_from_moments(model, moments) ** 2 / 2 + penalty * float(
            np.abs(coefs) @ stddev
        )

    sign_patterns = product(
        *((0, 1, -1) if has_variance else (0,) for has_variance in stddev > 0)
    )
    return min(
        (fit_for_signs(np.array(signs)) for signs in sign_patterns),
        key=lambda fit: fit[1],
    )


def lasso_path(
    readings: DataFrame, penalties: tuple[float, ...] = LASSO_PENALTIES
) -> DataFrame:
    """Fit a lasso model for each penalty from a single pass over complete readings."""
    moments = compute_moments(readings, MODEL_COLUMNS)
    rows = []
    for step, penalty in enumerate(penalties, start=1):
        model, objective = (
            fit_lasso(moments, penalty) if moments.count else (None, None)
        )
        rows.append((step, penalty, moments.count, *terms(model), objective))
    schema = f"step_no int, penalty double, reading_count bigint, {TERMS_SCHEMA}, objective double"
    return create_small_dataframe(readings.sparkSession, rows, schema)
