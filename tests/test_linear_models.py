"""Compare linear models fitted from moments with reference solutions computed directly on the readings."""

import numpy as np
import pytest

from meterloom.models import linear, robust
from meterloom.models.model import VoltageModel
from meterloom.operators.cleaning import complete_readings
from meterloom.operators.moments import (
    Moments,
    moments,
    compute_moments_by_key,
    compute_moments,
)
from tests.support import (
    to_feature_label_arrays,
    make_dataframe,
    make_household_readings,
    linear_rmse,
    model_rmse,
    numpy_fit,
)

BASELINE_ROWS = make_household_readings(400)
FLEETS = {
    "ordinary": BASELINE_ROWS,
    "constant feature": [
        row | {"global_reactive_power": "0.1"} for row in BASELINE_ROWS
    ],
    "repeated feature": [
        r | {"global_intensity": f"{4 * float(r['global_active_power']):.3f}"}
        for r in BASELINE_ROWS
    ],
    "faulty voltages": [
        row | {"voltage": "9999"} if i % 25 == 0 else row
        for i, row in enumerate(BASELINE_ROWS)
    ],
    "a third copies": BASELINE_ROWS + BASELINE_ROWS[:1] * 200,
    "few readings": BASELINE_ROWS[:7],
}


@pytest.fixture(params=FLEETS)
def rows(request):
    return FLEETS[request.param]


@pytest.fixture
def complete(spark, rows):
    return complete_readings(make_dataframe(spark, rows)).repartition(3)


def test_least_squares_minimizes_rmse(complete, rows):
    stats = compute_moments(complete, linear.MODEL_COLUMNS)
    model = linear.fit_least_squares(stats)
    assert model_rmse(model, rows) == pytest.approx(linear_rmse(rows, rows))
    assert linear.rmse_from_moments(model, stats) == pytest.approx(
        model_rmse(model, rows)
    )


def test_least_squares_expression_minimizes_rmse_and_reports_uniqueness(complete, rows):
    fitted_df = linear.with_least_squares(
        complete.agg(moments(linear.MODEL_COLUMNS).alias("moments"))
    )
    actual = fitted_df.withColumn(
        "rmse", linear.rmse_column(fitted_df.terms, fitted_df.moments)
    ).first()
    assert model_rmse(
        VoltageModel(actual.terms[0], actual.terms[1:]), rows
    ) == pytest.approx(linear_rmse(rows, rows))
    assert actual.rmse == pytest.approx(linear_rmse(rows, rows))
    assert actual.is_unique == (
        np.linalg.matrix_rank(
            np.column_stack([np.ones(len(rows)), to_feature_label_arrays(rows)[0]])
        )
        == 4
    )


def test_merged_moments_match_moments_of_union(spark):
    rows = (
        make_household_readings(50, meter=1)
        + make_household_readings(200, meter=20, seed=2)
        + make_household_readings(1, meter=3)
    )
    moments_by_meter = compute_moments_by_key(
        complete_readings(make_dataframe(spark, rows), "meter_id"),
        "meter_id",
        linear.MODEL_COLUMNS,
    )
    merged = Moments.merge(moments_by_meter.values(), 4)
    matrix = np.column_stack(to_feature_label_arrays(rows))
    assert merged.count == len(rows)
    assert merged.means == pytest.approx(matrix.mean(axis=0))
    assert merged.covariance == pytest.approx(np.cov(matrix.T, bias=True))


def test_lasso_satisfies_kkt_conditions(complete, rows):
    inputs, voltages = to_feature_label_arrays(rows)
    feature_std = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0, ddof=1), 0)
    path = linear.lasso_path(complete).collect()
    assert [row.penalty for row in path] == [0.001, 0.01, 0.1, 1]
    for _, penalty, count, intercept, *coefficients, objective in path:
        residuals = voltages - intercept - inputs @ coefficients
        assert count == len(rows)
        assert objective == pytest.approx(
            np.mean(residuals**2) / 2 + penalty * np.abs(coefficients) @ feature_std
        )
        assert residuals.mean() == pytest.approx(0, abs=1e-8)
        for neg_gradient, coefficient, bound in zip(
            residuals @ inputs / count, coefficients, penalty * feature_std
        ):
            assert abs(neg_gradient) <= bound + 1e-8
            assert coefficient == 0 or (
                bound
                and neg_gradient
                == pytest.approx(np.sign(coefficient) * bound, abs=1e-8)
            )


def huber_objective(residuals, scale):
    z = np.abs(residuals) / scale
    return scale * (1 + np.where(z <= 1.35, z * z, 2.7 * z - 1.8225).mean())


def minimize_huber_objective(inputs, voltages):
    """Minimize the objective with Huber's original algorithm, which is slow but converges monotonically."""
    residuals, scale = voltages, voltages.std()
    for _ in range(5000):
        step = numpy_fit(inputs, np.clip(residuals, -1.35 * scale, 1.35 * scale))
        residuals = residuals - step[0] - inputs @ step[1:]
        scale = max(np.sqrt(np.minimum(residuals**2, (1.35 * scale) ** 2).mean()), 1e-9)
    return huber_objective(residuals, scale)


def test_robust_fit_minimizes_huber_loss(complete, rows):
    inputs, voltages = to_feature_label_arrays(rows)
    count, intercept, *coefficients, scale, objective = robust.robust_fit(
        complete
    ).first()
    assert count == len(rows)
    assert objective == pytest.approx(
        huber_objective(voltages - intercept - inputs @ coefficients, scale)
    )
    assert objective <= 1.0001 * minimize_huber_objective(inputs, voltages)
    assert 0 < scale < 2
    assert intercept == pytest.approx(235, abs=3)
