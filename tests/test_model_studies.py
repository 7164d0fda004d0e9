"""Validate model-fitting and randomised analyses against brute-force results or held-out accuracy."""

import json

import numpy as np
import pytest
from meterloom.jobs.prediction import load_models
from meterloom.jobs.training import model_store
from meterloom.models import clusters, diagnostics, features
from meterloom.schema import FEATURES
from meterloom.sources.tables import meter_readings
from tests import support
from tests.support import (
    SIMPLE_MODELS,
    to_feature_label_arrays,
    assert_same_rows,
    make_dataframe,
    make_household_readings,
    make_reading,
    hash_key,
)

ROWS = support.assign_reading_ids(
    row
    for meter in (1, 2, 3, 4)
    for row in make_household_readings(1100, meter=meter, seed=meter)
)
DIRTY_ROWS = ROWS + [make_reading(voltage="?"), make_reading(global_intensity=None)]
TRAIN, TEST = (
    [row for row in ROWS if support.is_held_out(row["reading_id"]) == held_out]
    for held_out in (False, True)
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("homes"), parts=2, meter_readings=DIRTY_ROWS
    )


@pytest.fixture(scope="module")
def readings(spark, data_dir):
    return meter_readings(spark, data_dir)


def test_permutation_importance_matches_all_pairs_estimate(readings):
    inputs, voltages = to_feature_label_arrays(ROWS)
    actual = features.permutation_importance(readings, SIMPLE_MODELS).collect()
    assert len(actual) == 9
    assert_same_rows(
        features.permutation_importance(readings.repartition(5), SIMPLE_MODELS), actual
    )
    for kind, feature, baseline_rmse, permuted_rmse, importance in actual:
        model, feature_index = SIMPLE_MODELS[kind], FEATURES.index(feature)
        perturbed_inputs = (
            np.where(np.arange(3) == feature_index, source_row, inputs).T
            for source_row in inputs
        )
        all_pairs_rmse = np.sqrt(
            np.mean(
                [
                    np.mean((model.predict(matrix) - voltages) ** 2)
                    for matrix in perturbed_inputs
                ]
            )
        )
        assert baseline_rmse == pytest.approx(support.model_rmse(model, ROWS))
        assert permuted_rmse == pytest.approx(all_pairs_rmse, rel=0.03)
        assert importance == pytest.approx(permuted_rmse - baseline_rmse)


def test_bootstrap_intervals_match_normal_approximation(readings):
    inputs, voltages = to_feature_label_arrays(ROWS)
    actual = diagnostics.bootstrap_rmse(readings, SIMPLE_MODELS).collect()
    assert_same_rows(
        diagnostics.bootstrap_rmse(readings.repartition(5), SIMPLE_MODELS), actual
    )
    for kind, count, rmse, ci_lower, ci_upper in actual:
        squared_errors = (SIMPLE_MODELS[kind].predict(inputs.T) - voltages) ** 2
        standard_error = squared_errors.std() / (2 * rmse * np.sqrt(count))
        assert (count, rmse) == (
            len(ROWS),
            pytest.approx(np.sqrt(squared_errors.mean())),
        )
        assert (rmse - ci_lower, ci_upper - rmse) == pytest.approx(
            [1.96 * standard_error] * 2, abs=0.7 * standard_error
        )


def assert_converged(assignments, count):
    assignments = sorted(assignments)
    load_shapes = np.array([row.load_shape for row in assignments])
    labels = np.array([row.cluster_no for row in assignments])
    assert list(dict.fromkeys(labels)) == list(range(1, count + 1))
    centroids = np.array(
        [load_shapes[labels == label].mean(axis=0) for label in range(1, count + 1)]
    )
    distances = np.linalg.norm(load_shapes[:, None] - centroids, axis=2)
    assert [row.centre_distance for row in assignments] == pytest.approx(
        distances[np.arange(len(assignments)), labels - 1]
    )
    assert list(distances.argmin(axis=1) + 1) == list(labels)


@pytest.mark.parametrize("peak_hours", [[7], [7, 7, 19], [7] * 60 + [8, 9, 19]])
def test_distinct_load_shapes_get_separate_clusters_when_k_is_large_enough(
    spark, peak_hours
):
    rows = [
        make_reading(meter=-1, global_active_power=0),
        make_reading(meter=-2, reading_time="?"),
    ]
    for meter, hour in enumerate(peak_hours):
        rows += [
            make_reading(meter=meter),
            make_reading(
                support.START.replace(hour=hour), meter, global_active_power=3
            ),
        ]
    actual = clusters.cluster_homes(make_dataframe(spark, rows)).collect()
    assert min(actual).load_shape == [
        {7: 1.5, 12: 0.5}.get(hour, 1.0) for hour in range(24)
    ]
    assert len(actual) == len(peak_hours)
    assert_converged(actual, count=len(set(peak_hours)))
