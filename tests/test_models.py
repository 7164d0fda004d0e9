"""Tests for scoring, importing, storing and fitting voltage models."""

import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator

from meterloom.jobs.prediction import load_models
from meterloom.models import predictor
from meterloom.models import store as store_module
from meterloom.models.diagnostics import rank_versions
from meterloom.models.model import VoltageModel
from meterloom.models.scoring import evaluate, score_as_of_arrival, predict_wide
from meterloom.models.store import saved_models
from meterloom.operators.cleaning import complete_readings
from meterloom.plans import sql
from meterloom.schema import FEATURES, VOLTAGE
from meterloom.session import create_small_dataframe
from meterloom.sources.tables import meter_readings
from tests.awkward_fleet import random_tree
from tests.support import (
    SIMPLE_MODELS,
    to_feature_label_arrays,
    assert_same_rows,
    make_dataframe,
    make_household_readings,
    is_held_out,
    linear_rmse,
    model_rmse,
    make_reading,
    run_sql,
    make_stump,
    reference_predict,
)

ROWS = make_household_readings(1200)


@pytest.fixture(scope="module")
def complete(spark):
    return complete_readings(make_dataframe(spark, ROWS))


def tree_depth(nodes, node_index=0):
    node = nodes[node_index]
    return (
        0
        if node.feature is None
        else 1
        + max(tree_depth(nodes, node.left_child), tree_depth(nodes, node.right_child))
    )


@pytest.mark.parametrize("table_entries", [0, predictor.MAX_TABLE_ENTRIES])
def test_predictions_match_reference_tree_traversal(spark, monkeypatch, table_entries):
    monkeypatch.setattr(predictor, "MAX_TABLE_ENTRIES", table_entries)
    rng = random.Random(2)
    unbalanced_trees = (random_tree(rng, depth, 100, 0.3) for depth in (0, 3, 7))
    edge_case_stumps = (
        make_stump(0, threshold, 1.0, 2.0)
        for threshold in (0.0, -0.0, math.inf, -math.inf)
    )
    model = VoltageModel(1.5, (0.5, -1.0, 2.0), (*unbalanced_trees, *edge_case_stumps))
    boundary_points = [
        (power, reactive / 16, 5.0)
        for power in (-0.0, 0.0, 1.0, 3.0)
        for reactive in range(8)
    ]
    points = np.vstack(
        [to_feature_label_arrays(ROWS)[0], boundary_points, [(-1e9, 1e9, 0.0)]]
    ).tolist()
    schema = ", ".join(f"{name} double" for name in (*FEATURES, VOLTAGE))
    readings = create_small_dataframe(
        spark, [(*point, 230.0) for point in points], schema
    )

    actual = predict_wide(
        readings, {"mixed": model, **SIMPLE_MODELS}, *FEATURES
    ).collect()

    assert len(actual) == len(points)
    for row in actual:
        expected = [
            reference_predict(m, row[:3]) for m in (model, *SIMPLE_MODELS.values())
        ]
        assert row[4:] == pytest.approx(expected, rel=1e-12)


def test_metrics_match_spark_ml_evaluator(complete):
    actual = evaluate(complete, SIMPLE_MODELS)["rf"]
    evaluator = RegressionEvaluator(
        predictionCol="predicted_voltage_rf", labelCol="actual_voltage"
    )
    for metric in ("rmse", "mae", "r2"):
        expected = evaluator.setMetricName(metric).evaluate(
            predict_wide(complete, SIMPLE_MODELS)
        )
        assert getattr(actual, metric) == pytest.approx(expected)


def test_large_model_store_is_scored_in_batches(spark, odd_fleet, monkeypatch):
    monkeypatch.setattr(store_module, "VERSIONS_AT_ONCE", 5)
    store = saved_models(spark, odd_fleet)
    readings = meter_readings(spark, odd_fleet)
    complete_df = complete_readings(readings, "reading_id", "received_at")
    results = {
        "compare_saved_models": rank_versions(
            readings, store.all_versions(), at_once=4
        ),
        "score_with_model_in_force": score_as_of_arrival(
            complete_df, store.all_versions(), at_once=4
        ),
    }
    for name, actual_df in results.items():
        assert_same_rows(actual_df, run_sql(odd_fleet, sql.load_statements()[name])[1])


def test_predictions_are_null_without_saved_models(spark):
    complete_df = complete_readings(
        make_dataframe(spark, [make_reading()]), "reading_id", "received_at"
    )
    assert_same_rows(
        score_as_of_arrival(complete_df, []),
        [(1, kind, None, 230.0, None) for kind in SIMPLE_MODELS],
    )
