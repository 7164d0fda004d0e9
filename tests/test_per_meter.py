import numpy as np
import pytest

from meterloom.jobs import meter_models
from meterloom.models import cell_trees
from meterloom.models.model import VoltageModel
from meterloom.models.store import MissingModelError
from tests.support import (
    to_feature_label_arrays,
    assert_same_rows,
    make_dataframe,
    make_household_readings,
    is_held_out,
    linear_rmse,
    model_rmse,
    assign_reading_ids,
    make_reading,
    reference_predict,
)

CONSTANT, TOO_SMALL, OVERFLOWING = 3, 4, 5
ROWS = assign_reading_ids(
    make_household_readings(2500, meter=1)
    + make_household_readings(400, meter=2, seed=2)
    + [make_reading(meter=CONSTANT)] * 200
    + make_household_readings(90, meter=TOO_SMALL)
    + [
        row | {"global_intensity": f"{index}e200"}
        for index, row in enumerate(make_household_readings(200, meter=OVERFLOWING))
    ]
    + [make_reading(meter=6, voltage="?")]
)


def train_test_rows(meter_id):
    meter_rows = [row for row in ROWS if row["meter_id"] == meter_id]
    return [
        [row for row in meter_rows if is_held_out(row["reading_id"]) == is_test]
        for is_test in (False, True)
    ]


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("per_meter"))
    report = {
        row.meter_id: row
        for row in meter_models.train(make_dataframe(spark, ROWS), model_dir).collect()
    }
    model_rows = meter_models.models_table(spark, model_dir).read().collect()
    return (
        model_dir,
        report,
        {
            (row.meter_id, row.model_kind): VoltageModel.from_record(row)
            for row in model_rows
        },
    )


def test_reported_rmse_matches_saved_models_on_test_set(trained):
    _, report, models = trained
    for meter_id in (1, 2, CONSTANT):
        train, test = train_test_rows(meter_id)
        assert (report[meter_id].train_rows, report[meter_id].test_rows) == (
            len(train),
            len(test),
        )
        assert report[meter_id].rmse_lr == pytest.approx(
            linear_rmse(train, test), abs=1e-9
        )
        for kind in ("lr", "rf", "gbt"):
            assert report[meter_id][f"rmse_{kind}"] == pytest.approx(
                model_rmse(models[meter_id, kind], test), abs=1e-9
            )


def test_tree_models_outperform_linear_regression_on_step_function(trained):
    metrics = trained[1][1]
    assert max(metrics.rmse_rf, metrics.rmse_gbt) < 0.9 * metrics.rmse_lr


def test_degenerate_meters_do_not_fail_training(trained):
    _, report, models = trained
    assert set(report) == {1, 2, CONSTANT, TOO_SMALL, OVERFLOWING}
    assert report[TOO_SMALL][3:] == (None, None, None)
    assert TOO_SMALL not in {meter_id for meter_id, _ in models}


def test_training_is_independent_of_other_meters_and_join_strategy(
    spark, trained, as_if_huge, out
):
    single_meter_report_df = meter_models.train(
        make_dataframe(spark, [row for row in ROWS if row["meter_id"] == 2]), out
    )
    assert_same_rows(single_meter_report_df, [trained[1][2]])


def test_each_meter_is_scored_by_its_own_models(spark, trained):
    model_dir, _, models = trained
    scored_rows = meter_models.score(make_dataframe(spark, ROWS), model_dir).collect()
    assert len(scored_rows) == 500 + 400 + 200 + 90 + 200
    for reading_id, meter_id, voltage, *predictions in scored_rows:
        (features,), (label,) = to_feature_label_arrays([ROWS[reading_id - 1]])
        models_for_meter = [
            models.get((meter_id, kind)) for kind in ("lr", "rf", "gbt")
        ]
        assert voltage == label
        assert predictions == pytest.approx(
            [model and reference_predict(model, features) for model in models_for_meter]
        )


def test_scoring_raises_without_saved_models(spark, out):
    with pytest.raises(MissingModelError):
        meter_models.score(make_dataframe(spark, ROWS), out)


def test_tree_split_minimizes_squared_error():
    rng = np.random.default_rng(4)
    bins = rng.integers(32, size=(3, 200))
    counts = rng.integers(1, 9, 200)
    voltages = rng.normal(230, 3, 200)

    def squared_error(split):
        left_mask = bins[split[0]] <= split[1]
        means = [
            np.average(voltages[mask], weights=counts[mask])
            for mask in (left_mask, ~left_mask)
        ]
        return counts @ (voltages - np.where(left_mask, *means)) ** 2

    cells = cell_trees.Cells(np.tile(np.arange(31.0), (3, 1)), bins, counts, voltages)
    root = cell_trees.fit_boosted_trees(cells).trees.to_pylist()[0]["nodes"][0]
    best_split = min(
        ((feature, edge) for feature in range(3) for edge in range(31)),
        key=squared_error,
    )
    assert (root["feature"], root["threshold"]) == best_split
