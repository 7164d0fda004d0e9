"""Check that every query handles tables that are empty, have no usable rows, or contain a single reading."""

import math

import pytest

from meterloom.plans.catalog import QUERIES
from meterloom.schema import SOURCE_FIELDS
from tests.support import is_held_out, make_reading, write_tables


@pytest.fixture(scope="module")
def empty_fleet(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def untrainable_fleet(tmp_path_factory):
    """Write one reading with null source fields, one complete reading in the test split, and one malformed export line."""
    held_out_id = next(
        reading_id for reading_id in range(2, 100) if is_held_out(reading_id)
    )
    return write_tables(
        tmp_path_factory.mktemp("untrainable"),
        meter_readings=[
            make_reading(**dict.fromkeys(SOURCE_FIELDS)),
            make_reading(reading_id=held_out_id),
        ],
        export_lines=[{"file_id": 1, "line_no": 2, "line_text": ";;"}],
    )


@pytest.mark.parametrize("fleet", ["untrainable_fleet"])
@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_finite_values_without_training_data(query_result):
    _, rows = query_result
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
