"""Test data builders, Python reference implementations, and row comparison helpers."""

import hashlib
import math
import os
import random
import time
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meterloom.models.model import Node, Tree, VoltageModel
from meterloom.schema import FEATURES, SOURCE_FIELDS, TABLE_SCHEMAS, VOLTAGE
from meterloom.session import build_session, create_small_dataframe

START = datetime(2023, 3, 5, 12)

_MOMENT = pa.timestamp("us")
_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_FIELDS = dict.fromkeys(SOURCE_FIELDS, _TEXT)
_NODE = pa.struct(
    zip(Node._fields, (pa.int32(), _NUMBER, pa.int32(), pa.int32(), _NUMBER))
)
_TREES = pa.list_(pa.struct({"weight": _NUMBER, "nodes": pa.list_(_NODE)}))
_COLUMNS = {
    "meter_readings": {
        "reading_id": _ID,
        "meter_id": _ID,
        **_FIELDS,
        "received_at": _MOMENT,
    },
    "reading_corrections": {
        "correction_id": _ID,
        "meter_id": _ID,
        "change_kind": _TEXT,
        **_FIELDS,
    }
    | {"issued_at": _MOMENT, "note": _TEXT},
    "export_files": {
        "file_id": _ID,
        "meter_id": _ID,
        "file_name": _TEXT,
        "announced_at": _MOMENT,
    },
    "export_lines": {"file_id": _ID, "line_no": _ID, "line_text": _TEXT},
    "saved_models": {
        "model_id": _ID,
        "model_kind": _TEXT,
        "saved_at": _MOMENT,
        "settings_json": _TEXT,
    }
    | {"intercept": _NUMBER, "coefficients": pa.list_(_NUMBER), "trees": _TREES},
}


def local_session(base_dir: Path) -> SparkSession:
    """Build a local session with task retries and a DST time zone, which must not affect any result."""
    config = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("meterloom-tests", config)


def date_time_fields(ts: datetime) -> dict:
    """Format a timestamp as a meter's raw date and time fields."""
    return {
        "reading_date": f"{ts.day}/{ts.month}/{ts.year}",
        "reading_time": f"{ts:%H:%M:%S}",
    }


def make_reading(reading_ts: datetime = START, meter: int = 1, **overrides) -> dict:
    """Build a valid reading with optional overrides, casting non-null source fields to strings."""
    row = dict(zip(SOURCE_FIELDS[2:], ("1.0", "0.1", "230.0", "4.4", "0", "1", "17")))
    row |= {
        "meter_id": meter,
        "received_at": reading_ts + timedelta(minutes=1),
        **date_time_fields(reading_ts),
        **overrides,
    }
    return {
        name: str(v) if name in SOURCE_FIELDS and v is not None else v
        for name, v in row.items()
    }


def make_correction(
    correction_id: int,
    kind: str | None,
    reading_ts: datetime = START,
    issued_at: datetime = START,
    **overrides,
) -> dict:
    return make_reading(reading_ts, **overrides) | {
        "correction_id": correction_id,
        "change_kind": kind,
        "issued_at": issued_at,
    }


def assign_reading_ids(rows: Iterable[dict], start_id: int = 1) -> list[dict]:
    """Assign sequential reading IDs, preserving any that are already set."""
    return [
        {"reading_id": reading_id} | row
        for reading_id, row in enumerate(rows, start=start_id)
    ]


def make_household_readings(
    count: int,
    meter: int = 1,
    seed: int = 1,
    noise: float = 0.5,
    start: datetime = START,
) -> list[dict]:
    """Generate one reading per minute. Voltage falls linearly with load, with an extra step down above 3 kW."""
    rng, rows = random.Random(seed), []
    for minute in range(count):
        power = round(rng.uniform(0.1, 6), 3)
        reactive = round(rng.uniform(0, 0.5), 3)
        intensity = round(4.3 * power + rng.gauss(0, 0.3), 1)
        voltage = round(
            234
            + meter
            - 0.8 * power
            - 2 * reactive
            - 3 * (power > 3)
            + rng.gauss(0, noise),
            2,
        )
        values = dict(zip((*FEATURES, VOLTAGE), (power, reactive, intensity, voltage)))
        rows.append(make_reading(start + timedelta(minutes=minute), meter, **values))
    return rows


def make_stump(
    feature: int, threshold: float, left: float, right: float, weight: float = 1.0
) -> Tree:
    return Tree(
        weight,
        (Node(feature, threshold, 1, 2), Node(leaf_value=left), Node(leaf_value=right)),
    )


SIMPLE_MODELS = {
    "lr": VoltageModel(234.0, (-1.0, -2.0, -0.125)),
    "rf": VoltageModel(
        trees=(
            make_stump(0, 3.0, 233.0, 227.0, 0.5),
            make_stump(2, 4.4, 234.0, 229.0, 0.5),
        )
    ),
    "gbt": VoltageModel(
        trees=(make_stump(0, 1.0, 232.0, 229.0), make_stump(1, 0.25, 4.0, -4.0, 0.1))
    ),
}


def make_model_row(
    model_id: int, kind: str, model: VoltageModel, saved_at: datetime = START
) -> dict:
    return dict(
        zip(
            _COLUMNS["saved_models"],
            (model_id, kind, saved_at, None, *model.parameters()),
        )
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], table: str = "meter_readings"
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the given input table."""
    values = [
        [row.get(name) for name in _COLUMNS[table]] for row in assign_reading_ids(rows)
    ]
    return create_small_dataframe(spark, values, TABLE_SCHEMAS[table])


def write_file(path: Path, rows: Iterable[dict], table: str = "meter_readings") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(assign_reading_ids(rows), pa.schema(_COLUMNS[table])), path
    )


def deliver_file(
    data_dir: str,
    name: str,
    rows: Iterable[dict],
    table: str = "meter_readings",
    days_old: int = 40,
) -> None:
    """Atomically add a Parquet file to a table directory, backdating its mtime to simulate a backfill."""
    staging_path = Path(data_dir, "staged")
    mtime = time.time() - timedelta(days=days_old).total_seconds()
    write_file(staging_path, rows, table)
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(Path(data_dir, f"{table}.parquet", f"{name}.parquet"))


def write_tables(data_dir: Path, parts: int = 1, **tables: Sequence[dict]) -> str:
    """Write each table as ``parts`` files. Tables default to empty, and ``saved_models`` to ``SIMPLE_MODELS``."""
    default_models = [
        make_model_row(model_id, *entry)
        for model_id, entry in enumerate(SIMPLE_MODELS.items(), start=1)
    ]
    for table in _COLUMNS:
        rows = assign_reading_ids(
            tables.get(table, default_models if table == "saved_models" else [])
        )
        for part in range(parts):
            write_file(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                rows[part::parts],
                table,
            )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in _COLUMNS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def hash_key(key: object) -> int:
    return int(hashlib.md5(f"42-{key}".encode()).hexdigest()[:8], 16)


def is_held_out(key: object) -> bool:
    return hash_key(key) % 100 >= 80


def reference_predict(model: VoltageModel, features: Sequence[float]) -> float:
    """Compute the reference prediction for one reading, traversing each tree node by node."""
    prediction = model.intercept + sum(
        c * value for c, value in zip(model.coefficients, features)
    )
    for weight, nodes in model.trees:
        node = nodes[0]
        while node.leaf_value is None:
            node = nodes[
                (
                    node.left_child
                    if features[node.feature] <= node.threshold
                    else node.right_child
                )
            ]
        prediction += weight * node.leaf_value
    return prediction


def to_feature_label_arrays(rows: Sequence[Mapping]) -> tuple[np.ndarray, np.ndarray]:
    """Convert complete readings to a feature matrix and an array of voltage labels."""
    matrix = np.array(
        [[float(row[name]) for name in (*FEATURES, VOLTAGE)] for row in rows]
    )
    return matrix[:, :-1], matrix[:, -1]


def numpy_fit(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ordinary least squares directly on the rows and return the intercept and coefficients."""
    return np.linalg.lstsq(np.column_stack([np.ones(len(inputs)), inputs]), targets)[0]


def linear_rmse(train: Sequence[Mapping], test: Sequence[Mapping]) -> float:
    params, (inputs, targets) = numpy_fit(
        *to_feature_label_arrays(train)
    ), to_feature_label_arrays(test)
    return rms(params[0] + inputs @ params[1:] - targets)


def model_rmse(model: VoltageModel, rows: Sequence[Mapping]) -> float:
    return rms(
        [
            reference_predict(model, features) - voltage
            for features, voltage in zip(*to_feature_label_arrays(rows))
        ]
    )


def rms(errors: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return a == b


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            str(value) for value in row if not isinstance(value, float | tuple | None)
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return Counter(
            tuple([tuple(value) if isinstance(value, list) else value for value in row])
            for row in rows
        )

    actual, expected = to_multiset(actual), to_multiset(expected)
    actual, expected = (
        sorted(unmatched.elements(), key=sort_key)
        for unmatched in (actual - expected, expected - actual)
    )
    mismatches = [(a, b) for a, b in zip(actual, expected) if not _values_match(a, b)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual) == len(expected)
