import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import Row, SparkSession

from meterloom import session
from meterloom.operators import skew
from meterloom.plans.catalog import QUERIES
from tests import awkward_fleet, support


def pytest_collection_modifyitems(config, items) -> None:
    """Deselect the tests that read the optional ``odd`` data directory when it is missing."""
    if not os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], "odd")):
        config.hook.pytest_deselected(
            items=[item for item in items if "holed_fleet" in item.name]
        )
        items[:] = [item for item in items if "holed_fleet" not in item.name]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    return support.local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_fleet() -> str:
    """Return a data directory with about 5,000 readings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    """Return a data directory with about 50,000 readings, enough to evaluate accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory) -> str:
    """Return a data directory of edge cases: malformed values, ties and day boundaries."""
    return awkward_fleet.write(tmp_path_factory.mktemp("odd_fleet"))


@pytest.fixture(scope="session")
def holed_fleet() -> str:
    """Return the directory of the medium dataset with injected nulls, duplicate rows and duplicate keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def running_queries(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run a test module's queries in a thread pool, because a single query leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> tuple[list[str], list[Row]]:
        result = QUERIES[name](spark, data_dir)
        return result.columns, result.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (c["name"], c["fleet"]): pool.submit(
                run_query, c["name"], request.getfixturevalue(c["fleet"])
            )
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def query_result(running_queries, name, fleet) -> tuple[list[str], list[Row]]:
    """Return the columns and rows of query ``name`` on the dataset of the fixture named by ``fleet``."""
    return running_queries.pop((name, fleet)).result()


@pytest.fixture
def out(tmp_path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Force the large-input code paths by disabling broadcasts and lowering the hot-key salting threshold."""
    monkeypatch.setattr(session, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 5)
