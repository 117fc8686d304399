"""Shared fixtures for the Spark session and sample data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from hintlens.operators import events, skew
from hintlens.plans.catalog import discover_queries
from hintlens.schema import TABLE_SCHEMAS
from hintlens.session import build_session
from tests import samples
from tests.compare import collect_rows


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Generate edge-case tables with many ties, nulls, duplicates and boundary values."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in samples.make_edge_case_tables().items():
        samples.write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        samples.write_table(data_dir / f"{name}.parquet", name, [])
    return str(data_dir)


@pytest.fixture
def crowded(monkeypatch):
    """Force large-input code paths on small data: many blocks per group and no broadcast."""
    monkeypatch.setattr(events, "STRETCH_BITS", 1)
    monkeypatch.setattr(skew, "BLOCK_BITS", 2)
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr(skew, "HOT_KEYS", 5)
    monkeypatch.setattr(skew, "MAX_SALTS", 3)


@pytest.fixture(params=["medium_data", "awkward_data"], ids=["course", "awkward"])
def data(request) -> str:
    """Run each test on the sample course, then on edge-case tables with large-input paths forced."""
    if request.param == "awkward_data":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def query_rows(request, spark):
    """Provide ``query_rows(name, data)`` for modules whose tests are parametrized by query ``name``.

    Small queries are latency-bound, so the first call for each dataset runs all selected queries
    concurrently and caches the results.
    """
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    name_params = (
        item.callspec.params.get("name")
        for item in module_items
        if hasattr(item, "callspec")
    )
    names = list(filter(None, dict.fromkeys(name_params)))
    queries = discover_queries()
    futures = {}

    def run_query(name: str, data: str) -> list[dict]:
        return collect_rows(queries[name](spark, data))

    def query_rows(name: str, data: str) -> list[dict]:
        if data not in futures:
            with ThreadPoolExecutor(5) as pool:
                futures[data] = {
                    query_name: pool.submit(run_query, query_name, data)
                    for query_name in names
                }
        return futures[data][name].result()

    return query_rows
