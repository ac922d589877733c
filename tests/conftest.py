"""Fixtures for the shared Spark session, test datasets and built-in query results."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketflow.cli import QUERIES
from marketflow.session import build_session, materialize
from marketflow.sources.tables import SCHEMAS
from tests.awkward import EDGE_CASE_SETTINGS, write_edge_case_tables
from tests.helpers import override_block_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(params=["whole", "cut"])
def either_way(request, spark):
    """Run a test once with plain window functions and once with even short series split into blocks."""
    with override_block_rows(spark, 3 if request.param == "cut" else None):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(small_data, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            table if name.endswith("_models") else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def data(request) -> str:
    """Return the query's input directory for a test decorated with ``runs``."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def result(request, running_queries):
    """Return the query result for a test decorated with ``runs``."""
    return running_queries.pop(request.param).result()


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture
def output(request, outputs, result) -> str:
    """Return the query's table and model output directory for a test decorated with ``runs``."""
    return str(outputs / "-".join(request.node.callspec.params["result"]))


@pytest.fixture(scope="module")
def running_queries(request, spark, outputs):
    """Run the queries for a module's selected tests concurrently, since small queries leave most cores idle."""

    def run_query(dataset, query_name, data_dir):
        session = spark.newSession()
        for setting in EDGE_CASE_SETTINGS.items() if dataset == "awkward" else ():
            session.conf.set(*setting)
        session.sql(f"CREATE DATABASE {dataset}_{query_name}")
        session.catalog.setCurrentDatabase(f"{dataset}_{query_name}")
        query = QUERIES[query_name]
        output_kwargs = (
            {"folder": f"{outputs}/{dataset}-{query_name}"}
            if "folder" in inspect.signature(query).parameters
            else {}
        )
        return materialize(query(session, data_dir, **output_kwargs))

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (dataset, query_name): pool.submit(
            run_query, dataset, query_name, request.getfixturevalue(f"{dataset}_data")
        )
        for dataset, query_name in (test.callspec.params["result"] for test in tests)
    }
    pool.shutdown(cancel_futures=True)
