import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from meterline.operators.skew import ROWS_PER_TASK
from meterline.queries.catalogue import QUERIES
from meterline.scratch import scratch_scope
from meterline.session import build_session
from tests.support.odd_logs import EdgeCaseLogGenerator
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional-hour UTC offset verifies that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    originals = {}

    def set_conf(key: str, value) -> None:
        originals.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in originals.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(setting):
    """Treat any group of more than five rows as skewed, and disable automatic broadcast joins."""
    setting(ROWS_PER_TASK, 5)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def odd_data_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseLogGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_data_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["data_dir", "odd_data_dir", "empty_data_dir"])
def any_data_dir(request) -> str:
    """Parametrize over the sample logs, synthetic edge-case logs and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def outcomes(spark, any_data_dir, request) -> dict[str, Future]:
    """Run the queries used by the selected tests concurrently, since small queries spend most of their time waiting."""

    @scratch_scope()
    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, any_data_dir).toArrow()

    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "result" in test.fixturenames
    }
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in sorted(query_names)}


@pytest.fixture
def result(outcomes, name) -> pa.Table:
    """Return the result of the query selected by the test's `name` parameter."""
    return outcomes[name].result()
