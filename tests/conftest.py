import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from spotband.session import build_session
from tests import markets

pytest.register_assert_rewrite("tests.compare")

# Test inputs are too small to benefit from the JVM's optimising JIT compiler.
QUICK_START_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    """Create a session that keeps small inputs in several partitions and uses a time zone with DST."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": QUICK_START_JVM,
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def one_day(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def one_week(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return markets.write_tables(
        tmp_path_factory.mktemp("awkward"), markets.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    empty_tables = {name: [] for name in markets.make_edge_case_rows()}
    return markets.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def worked(tmp_path_factory):
    return markets.write_tables(
        tmp_path_factory.mktemp("worked"), markets.make_example_rows()
    )


@pytest.fixture(scope="module")
def running_queries(spark, request):
    """Run the queries of a module's selected tests concurrently, since one query leaves cores idle."""

    def run_query(query, folder):
        df = query(spark, folder)
        return df.columns, df.collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module and (
                marker := item.get_closest_marker("runs")
            ):
                query, dataset_fixture = marker.args
                futures[item.nodeid] = pool.submit(
                    run_query, query, request.getfixturevalue(dataset_fixture)
                )
        yield futures


@pytest.fixture
def result(running_queries, request):
    """Return the column names and rows of the query given in the test's ``runs`` marker."""
    return running_queries[request.node.nodeid].result()
