import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward_shop import EdgeCaseShopGenerator, write_tables
from tests.zip_builder import generate_malformed_archives
from weirhouse.jobs import all_jobs
from weirhouse.session import build_session, temporary_settings
from weirhouse.sources.zones import Zone, work_namespace

# The tests run thousands of tiny jobs, where the JVM's optimizing JIT compiler, checksum files,
# large memory pages and a spawn helper process for every chmod only add overhead.
SMALL_JOB_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
        "-Djdk.lang.Process.launchMechanism=VFORK"
    ),
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def pytest_addoption(parser):
    parser.addoption(
        "--shop-seed", type=int, default=1, help="draw another awkward shop"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            **SMALL_JOB_SPARK_CONF,
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # This zone has a DST gap at midnight, exposing any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def larger_shop() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory, pytestconfig) -> str:
    seed = pytestconfig.getoption("--shop-seed")
    tables = {
        **EdgeCaseShopGenerator(seed).tables(),
        "export_archives": generate_malformed_archives(seed),
    }
    return str(write_tables(tmp_path_factory.mktemp("awkward"), tables))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_shop(request) -> str:
    """Parametrize over the data directories. The edge-case data is skewed, so it uses `at_scale`."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_shop")


@pytest.fixture
def zone(spark, tmp_path):
    return Zone(spark, str(tmp_path / "zone"))


@pytest.fixture
def table(zone):
    return zone.table("table")


@pytest.fixture
def namespace(spark):
    with work_namespace(spark, "test") as namespace:
        yield namespace


@pytest.fixture
def at_scale(spark):
    """Disable automatic broadcast joins and partition coalescing to get large-table query plans."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, large_table_conf):
        yield


@pytest.fixture(scope="session")
def finished_jobs():
    return {}


@pytest.fixture
def job_result(spark, request, job_name, any_shop, finished_jobs):
    """Return a job's result on one shop dataset as an Arrow table.

    Query planning dominates on tiny tables, so the first test to use a dataset runs all selected
    jobs on it concurrently. Each test still gets its own job's result or exception.
    """

    def uses_same_dataset(test):
        dataset = request.node.callspec.params["any_shop"]
        return (
            "job_result" in test.fixturenames
            and test.callspec.params["any_shop"] == dataset
        )

    def run_job(name):
        return jobs[name](spark, any_shop).toArrow()

    if any_shop not in finished_jobs:
        jobs = all_jobs()
        tests = filter(uses_same_dataset, request.session.items)
        job_names = [test.callspec.params["job_name"] for test in tests]
        with ThreadPoolExecutor(4) as pool:
            finished_jobs[any_shop] = {
                name: pool.submit(run_job, name) for name in job_names
            }
    return finished_jobs[any_shop][job_name].result()
