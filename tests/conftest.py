import os
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from cardmill.plans.catalog import JOBS
from cardmill.session import build_session
from tests.rough_data import generate_dirty_tables
from tests.support import configured, get_executed_plan, write_tables

# Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones.
CLUSTER_PLANNER_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "2g",
        # The test tables are too small to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def like_a_cluster(spark):
    with configured(spark, CLUSTER_PLANNER_CONFIG):
        yield


@pytest.fixture(scope="session")
def samples_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_dir):
    return f"{samples_dir}/sf0.01"


@pytest.fixture(scope="session")
def rough_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("rough"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "rough"])
def data_dir(request):
    """Provide the unmodified sample tables, or the synthetic dirty tables with cluster-like planner settings."""
    if request.param == "rough":
        request.getfixturevalue("like_a_cluster")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def finished_jobs(request, spark):
    """Run the jobs for a module's selected tests concurrently, since query planning dominates on small tables."""
    cluster_session = spark.newSession()
    for name, value in CLUSTER_PLANNER_CONFIG.items():
        cluster_session.conf.set(name, value)

    def run_job(job, tables, data_dir):
        result_df = JOBS[job](cluster_session if tables == "rough" else spark, data_dir)
        return SimpleNamespace(
            data_dir=data_dir,
            plan=get_executed_plan(result_df),
            rows=result_df.toArrow(),
        )

    tests = [
        test
        for test in request.session.items
        if test.path == request.path and "outcome" in test.fixturenames
    ]
    job_params = [
        (test.callspec.params["job"], test.callspec.params["tables"]) for test in tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            key: pool.submit(run_job, *key, request.getfixturevalue(f"{key[1]}_dir"))
            for key in job_params
        }


@pytest.fixture
def outcome(finished_jobs, job, tables):
    """Return the executed plan and output rows of ``job`` on ``tables`` (``sample``, ``rough`` or ``empty``)."""
    return finished_jobs[job, tables].result()
