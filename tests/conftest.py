import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest

from footfall.session import local_session
from tests import made_up

hypothesis.settings.register_profile(
    "repeatable", deadline=None, derandomize=True, suppress_health_check=["too_slow"]
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with DST, to expose any dependence on the session time zone."""
    session = local_session(
        cores=4,
        overrides={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "Europe/London",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(tables_root):
    return f"{tables_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(tables_root):
    return f"{tables_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def on_every_folder(sample_dir, awkward_dir, empty_dir):
    """Run a check on the sample, edge-case and empty datasets concurrently, since each leaves most cores idle."""

    def run_check(check):
        with ThreadPoolExecutor() as pool:
            list(pool.map(check, [sample_dir, awkward_dir, empty_dir]))

    return run_check


@pytest.fixture
def configure(spark):
    """Override Spark configuration for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
