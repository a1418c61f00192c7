import os
from pathlib import Path

import pytest

from orderloom.plans.migration.runner import migrate_and_report
from orderloom.session import build_session
from orderloom.sources.store import Store
from tests.awkward import generate_edge_case_tables
from tests.example import build_example_rows
from tests.support import create_dataframe, write_tables

# Thousands of tiny jobs finish sooner without the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.driver.memory": "3g",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def migrated(spark, tmp_path_factory) -> Store:
    """Return a store with the migrated example data and its reports. Treat it as read-only."""
    target = Store(spark, str(tmp_path_factory.mktemp("example")))
    migrate_and_report(
        create_dataframe(spark, "order_staging", build_example_rows()), target
    )
    return target
