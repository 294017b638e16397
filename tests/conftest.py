from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, settings

from reelreport import Report, Sources, build_session
from tests.tables import WINDOW, create_sample_sources, write_empty_tables

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that plans small tables like large ones and uses error-prone settings.

    Automatic broadcast joins, partition coalescing and ANSI mode are disabled, and the session time
    zone has daylight saving transitions.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_sources(spark, data_root):
    return Sources.from_parquet(spark, f"{data_root}/sf0.01")


@pytest.fixture
def report(spark, tmp_path):
    return Report(spark, str(tmp_path / "report"))


@pytest.fixture
def loaded(spark, report):
    report.refresh(create_sample_sources(spark), WINDOW)
    return report
