"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rallynest.session import clone_session
from rallynest.sources.scratch import ensure_checkpoint_dir
from tests import awkward
from tests.tables import ALL_TABLES, write_table


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("rallynest-tests")
        .config(map=conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def at_scale(spark: SparkSession) -> SparkSession:
    """A session with auto-broadcast disabled, so that small inputs exercise the large-data code paths.

    It also sets a non-default time zone and disables ANSI mode, since results must not depend on either setting.
    """
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    }
    return clone_session(spark, conf)


@pytest.fixture(scope="session")
def uncoalesced(at_scale: SparkSession) -> SparkSession:
    """Like `at_scale`, with AQE disabled so that shuffle partitions are not coalesced and tests can check for skew."""
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    return clone_session(at_scale, conf)


@pytest.fixture
def own_scratch(at_scale: SparkSession, tmp_path: Path) -> SparkSession:
    """Like `at_scale`, with scratch tables written to the test's ``tmp_path``."""
    session = clone_session(
        at_scale, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    ensure_checkpoint_dir(at_scale)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, or fail with setup instructions if it is missing."""
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root or not Path(data_root, scale_factor).is_dir():
        pytest.fail(
            f"set TEST_DATA_DIR to a folder that holds the sample tables {scale_factor}",
            pytrace=False,
        )
    return str(Path(data_root, scale_factor))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = awkward.generate_tables()
    for spec in ALL_TABLES:
        for part in range(3):
            write_table(
                data_dir / f"{spec.name}.parquet" / f"{part}.parquet",
                spec,
                tables[spec.name][part::3],
            )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in ALL_TABLES:
        write_table(data_dir / f"{spec.name}.parquet", spec, [])
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward-at-scale", "empty"])
def scenario(request: pytest.FixtureRequest) -> tuple[SparkSession, str]:
    """The Spark session and data directory for each test scenario."""
    fixtures = {
        "sample": ("spark", "small_data"),
        "awkward-at-scale": ("at_scale", "awkward_data"),
        "empty": ("spark", "empty_data"),
    }
    return tuple(map(request.getfixturevalue, fixtures[request.param]))
