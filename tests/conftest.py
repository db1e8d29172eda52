"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewsurge.sources.workspace import Workspace
from tests import made_up
from tests.corpus import Corpus


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local session with a large UTC offset, since no result may depend on the time zone.

    It starts in an empty directory so that its workers cannot import the package, as on a cluster.
    """
    options = {
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    with chdir(tmp_path_factory.mktemp("session")):
        session = (
            SparkSession.builder.master("local[*]").config(map=options).getOrCreate()
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """A sample dataset with a few thousand typical reviews."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Small synthetic tables of edge cases: ties, nulls and adversarial text."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """An empty version of every input table."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["usual", "awkward"])
def corpus(request: pytest.FixtureRequest, awkward_tables: str) -> Corpus:
    """Tables small enough for the brute-force reference implementations."""
    sample_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    return Corpus(sample_dir if request.param == "usual" else awkward_tables)


@pytest.fixture
def workspace(spark: SparkSession) -> Workspace:
    """A new, empty workspace."""
    return Workspace.scratch(spark, "test")


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """A function that sets Spark config values, which are unset when the test ends."""
    overridden_keys = []

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        overridden_keys.extend(overrides)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_partitions(settings: Callable[[dict], None]) -> None:
    """Disable AQE partition coalescing and automatic broadcast joins to mimic large-table plans."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
