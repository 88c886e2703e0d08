"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from streamtable.session import build_session
from streamtable.sources.datasets import DATASETS
from streamtable.sources.namespaces import Namespace
from tests.awkward import LARGE_INPUT_SETTINGS, generate_edge_case_datasets
from tests.building import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A half-hour offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a setter for Spark config options and restore the original values on teardown."""
    original_conf = {}

    def set_option(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    for name, value in LARGE_INPUT_SETTINGS.items():
        configure(name, value)


@pytest.fixture
def namespace(spark):
    return Namespace.fresh(spark, "test")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in generate_edge_case_datasets(seed=7).items():
        write_dataset(directory, name, rows, n_files=3)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in DATASETS:
        write_dataset(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize over sample, edge-case and empty data. Edge cases use large-input settings."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
