"""Shared fixtures for the local Spark session and test datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from fleetgauge.operators.skew import GROUP_LIMIT_SETTING
from fleetgauge.session import RECOMMENDED_SETTINGS
from tests import odd_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .config(map=RECOMMENDED_SETTINGS)
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # AQE would otherwise coalesce small inputs into one partition and hide partitioning bugs.
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        # This zone has a fractional-hour UTC offset and enters DST midway through the test data.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets library config options for the duration of one test."""
    overridden_keys = []

    def set_option(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture(params=["light", "hot"])
def any_group_size(request, configure):
    """Run a test twice, the second time treating all but the smallest groups as hot keys."""
    if request.param == "hot":
        configure(GROUP_LIMIT_SETTING, 3)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), size=0)
