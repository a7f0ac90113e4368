"""Shared fixtures: one local Spark session and the table folders under TEST_DATA_DIR."""

from __future__ import annotations

import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from shelflife.session import build_session

    ckpt = tmp_path_factory.mktemp("checkpoints")
    session = build_session("local[8]", app_name="shelflife-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": str(ckpt),
                                        "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
