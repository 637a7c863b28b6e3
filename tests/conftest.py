from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tallyhouse.session import AS_OF_CONF, build_session

AS_OF = dt.datetime(2025, 6, 15, 12, 0, 0)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tallyhouse-test-ckpt-")
    session = build_session(master="local[4]", app_name="tallyhouse-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    session.conf.set(AS_OF_CONF, AS_OF.isoformat(sep=" "))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="tallyhouse-test-")
