import os
import tempfile

import pytest

from starhouse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="starhouse-test-ckpt-")
    warehouse = tempfile.mkdtemp(prefix="starhouse-test-wh-")
    session = build_session(
        "starhouse-tests",
        master="local[4]",
        shuffle_partitions=8,
        conf={
            "spark.checkpoint.dir": checkpoint,
            "spark.sql.warehouse.dir": warehouse,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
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
