import os
import tempfile

import pytest

from tidewater.session import build_session


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tidewater-test-ckpt-")
    session = build_session("local[*]", 8, "tidewater-tests",
                            {"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g",
                             "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="tidewater-test-tables-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return data_root("odd")
