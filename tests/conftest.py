import os
import tempfile

import pytest

from concord.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="concord-test-")
    session = build_session("local[4]", app_name="concord-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch,
                                   "spark.driver.memory": "4g"})
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    return alt if os.path.isdir(alt) else path
