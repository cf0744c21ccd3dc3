import tempfile

import pytest

from seatledger.session import build_session
from tests.support import duck_for, scale_dir


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="seatledger-test-ckpt-")}
    session = build_session("seatledger-tests", master="local[8]", shuffle_partitions=8,
                            extra=extra)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def duck001(sf001):
    return duck_for(sf001)


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="seatledger-test-")
