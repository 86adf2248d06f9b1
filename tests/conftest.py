import os
import tempfile

import pytest

from textflock.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="textflock-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="textflock-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def any_root(request):
    """The sf0.01 tables and the odd copy, in turn."""
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
