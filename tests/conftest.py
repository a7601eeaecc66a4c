import os
import tempfile

import pytest

from carnet.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="carnet-tests")
    if not session.conf.get("spark.carnet.output.dir", None):
        session.conf.set("spark.carnet.output.dir", tempfile.mkdtemp(prefix="run-carnet-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
