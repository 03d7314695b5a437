import os

import pytest

from aeolus.session import build_session
from tests.compare import duck_connection


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", "aeolus-tests", shuffle_partitions=8)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="session")
def duck(tables):
    return duck_connection(tables)
