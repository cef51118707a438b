import os
import tempfile

import pytest

from piste.session import build_session


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="piste-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="piste-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir():
    """The small copy of the tables holding nulls, repeats and odd keys."""
    return data_dir("odd")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")
