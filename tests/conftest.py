import os
import sys
import tempfile

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, os.path.dirname(HERE))
sys.path.insert(0, HERE)


@pytest.fixture(scope="session")
def spark():
    from rosterkit.session import local_session

    session = local_session(shuffle_partitions=8)
    sc = session.sparkContext
    if not sc.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def scale_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
