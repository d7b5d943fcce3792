import os
import tempfile

import pytest

from chronolink.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session(
        app="chronolink-tests",
        master="local[4]",
        shuffle_partitions=4,
        extra={"spark.driver.memory": "4g"},
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="chronolink-test-")
