import os
import tempfile

import pytest

from eventide.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="eventide-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        # Tests run on one machine, so a private temporary folder stands in for
        # the cluster's shared checkpoint folder.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="eventide-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(data_root):
    return os.path.join(data_root, "sf0.01")
