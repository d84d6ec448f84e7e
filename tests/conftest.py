import os
import tempfile

import pytest

from shoplake.session import shop_session
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = shop_session("shoplake-tests", master="local[4]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplake-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    path = data_dir("sf0.01")
    assert os.path.isdir(path), path
    return path


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture()
def scratch(tmp_path):
    """A fresh folder for a test's written tables and checkpoints."""
    return str(tmp_path)
