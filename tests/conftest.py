import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from weekcast.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="weekcast-test-")
    s = build_session("local[4]", "weekcast-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": ckpt,
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.01")
