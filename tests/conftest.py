import os
import tempfile

import pytest

from npaflow.session import build_session, shared_root


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
    }
    session = build_session("local[8]", app_name="npaflow-tests", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the shared folder for one test."""
    root = shared_root(spark).removeprefix("file:")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="test-", dir=root)
