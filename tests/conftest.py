import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from statemint.session import build_session
    folder = tempfile.mkdtemp(prefix="statemint-tests-")
    s = build_session("local[4]", app="statemint-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": folder,
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.skip("TEST_DATA_DIR is not set")
    return d


@pytest.fixture
def store(spark):
    from statemint.sources.store import Store
    return Store.fresh(spark, "test")
