import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from mergewatch.session import configure


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding the test tables")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("mergewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="mergewatch-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables():
    root = data_root()
    return {name: os.path.join(root, name) for name in ("sf0.001", "sf0.01", "odd")}


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="mergewatch-test-")
