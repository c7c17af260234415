import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("freqmoments-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def keys(spark):
    """Builds a one-column ``key`` table from Python values (None is NULL)."""

    def make(values, partitions: int = 3):
        return spark.createDataFrame([(v,) for v in values], "key string").repartition(partitions)

    return make
