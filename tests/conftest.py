import os
import tempfile

import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01, sf0.1 and odd; every test process sets it.
DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    # Tests run on one machine, so a local scratch folder is the checkpoint root.
    scratch = tempfile.mkdtemp(prefix="phredflow-test-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("phredflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="phredflow-case-", dir="/tmp")
