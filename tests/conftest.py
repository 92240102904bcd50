import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tw-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoint")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tw-case-", dir="/tmp")


@pytest.fixture
def many_parts(spark):
    """Keep sorted partitions apart, so that totals must carry over partition edges."""
    conf = spark.conf
    old = (conf.get("spark.sql.adaptive.coalescePartitions.enabled"), conf.get("spark.sql.shuffle.partitions"))
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    conf.set("spark.sql.shuffle.partitions", "8")
    yield
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", old[0])
    conf.set("spark.sql.shuffle.partitions", old[1])


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
