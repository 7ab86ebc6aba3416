import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from viewcast.session import RECOMMENDED_CONF


def data_dir(scale: str) -> str:
    """Folder of one scale of the shared tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[*]").appName("viewcast-tests") \
        .config("spark.sql.shuffle.partitions", "8")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="viewcast-test-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="viewcast-test-")
