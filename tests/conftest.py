import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def odd_dir() -> str:
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    candidates = [os.path.join(DATA_DIR, "odd"), os.path.join(os.path.dirname(DATA_DIR.rstrip("/")), "odd")]
    for c in candidates:
        if os.path.isdir(c):
            return c
    pytest.skip("no odd tables next to the test data")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("lakeload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeload-ckpt-"))
    yield session


@pytest.fixture()
def lake(tmp_path):
    """A fresh lake root for one test."""
    return str(tmp_path / "lake")
