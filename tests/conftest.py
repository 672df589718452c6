import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from dockflow.schema import RAW_SCHEMA


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dockflow-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dockflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="dockflow-run-")


def raw_rows(spark, rows):
    """Raw trip records from dicts keyed by raw field name; missing keys are NULL."""
    names = [f.name for f in RAW_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_SCHEMA)
