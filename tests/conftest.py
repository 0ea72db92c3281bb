import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources import catalog


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="ledgerloom-test-warehouse-"))
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ledgerloom-test-ckpt-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture
def landing(spark, data_root, tmp_path):
    """Writes landing tables to a new folder from rows given as dicts; columns not given are null, tables not given are empty."""
    folders = []

    def write(**tables):
        folders.append(f"{tmp_path}/landing-{len(folders)}")
        for table in catalog.LANDING_TABLES + catalog.PURCHASING_TABLES:
            declared = table in catalog.SCHEMA_DDL
            schema = catalog.schema(table) if declared else spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").schema
            common = {"bcCompanyId": "co", "_loadedAt": "2025-01-01", "_runNumber": "r1"}
            rows = [common | {"id": f"{table}-{n}"} | row for n, row in enumerate(tables.get(table, []))]
            text = [tuple(None if row.get(f.name) is None else str(row[f.name]) for f in schema) for row in rows]
            df = spark.createDataFrame(text, ", ".join(f"`{f.name}` string" for f in schema))
            df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.parquet(f"{folders[-1]}/{table}.parquet")
        return folders[-1]
    return write
