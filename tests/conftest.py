from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import write_empty_estate, write_estate
from varve.lake.layout import Lake
from varve.runtime.sessions import create_literal_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession with one task retry and a DST time zone. Results must not depend on either."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.sql.maxMetadataStringLength", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def estate(
    request: pytest.FixtureRequest,
    test_data: Path,
    tmp_path_factory: pytest.TempPathFactory,
) -> str:
    """Return a directory of exported tables, parametrised over the standard, edge-case and empty datasets."""
    writers = {"awkward": write_estate, "empty": write_empty_estate}
    if request.param not in writers:
        return str(test_data / request.param)
    data_dir = tmp_path_factory.mktemp(request.param)
    writers[request.param](data_dir, like=test_data / "sf0.001")
    return str(data_dir)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_literal_table(spark, rows, schema)
