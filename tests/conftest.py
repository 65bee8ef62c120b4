from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelyard import Lake
from reelyard.operators.skew import MIN_SLICE_SETTING
from reelyard.session import settings
from tests import samples
from tests.odd_data import write_data_folder

# Force cluster-scale plans on small data: no auto-broadcast joins, many input splits and a low skew threshold.
LARGE_SCALE_PLAN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "512",
    MIN_SLICE_SETTING: "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving, to expose time zone dependencies."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_scale_plans(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_PLAN_CONF):
        yield


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def root(tmp_path: Path) -> Path:
    """Return a lake root path containing characters that require URL encoding."""
    return tmp_path / "film lake+1"


@pytest.fixture
def lake(spark: SparkSession, root: Path) -> Lake:
    return Lake(spark, str(root), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def sample_lake(lake: Lake, root: Path) -> Lake:
    """Return a lake whose raw folders contain the handwritten sample files."""
    samples.write_files(root, samples.FILES)
    return lake
