import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from corkboard.session import STARTUP_SETTINGS
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_dataset

# Collected timestamps are naive and use the process's time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Tests run many plans over few rows, so the optimizing JIT compiler only slows them down.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # No result may depend on the session time zone, so use one with a large half-hour UTC offset and DST.
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def datasets(tmp_path_factory) -> dict[str, str]:
    """Return dataset paths by name: sample data at three scale factors, synthetic edge cases and an empty dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(data_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_dataset(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
        ),
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }
