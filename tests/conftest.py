import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedscope import build_session, execution
from feedscope.sources.schemas import TABLES
from tests.odd_rows import make_edge_case_tables
from tests.support import write_input_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The tests run many tiny queries, so the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A DST transition in this time zone skips midnight on the first day of the logs. Results must be unaffected.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("feedscope tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample data folders sf0.001 and sf0.01",
            2,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(samples, tmp_path_factory) -> str:
    """Write the smallest sample dataset with an extra file of edge-case rows per table, and return its directory."""
    source_dir = samples / "sf0.001"
    output_dir = tmp_path_factory.mktemp("odd")
    write_input_files(
        output_dir,
        **{name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES},
    )
    return write_input_files(output_dir, **make_edge_case_tables())


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins and partition coalescing to get the query plans used for large inputs."""
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
