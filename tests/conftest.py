"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests.odd_rows import write_edge_case_warehouse
from tierwise.operators import lookup, percentiles
from tierwise.session import build_session
from tierwise.sources import scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose timezone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The suite's many short queries run faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=900m",
    }
    session = build_session("tierwise-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_warehouse(samples, tmp_path_factory):
    """Return the path to a copy of the smallest sample tables with edge-case rows added."""
    warehouse_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_warehouse(samples / "sf0.001", warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture
def as_if_huge(monkeypatch):
    """Lower all size thresholds so that small inputs exercise the large-table code paths."""
    monkeypatch.setattr(percentiles, "MAX_SORTED_VALUES", 20)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SHARD", 25)
    monkeypatch.setattr(scratch, "FEW_ROWS", 0)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def many_tasks(spark):
    """Disable auto-broadcast and AQE partition coalescing so small inputs span multiple tasks."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
