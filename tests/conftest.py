from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from meterbook.plans.groups import HOT_GROUP_ROWS
from meterbook.session import build_session
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore
from tests.awkward_data import write_edge_case_tables
from tests.support import SCHEMAS, settings, write_table


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        # Use all cores and retry a failed task once.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Plan descriptions and checksum files add significant overhead on tables this small.
            "spark.sql.ui.explainMode": "simple",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            # A fractional-hour UTC offset exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path) -> UsageStore:
    return UsageStore(spark, str(tmp_path / "store"))


@pytest.fixture
def crash(monkeypatch) -> Callable:
    """Return a helper that runs a stream and fails it after its nth table write, before the checkpoint commit."""

    def crash_after_writes(num_writes: int, run_stream: Callable) -> None:
        original_publish = VersionedTable._publish
        writes = []

        def publish_then_fail(*args):
            original_publish(*args)
            writes.append(args)
            if len(writes) == num_writes:
                raise ConnectionError("the cluster went away")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="went away"
        ):
            patch.setattr(VersionedTable, "_publish", publish_then_fail)
            run_stream()

    return crash_after_writes


@pytest.fixture(params=["small groups", "hot groups"])
def any_group_size(request, spark):
    """Run a test with the default plans, and again with nearly every group treated as skewed."""
    with settings(spark, {HOT_GROUP_ROWS: 3} if request.param == "hot groups" else {}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir: Path = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)
