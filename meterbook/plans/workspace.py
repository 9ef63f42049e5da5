"""Materialize intermediate results to the cluster's shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from meterbook.errors import MeterbookError
from meterbook.sources.filesystem import TemporaryFolder

_folders_in_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "folders_in_scope", default=None
)
_materialized: WeakSet[DataFrame] = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise MeterbookError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="meterbook-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), f"meterbook-{purpose}")
    if (scoped_folders := _folders_in_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.uri


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute `rows` once, write the result to Parquet and read it back.

    This truncates lineage like a checkpoint, and also enables downstream column pruning and gives the
    planner accurate size statistics. A DataFrame already materialized by this function is returned unchanged.
    """
    if rows not in _materialized:
        rows = write_and_read(
            rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows"
        )
        _materialized.add(rows)
    return rows


def write_and_read(
    rows: DataFrame, path: str, partitioned_by: str | None = None
) -> DataFrame:
    """Write `rows` as Parquet and read them back. `path` must not already exist."""
    rows.write.parquet(path, partitionBy=partitioned_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that long-running jobs do not accumulate temporary files."""
    folders: list[TemporaryFolder] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            folder.discard()
