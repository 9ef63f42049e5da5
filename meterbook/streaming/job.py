"""Base classes for streaming jobs with checkpointing, idempotent batches and a persisted result."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterbook.plans.workspace import scratch_scope
from meterbook.store.table import VersionedTable

# Without watermarks, state grows with key cardinality, so keep it on disk unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Starting a query temporarily changes the session config, so queries must start one at a time.
_query_start_lock = Lock()


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under `location`, which must be accessible to all executors.

    Restarting with the same location resumes from the checkpoint. Spark then retries the in-flight batch,
    so `update` must be idempotent.
    """

    name: str
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `update`."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        """Write one micro-batch. `batch_key` identifies it and is stable across retries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current persisted result. Safe to call while the job is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Run in the background at the trigger interval `every` (e.g. '1 minute'), or else until all input is read."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/_progress/{self.name}")
            .trigger(**trigger)
            .foreachBatch(self._run_batch)
        )
        with _query_start_lock, _temporary_defaults(self.spark, _STATE_SETTINGS):
            return writer.start()

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint directory, so include the query ID to keep the key unique.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope():
            self.update(batch_df, f"{query_id}/{batch_id}")


class AggregateJob(StreamJob):
    """A job whose result is a streaming aggregation. Each batch writes only the groups it changed."""

    output_mode = "update"
    schema: str
    key: Sequence[str]
    dated_by = "''"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = VersionedTable(
            spark, f"{location}/{self.name}", self.schema, self.dated_by, self.key
        )

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        # Write a retried batch again instead of skipping it: Spark only commits state when the batch is consumed.
        self.table.append(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings that are unset in the session, so a starting query inherits them."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
