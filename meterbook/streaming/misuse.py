"""Streaming job that scores API keys for misuse as their usage records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.jobs.migration import materialize_seed
from meterbook.models import key_misuse
from meterbook.models.key_misuse import DEFAULT_THRESHOLD, KEY, KEY_DAY
from meterbook.operators.filters import filter_valid_dates
from meterbook.operators.records import normalize
from meterbook.plans.workspace import materialize
from meterbook.schema import AMOUNT
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore
from meterbook.streaming.ingest import RecordUpsert


class KeyMisuseAlarms(RecordUpsert):
    """Upserts usage records and maintains a score and alarm flag for each API key and day seen in the stream.

    The baseline for new keys is computed once, from the store's contents before the first batch. Each batch
    aggregates only the (key, day) pairs it updates, then rescores those and the same keys' later days, so a late
    record also corrects the subsequent scores that depend on it.
    """

    def __init__(self, store: UsageStore, threshold: float = DEFAULT_THRESHOLD):
        super().__init__(store, AMOUNT)
        self.name = "key_misuse"
        self.threshold = threshold
        self.baseline = store.log(f"{self.name}_baseline", key_misuse.BASELINE_SCHEMA)
        self.days = self._table_by_key_day(
            "days", f"{key_misuse.KEY_DAY_SCHEMA}, is_streamed boolean"
        )
        self.scores = self._table_by_key_day(
            "scores",
            "user_id string, api_key_name string, utc_date string, requests double, score double, alarm boolean",
        )

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        if not self.baseline.exists():
            self._learn_from_store()
        super().update(batch_df, batch_key)

        updated_key_days = materialize(
            filter_valid_dates(normalize(batch_df, AMOUNT)).select(*KEY_DAY).distinct(),
            "touched-days",
        )
        daily_usage = key_misuse.key_days(
            self.store.table(AMOUNT).read_groups(updated_key_days)
        )
        self.days.append(daily_usage.withColumn("is_streamed", F.lit(True)))

        updated_keys = updated_key_days.groupBy(*KEY).agg(
            F.min(F.to_date("utc_date")).alias("since")
        )
        scores = key_misuse.score_key_days(
            self.days.read_groups(updated_keys.select(*KEY)), self.baseline.read()
        )
        updated_scores = scores.join(updated_keys, list(KEY)).where(
            "is_streamed AND utc_date >= string(since)"
        )
        self.scores.append(
            updated_scores.selectExpr(
                *KEY_DAY, "requests", "score", f"score > {self.threshold} AS alarm"
            )
        )

    def result(self) -> DataFrame:
        return self.scores.read()

    def _learn_from_store(self) -> None:
        materialize_seed(self.store, AMOUNT)
        self.days.append(
            key_misuse.key_days(self.store.table(AMOUNT).read()).withColumn(
                "is_streamed", F.lit(False)
            )
        )
        self.baseline.append(key_misuse.baseline(self.days.read()))

    def _table_by_key_day(self, suffix: str, schema: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.location}/{self.name}_{suffix}",
            schema,
            "utc_date",
            KEY_DAY,
        )
