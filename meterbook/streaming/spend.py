"""Streaming jobs that track spend from cost records, where a correction retracts the value it replaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.dates import period_of
from meterbook.functions.numbers import (
    SUM_TYPE,
    number,
    combine_sum_parts,
    split_sum_parts,
)
from meterbook.jobs.summaries import SpendSummary
from meterbook.operators.records import (
    RECORD_ORDER,
    latest_records,
    normalize,
    with_origin,
)
from meterbook.plans.groups import Groups, skew_join
from meterbook.plans.workspace import materialize
from meterbook.schema import COST
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore
from meterbook.streaming.job import StreamJob

DEFAULT_BUDGETS = (10, 100, 1000)

_ACCOUNT_MONTH_KEY = ["user_id", "period"]
_BUDGET_KEY = (*_ACCOUNT_MONTH_KEY, "currency")
_SPEND_COLUMNS = ("spend_exact", "spend_oversized")


class LiveCostSummary(StreamJob):
    """Upserts records into a store's cost table and incrementally updates its spend per day and currency."""

    name = "live_cost_summary"

    def __init__(self, store: UsageStore):
        super().__init__(store.spark, store.location)
        self.store = store
        self.summary = SpendSummary.per_day(store)

    def prepare(self, records: DataFrame) -> DataFrame:
        return with_origin(normalize(records, COST))

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        # Update the summary first, while the table still holds the values that this batch retracts.
        self.summary.anticipate(batch_df, batch_key)
        self.store.upsert(COST, batch_df, rewrite=False)

    def result(self) -> DataFrame:
        return self.summary.read()


class BudgetAlerts(StreamJob):
    """Maintains a table of when each account's monthly spend first reached each budget.

    In-order records are applied incrementally, using the `latest` record per key and the `running` spend. A late
    record can shift or retract an alert, so the history of that account and month alone is replayed.
    """

    name = "budget_alerts"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        budgets: Sequence[int] = DEFAULT_BUDGETS,
    ):
        super().__init__(spark, location)
        self.budgets = budgets
        path = f"{location}/{self.name}"
        key_schema = "user_id string, period string, currency string"
        record_schema = (
            f"record_id bigint, downloaded_at timestamp, {COST.ddl}, period string"
        )
        spend_schema = f"{key_schema}, downloaded_at timestamp, spend_exact {SUM_TYPE}, spend_oversized double"
        alert_schema = f"{key_schema}, budget int, reached_at timestamp, spend double"
        self.history = VersionedTable(spark, f"{path}_history", record_schema, "period")
        self.latest = VersionedTable(
            spark, f"{path}_latest", record_schema, "utc_date", COST.key, RECORD_ORDER
        )
        self.running = VersionedTable(
            spark, f"{path}_running", spend_schema, "period", _BUDGET_KEY
        )
        self.alerts = VersionedTable(
            spark, path, alert_schema, "period", [*_BUDGET_KEY, "budget"]
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return normalize(records, COST).select(
            *RECORD_ORDER, *COST.columns, period_of().alias("period")
        )

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        self.history.append(batch_df, batch_key)
        first_arrivals = batch_df.groupBy(*_ACCOUNT_MONTH_KEY).agg(
            F.min("downloaded_at").alias("since")
        )
        first_arrivals = materialize(first_arrivals, "touched-months")
        updated_months = first_arrivals.drop("since")
        opening_spend, stored_alerts = self.running.read_groups(
            updated_months
        ), self.alerts.read_groups(updated_months)
        late_months = (
            opening_spend.join(first_arrivals, _ACCOUNT_MONTH_KEY)
            .where("since <= downloaded_at")
            .select(*_ACCOUNT_MONTH_KEY)
            .distinct()
        )

        records, prior_records, prior_alerts = (
            batch_df,
            self.latest.read_groups(batch_df.select(*COST.key).distinct()),
            stored_alerts,
        )
        if not late_months.isEmpty():
            late_months = materialize(late_months, "late-months")
            records, prior_records, prior_alerts, opening_spend = (
                skew_join(df, late_months, _ACCOUNT_MONTH_KEY, "left_anti")
                for df in (records, prior_records, prior_alerts, opening_spend)
            )
            records = records.unionByName(self.history.read_groups(late_months))
            # If a budget is no longer reached after the replay, retract its alert by writing a null `reached_at`.
            prior_alerts = prior_alerts.unionByName(
                stored_alerts.drop("reached_at", "spend"), allowMissingColumns=True
            )
        deltas = materialize(
            compute_spend_deltas(records, prior_records).unionByName(opening_spend),
            "spend-changes",
        )
        self.alerts.append(
            _get_earliest_alerts(
                find_reached_budgets(deltas, self.budgets).unionByName(prior_alerts)
            )
        )

        # A retry before the running spend is written repeats the same work; one after is treated as late data.
        totals = (F.sum(column).alias(column) for column in _SPEND_COLUMNS)
        self.running.append(
            deltas.groupBy(*_BUDGET_KEY).agg(
                F.max("downloaded_at").alias("downloaded_at"), *totals
            )
        )
        self.latest.append(latest_records(batch_df, COST))

    def result(self) -> DataFrame:
        return self.alerts.read().where("reached_at IS NOT NULL")


def compute_spend_deltas(records: DataFrame, prior_records: DataFrame) -> DataFrame:
    """Compute the spend delta at each download time from applying normalized cost records over `prior_records`."""
    versions = records.withColumn("is_new", F.lit(True)).unionByName(
        prior_records, allowMissingColumns=True
    )
    new_versions = (
        Groups.of(records, COST.key)
        .with_previous(versions, RECORD_ORDER, COST.values)
        .where("is_new")
    )
    signed_costs = new_versions.selectExpr(
        *_ACCOUNT_MONTH_KEY,
        "downloaded_at",
        "stack(2, 1, cost, currency, -1, previous.cost, previous.currency) AS (sign, cost, currency)",
    ).where("currency IS NOT NULL")
    sum_parts = split_sum_parts("spend", F.col("sign") * number("cost"))
    return signed_costs.groupBy(*_BUDGET_KEY, "downloaded_at").agg(
        *(F.sum(part).alias(name) for name, part in sum_parts.items())
    )


def find_reached_budgets(deltas: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Return a row for each spend delta and each budget that cumulative spend meets or exceeds at that time."""
    running_sum_inputs = {
        column.replace("spend", "so_far"): F.col(column) for column in _SPEND_COLUMNS
    }
    return (
        Groups.of(deltas, _BUDGET_KEY)
        .with_running_sums(deltas, ["downloaded_at"], running_sum_inputs)
        .select(
            *_BUDGET_KEY,
            F.col("downloaded_at").alias("reached_at"),
            combine_sum_parts("so_far").alias("spend"),
        )
        .withColumn("budget", F.explode(F.lit(sorted(set(budgets)))))
        .where("spend >= budget")
    )


def _get_earliest_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy(*_BUDGET_KEY, "budget").agg(
        F.min("reached_at").alias("reached_at"),
        F.min_by("spend", "reached_at").alias("spend"),
    )
