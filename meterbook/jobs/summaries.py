"""Incrementally maintained spend summaries, stored alongside the cost table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import period_of
from meterbook.functions.numbers import (
    SUM_TYPE,
    number,
    combine_sum_parts,
    split_sum_parts,
)
from meterbook.jobs.migration import materialize_seed
from meterbook.plans.groups import latest_per_key
from meterbook.plans.workspace import materialize
from meterbook.schema import COST
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import ORIGIN_COLUMNS, UsageStore

# Store the total as separate decimal and double parts so repeated corrections do not accumulate rounding error.
_MEASURES = {
    "row_count": "bigint",
    "total_exact": SUM_TYPE,
    "total_oversized": "double",
}
_REPORTED_PLACES = 9


class SpendSummary:
    """Materialized row counts and totals of a store's cost table, grouped by currency and `grain`.

    Call `refresh` after a batch import. Streaming jobs call `anticipate` before each upsert.
    """

    def __init__(
        self, store: UsageStore, name: str, grain: Sequence[str], dated_by: str
    ):
        self._store = store
        self._costs = store.table(COST)
        self._group = [*grain, "currency"]
        column_types = dict.fromkeys(self._group, "string") | _MEASURES
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )
        self._table = VersionedTable(
            store.spark, f"{store.location}/{name}", schema, dated_by, self._group
        )

    @classmethod
    def per_account_and_month(cls, store: UsageStore) -> "SpendSummary":
        return cls(
            store, "monthly_account_spend", ["user_id", "period"], dated_by="period"
        )

    @classmethod
    def per_day(cls, store: UsageStore) -> "SpendSummary":
        return cls(store, "daily_spend", ["utc_date"], dated_by="utc_date")

    def read(self) -> DataFrame:
        groups = self._table.read().where("row_count > 0")
        return groups.select(
            *self._group, "row_count", combine_sum_parts("total").alias("total_cost")
        )

    def refresh(self, after: DataFrame | None = None) -> DataFrame:
        """Idempotently recompute totals for all months, or only those of the newly imported records in `after`.

        Returns:
            `old_total` and `new_total` for each changed group. One is null if the group was added or removed.
        """
        materialize_seed(self._store, COST)
        months = (
            None
            if after is None or not self._table.exists()
            else self._costs.months_of(after)
        )
        old = self._table.read(months).withColumn("side", F.lit("old"))
        new = self._terms(self._costs.read(months)).withColumn("side", F.lit("new"))
        agg_exprs = (
            F.struct(
                *(
                    F.expr(f"sum(if(side = '{side}', {name}, 0))").alias(name)
                    for name in _MEASURES
                )
            ).alias(side)
            for side in ("old", "new")
        )
        changes = materialize(
            old.unionByName(new)
            .groupBy(*self._group)
            .agg(*agg_exprs)
            .where("old <> new"),
            "moves",
        )
        self._table.append(changes.select(*self._group, "new.*"))
        significant_changes = changes.where(
            _round_for_comparison("old") != _round_for_comparison("new")
        )
        return significant_changes.select(
            *self._group, _total_of("old"), _total_of("new")
        )

    def anticipate(self, updates: DataFrame, batch: str) -> None:
        """Apply the deltas from a pending upsert of `updates`, once per `batch`. Only affected keys are resolved."""
        materialize_seed(self._store, COST)
        if self._table.has_batch(batch):
            return
        if self._costs.exists() and not self._table.exists():
            self.refresh()
        existing = self._costs.read_groups(updates.select(*COST.key).distinct())
        incoming = updates.select(*existing.columns, F.lit(True).alias("is_offered"))
        candidates = incoming.unionByName(existing, allowMissingColumns=True)
        latest = latest_per_key(candidates, COST.key, [*ORIGIN_COLUMNS, "is_offered"])
        deltas = materialize(
            self._summed(
                self._terms(latest).unionByName(self._terms(existing, sign=-1))
            ),
            "moves",
        )
        current_totals = self._table.read_groups(deltas.select(*self._group))
        self._table.append(self._summed(deltas.unionByName(current_totals)), batch)

    def _terms(self, costs: DataFrame, sign: int = 1) -> DataFrame:
        """Return each cost row's signed contribution to its group's measures."""
        exprs = {
            "period": period_of(),
            "row_count": F.lit(sign),
            **split_sum_parts("total", sign * number("cost")),
        }
        return costs.withColumns(exprs).select(*self._group, *_MEASURES)

    def _summed(self, contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(*self._group).agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )


def _round_for_comparison(side: str) -> Column:
    rounded = F.round(f"{side}.total_exact", _REPORTED_PLACES)
    return F.struct(F.col(f"{side}.row_count") > 0, rounded, f"{side}.total_oversized")


def _total_of(side: str) -> Column:
    return F.when(
        F.col(f"{side}.row_count") > 0, combine_sum_parts(f"{side}.total")
    ).alias(f"{side}_total")
