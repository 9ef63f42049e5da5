"""Streaming jobs that track account balances from saved balance responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.functions.dates import utc_day
from meterbook.functions.numbers import number
from meterbook.operators.balances import RESPONSE_ORDER, interpret_responses
from meterbook.operators.filters import filter_date_range
from meterbook.plans.groups import Groups, latest_per_key, skew_join
from meterbook.plans.workspace import materialize
from meterbook.store.table import VersionedTable
from meterbook.streaming.job import AggregateJob, StreamJob

_ORDER_KEY_TYPE = "struct<fetched_at: timestamp, response_id: bigint>"


class LatestBalances(AggregateJob):
    """Maintains the latest balance per account. Failed or older responses never overwrite it."""

    name = "latest_balances"
    schema = (
        "user_id string, response_count bigint, reading_count bigint, balance double, currency string, "
        "fetched_at timestamp"
    )
    key = ("user_id",)

    def prepare(self, responses: DataFrame) -> DataFrame:
        reading = F.when(
            F.col("balance").isNotNull(),
            F.struct(*RESPONSE_ORDER, "balance", "currency"),
        )
        return (
            interpret_responses(responses)
            .dropDuplicates(["response_id"])
            .groupBy("user_id")
            .agg(
                F.count("*").alias("response_count"),
                F.count("balance").alias("reading_count"),
                F.max(reading).alias("newest"),
            )
            .select(
                "user_id",
                "response_count",
                "reading_count",
                F.when(F.col("newest").isNotNull(), number("newest.balance")).alias(
                    "balance"
                ),
                "newest.currency",
                "newest.fetched_at",
            )
        )


class BalanceOutages(StreamJob):
    """Maintains a table of outages: periods when an account could not make calls due to insufficient balance.

    In-order responses incrementally update the per-account state in `frontier`: the latest response and any open
    outage. A late response can split or shift an earlier outage, so the history of that account alone is replayed
    from the start of the earliest outage it could affect.
    """

    name = "balance_outages"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.history = VersionedTable(
            spark,
            f"{location}/{self.name}_history",
            "response_id bigint, user_id string, fetched_at timestamp, is_available boolean, utc_date string",
            dated_by="utc_date",
        )
        self.outages = VersionedTable(
            spark,
            f"{location}/{self.name}",
            "first_response_id bigint, user_id string, started_at timestamp, ended_at timestamp, "
            "response_count bigint",
            key=["user_id", "first_response_id"],
        )
        self.frontier = VersionedTable(
            spark,
            f"{location}/{self.name}_frontier",
            f"user_id string, newest {_ORDER_KEY_TYPE}, open_since {_ORDER_KEY_TYPE}, open_responses bigint",
            key=["user_id"],
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        return (
            interpret_responses(responses)
            .where("is_available IS NOT NULL")
            .drop("balance", "currency")
        )

    def update(self, batch_df: DataFrame, batch_key: str) -> None:
        batch_df = materialize(batch_df.distinct(), "responses")
        self.history.append(
            batch_df.withColumn("utc_date", utc_day("fetched_at").cast("string")),
            batch_key,
        )
        batch_bounds = batch_df.groupBy("user_id").agg(
            F.min(_response_order_key()).alias("since"),
            F.max(_response_order_key()).alias("until"),
        )
        accounts = batch_bounds.join(
            self.frontier.read_groups(batch_bounds.select("user_id")), "user_id", "left"
        )
        accounts = materialize(
            accounts.selectExpr("*", "coalesce(since <= newest, false) AS is_late"),
            "accounts",
        )

        late_accounts = accounts.where("is_late")
        in_order_accounts = accounts.where("NOT is_late")
        responses = batch_df.withColumn("responses", F.lit(1))
        stale_outages = None
        if not late_accounts.isEmpty():
            replayed, stale_outages = self._replay(
                late_accounts.select("user_id", "since")
            )
            responses = skew_join(
                responses, late_accounts, ["user_id"], "left_anti"
            ).unionByName(replayed)
        # Carry each open outage forward as a single row weighted by its response count.
        carried_forward = in_order_accounts.where("open_since IS NOT NULL").selectExpr(
            "user_id",
            "open_since.*",
            "false AS is_available",
            "open_responses AS responses",
        )
        new_outages = materialize(
            find_balance_outages(responses.unionByName(carried_forward)), "outages"
        )
        self.outages.append(
            new_outages
            if stale_outages is None
            else self._replacing(stale_outages, new_outages)
        )

        # Write the frontier last for idempotency: a retry before this repeats the work; one after is treated as late.
        open_outages = new_outages.where("ended_at IS NULL").select(
            "user_id",
            _outage_start_key().alias("open_since"),
            F.col("response_count").alias("open_responses"),
        )
        latest_order_keys = accounts.selectExpr(
            "user_id", "greatest(newest, until) AS newest"
        )
        self.frontier.append(latest_order_keys.join(open_outages, "user_id", "left"))

    def result(self) -> DataFrame:
        return self.outages.read().where("response_count > 0")

    def _replacing(self, stale_outages: DataFrame, new_outages: DataFrame) -> DataFrame:
        """Return the new outages, plus zero-count tombstones for the old keys of outages whose start changed."""
        tombstones = stale_outages.withColumn("response_count", F.lit(0))
        return latest_per_key(
            new_outages.unionByName(tombstones), self.outages.key, ["response_count"]
        )

    def _replay(self, late_accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the responses needed to recompute these accounts' outages, and the stale outages to replace."""
        stored = self.outages.read_groups(late_accounts.select("user_id")).where(
            "response_count > 0"
        )
        stored = skew_join(stored, late_accounts, ["user_id"]).where(
            "ended_at IS NULL OR ended_at >= since.fetched_at"
        )
        stale_outages = materialize(stored.drop("since"), "reopened-outages")
        candidate_starts = late_accounts.unionByName(
            stale_outages.select("user_id", _outage_start_key().alias("since"))
        )
        replay_starts = materialize(
            candidate_starts.groupBy("user_id").agg(F.min("since").alias("since")),
            "restarts",
        )

        start_date = replay_starts.select(
            utc_day("min(since.fetched_at)").cast("string")
        ).first()[0]
        history = filter_date_range(self.history.read_with_month(), start_date, None)
        responses = skew_join(history, replay_starts, ["user_id"]).where(
            _response_order_key() >= F.col("since")
        )
        return (
            responses.selectExpr(
                "user_id", *RESPONSE_ORDER, "is_available", "1 AS responses"
            ).distinct(),
            stale_outages,
        )


def find_balance_outages(responses: DataFrame) -> DataFrame:
    """Group each account's consecutive unavailable responses into outages (gaps and islands).

    Input rows must be deduplicated, with a non-null `is_available` and a weight in the `responses` column.
    """
    available_flag = F.col("is_available").cast("int")
    account_groups = Groups.of(responses, ["user_id"])
    with_running_count = account_groups.with_running_sums(
        responses, RESPONSE_ORDER, {"available_so_far": available_flag}
    )
    # An outage's rows and the available response that ends it share the same count of preceding available responses.
    return (
        with_running_count.groupBy(
            "user_id", F.col("available_so_far") - available_flag
        )
        .agg(
            F.expr(
                "min(struct(fetched_at, response_id)) FILTER (WHERE NOT is_available) AS first"
            ),
            F.expr("max(fetched_at) FILTER (WHERE is_available) AS ended_at"),
            F.expr("sum(responses) FILTER (WHERE NOT is_available) AS response_count"),
        )
        .where("response_count > 0")
        .selectExpr(
            "first.response_id AS first_response_id",
            "user_id",
            "first.fetched_at AS started_at",
            "ended_at",
            "response_count",
        )
    )


def _response_order_key() -> Column:
    return F.struct(*RESPONSE_ORDER)


def _outage_start_key() -> Column:
    return F.expr("struct(started_at AS fetched_at, first_response_id AS response_id)")
