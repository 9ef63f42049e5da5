"""Process a queue of report requests in one batch, each with its own filters.

Testing every request against every row would require a cross join. Instead, requests are equi-joined to
rows on their scope: the requested account and API key name, both optional. Each row belongs to at most
four scopes and is pre-aggregated into cells by day, model and unit. The number of cells joined to a
request is therefore bounded by the number of dates and products, regardless of account size.
Requests with identical parameters are deduplicated into one query, identified by the `question` column.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.dates import day_string_or_null, period_of
from meterbook.functions.numbers import exact_sum, sum_numeric_text
from meterbook.operators.listings import (
    DEFAULT_PAGE_ROWS,
    MAX_OFFSET,
    LEADING_INTEGER,
    MAX_PAGE_ROWS,
)
from meterbook.plans.groups import (
    Groups,
    get_shuffle_partitions,
    skew_join,
    estimate_task_count,
)
from meterbook.plans.sieve import split_join_candidates
from meterbook.plans.workspace import materialize
from meterbook.schema import AMOUNT, CACHE_TYPES, COST, TableSpec
from meterbook.session import tuned

COST_SUMMARY = "/cost/summary"
COST_DAY = "/cost/day"
AMOUNT_BY_TYPE = "/amount/by-type"
CACHE_TOKENS = "/amount/cache-tokens"
LISTINGS = {COST: "/cost", AMOUNT: "/amount"}

# Filter columns whose cardinality grows with the data.
_SCOPE_FILTERS = ("user_id", "api_key_name")

# Queries with the same values in these columns share one listing, regardless of date range and page.
_LISTING_KEY = ("scope", "choice")

# Session setting: requests up to this total size in bytes are broadcast, so that unrequested rows
# are dropped before any shuffle. A larger queue uses a salted shuffle join instead.
BROADCAST_REQUEST_BYTES = "spark.meterbook.broadcastRequestBytes"
_DEFAULT_BROADCAST_REQUEST_BYTES = 64 << 20

# Join fan-out: a request for a large scope matches hundreds of rows, so far fewer requests make a group hot.
_COST_PER_REQUEST = 200


def answer_cost_summaries(requests: DataFrame, costs: DataFrame) -> DataFrame:
    """Return spend per period and currency for each cost summary request."""
    queue = _RequestQueue(
        requests, COST, [COST_SUMMARY], by_month=F.col("group_by").eqNullSafe("month")
    )
    period = F.when(F.col("by_month"), period_of()).otherwise(F.col("utc_date"))
    results_df = (
        queue.matching_cells(costs)
        .groupBy("question", period.alias("period"), "currency")
        .agg(exact_sum("subtotal").alias("total_cost"))
    )
    return queue.deliver(queue.in_small_tasks(results_df, costs))


def answer_amount_summaries(requests: DataFrame, amounts: DataFrame) -> DataFrame:
    """Return usage per type for each by-type and cache-token request. The period is a day or 'all'."""
    cache_only = F.col("route") == CACHE_TOKENS
    by_day = cache_only & F.col("group_by").eqNullSafe("day")
    queue = _RequestQueue(
        requests,
        AMOUNT,
        [AMOUNT_BY_TYPE, CACHE_TOKENS],
        cache_only=cache_only,
        by_day=by_day,
    )
    results_df = (
        queue.matching_cells(amounts)
        .where(~F.col("cache_only") | F.col("type").isin(*CACHE_TYPES))
        .groupBy("question", F.expr("if(by_day, utc_date, 'all') AS period"), "type")
        .agg(exact_sum("subtotal").alias("total_amount"))
    )
    return queue.deliver(queue.in_small_tasks(results_df, amounts))


def count_listing_matches(
    requests: DataFrame, costs: DataFrame, amounts: DataFrame
) -> DataFrame:
    """Count the rows matching each listing or single-day request, before pagination.

    A single-day request whose date is not in YYYY-MM-DD format gets status 'invalid_date' and a null total.
    """
    is_invalid = (F.col("route") == COST_DAY) & day_string_or_null("utc_date").isNull()
    listing_requests_df = requests.where(
        F.col("route").isin(COST_DAY, *LISTINGS.values())
    )
    totals_df = listing_requests_df.select(
        "request_id", F.when(~is_invalid, 0).alias("total")
    )
    for spec, rows, routes in (
        (COST, costs, [LISTINGS[COST], COST_DAY]),
        (AMOUNT, amounts, [LISTINGS[AMOUNT]]),
    ):
        queue = _RequestQueue(requests.where(~is_invalid), spec, routes)
        counts_df = (
            queue.matching_cells(rows)
            .groupBy("question")
            .agg(F.sum("row_count").alias("total"))
        )
        totals_df = totals_df.unionByName(
            queue.deliver(queue.in_small_tasks(counts_df, rows))
        )
    results_df = totals_df.groupBy("request_id").agg(F.max("total").alias("total"))
    return results_df.selectExpr(
        "request_id", "if(total IS NULL, 'invalid_date', 'ok') AS status", "total"
    )


def answer_listings(requests: DataFrame, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the page of rows for each listing request, with each row's `row_no` among the request's matches.

    A listing is divided into sections by day and leading sort column. Row counts determine which
    sections a page overlaps, and only those are fetched and numbered. Requests that differ only in
    date range and page share this work.
    """
    queue = _RequestQueue(
        requests,
        spec,
        [LISTINGS[spec]],
        page_limit=_parse_paging_param(
            "page_limit", DEFAULT_PAGE_ROWS, 1, MAX_PAGE_ROWS
        ),
        page_offset=_parse_paging_param("page_offset", 0, 0, MAX_OFFSET),
    )
    leading_column, *section_order = spec.listing_order
    join_keys = ["scope", "utc_date", leading_column]
    section_keys = [*join_keys, "choice"]

    cells_df = queue.matching_cells(rows, queue.widest_filters(*_LISTING_KEY))
    with tuned(rows.sparkSession, queue.task_settings(rows)):
        overlaps_df = materialize(
            _find_page_overlaps(queue.questions(), cells_df, leading_column),
            "page-overlaps",
        )
    scoped_df = queue.scoped(rows)
    sections_df = overlaps_df.where("question IS NULL").select(
        *section_keys, "rows_before"
    )
    if _fits_broadcast(sections_df):
        fetched_df = scoped_df.join(F.broadcast(sections_df), join_keys)
    else:
        candidates_df, _ = split_join_candidates(scoped_df, sections_df, join_keys)
        fetched_df = skew_join(
            queue.without_unasked(candidates_df), sections_df, join_keys
        )
    fetched_df = materialize(fetched_df.where(queue.is_chosen()), "page-rows")
    numbered_df = Groups.of(fetched_df, section_keys).with_running_sums(
        fetched_df, section_order, {"nth": F.lit(1)}
    )

    # Bin the range join by row position so that queries on a large listing do not each join to all of its rows.
    bins_expr = f"explode(sequence(first_place div {MAX_PAGE_ROWS}, last_place div {MAX_PAGE_ROWS})) AS run"
    query_bins_df = overlaps_df.where("question IS NOT NULL").selectExpr(
        "question",
        *_LISTING_KEY,
        "date_from",
        "rows_before AS newer_rows",
        "first_place",
        "last_place",
        bins_expr,
    )
    binned_rows_df = numbered_df.selectExpr(
        "*", "rows_before + nth AS place", f"place div {MAX_PAGE_ROWS} AS run"
    )
    return queue.deliver(
        _meet(
            query_bins_df,
            binned_rows_df,
            [*_LISTING_KEY, "run"],
            _fits_broadcast(query_bins_df),
        )
        .where(
            "place BETWEEN first_place AND last_place AND coalesce(utc_date >= date_from, true)"
        )
        .selectExpr("question", "place - newer_rows AS row_no", *spec.columns)
    )


class _RequestQueue:
    """Requests for the given routes of one table, deduplicated into distinct queries.

    A query consists of the filter structs `scope` and `choice`, the date bounds and any extra `parameters`.
    The `question` column holds a hash of these values.
    """

    def __init__(
        self,
        requests: DataFrame,
        spec: TableSpec,
        routes: Sequence[str],
        **parameters: Column,
    ):
        self._measure = spec.measure
        self._scope_filters = [
            column for column in spec.filters if column in _SCOPE_FILTERS
        ]
        self._choice_filters = [
            column for column in spec.filters if column not in _SCOPE_FILTERS
        ]
        parameters |= self._filters()
        query_hash = F.unhex(F.sha2(F.to_json(F.struct(*parameters)), 256))
        hashed_df = (
            requests.where(F.col("route").isin(*routes))
            .withColumns(parameters)
            .withColumn("question", query_hash)
        )
        self._asked = hashed_df.select("request_id", "question", *parameters)
        self._is_short = _fits_broadcast(self._asked)

    def deliver(self, results_df: DataFrame) -> DataFrame:
        """Join each query's results back to every `request_id` that submitted it."""
        request_ids_df = self._asked.select("request_id", "question")
        return _meet(request_ids_df, results_df, ["question"], self._is_short).drop(
            "question"
        )

    def questions(self) -> DataFrame:
        return self._asked.drop("request_id").distinct()

    def widest_filters(self, *group_keys: str) -> DataFrame:
        """Group queries by `group_keys` and return one row of filters per group that covers all of its queries."""
        filters = {
            "choice": "if(min(choice) = max(choice), min(choice), NULL)",
            "date_from": "if(count(date_from) = count(*), min(date_from), NULL)",
            "date_to": "if(count(date_to) = count(*), max(date_to), NULL)",
        }
        aggregates = (
            F.expr(expr).alias(name)
            for name, expr in filters.items()
            if name not in group_keys
        )
        return self._asked.groupBy(*group_keys).agg(*aggregates)

    def without_unasked(self, scoped_df: DataFrame) -> DataFrame:
        """Prefilter rows by their scope's widest filters. Skipped if the queue is too large to broadcast."""
        if not self._is_short:
            return scoped_df
        filters = F.broadcast(self.widest_filters("scope"))
        return (
            scoped_df.join(filters, "scope")
            .where(self._is_selected())
            .select(*scoped_df.columns)
        )

    def matching_cells(
        self, rows: DataFrame, filters: DataFrame | None = None
    ) -> DataFrame:
        """Join each query, or each `widest_filters` row, to the row count and subtotal of every matching cell."""
        scoped_df = self.without_unasked(self.scoped(rows))
        cells_df = scoped_df.groupBy("scope", "utc_date", *self._choice_filters).agg(
            F.count("*").alias("row_count"),
            sum_numeric_text(self._measure).alias("subtotal"),
        )
        queries_df = self.questions() if filters is None else filters
        return _meet(queries_df, cells_df, ["scope"], self._is_short).where(
            self._is_selected()
        )

    def task_settings(self, rows: DataFrame) -> dict[str, str]:
        """Return Spark settings that bound task size for `matching_cells`; empty if the session's settings suffice.

        Spark sizes tasks by compressed bytes, which accounts for neither the explosion of rows into scopes
        nor the fan-out from requests to cells.
        """
        spark = rows.sparkSession
        max_cells = rows.count() << len(self._scope_filters)
        estimated_matches = self._asked.count() * _COST_PER_REQUEST
        num_tasks = estimate_task_count(spark, max_cells + estimated_matches)
        if num_tasks is None:
            return {}
        return {
            "spark.sql.files.minPartitionNum": str(num_tasks),
            "spark.sql.shuffle.partitions": str(
                max(num_tasks, get_shuffle_partitions(spark))
            ),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }

    def in_small_tasks(self, results_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize results derived from `matching_cells(rows)` under `task_settings`; stay lazy if none apply."""
        settings = self.task_settings(rows)
        with tuned(rows.sparkSession, settings):
            return materialize(results_df, "answers") if settings else results_df

    def scoped(self, rows: DataFrame) -> DataFrame:
        """Explode each row into one copy per `scope` that it belongs to."""
        combinations = product(
            *((column, "string(NULL)") for column in self._scope_filters)
        )
        scopes = ", ".join(
            _filter_struct(self._scope_filters, values) for values in combinations
        )
        return rows.selectExpr("*", f"explode(array({scopes})) AS scope")

    def is_chosen(self) -> Column:
        """Return a predicate checking that a row matches the filters in `choice`."""
        return F.expr(
            " AND ".join(
                f"coalesce({name} = choice.{name}, true)"
                for name in self._choice_filters
            )
        )

    def _is_selected(self) -> Column:
        in_date_range = F.expr(
            "coalesce(utc_date >= date_from, true) AND coalesce(utc_date <= date_to, true)"
        )
        return in_date_range & self.is_chosen()

    def _filters(self) -> dict[str, Column]:
        """Build the filter columns. A single-day request becomes a one-day range with no other filters."""

        def build_filter_column(names: Sequence[str]) -> Column:
            values = [
                f"if(route = '{COST_DAY}', NULL, nullif({name}, ''))" for name in names
            ]
            return F.expr(_filter_struct(names, values))

        bounds = {
            bound: day_string_or_null(f"if(route = '{COST_DAY}', utc_date, {bound})")
            for bound in ("date_from", "date_to")
        }
        return {
            "scope": build_filter_column(self._scope_filters),
            "choice": build_filter_column(self._choice_filters),
            **bounds,
        }


def _fits_broadcast(asked: DataFrame) -> bool:
    max_bytes = int(
        asked.sparkSession.conf.get(
            BROADCAST_REQUEST_BYTES, str(_DEFAULT_BROADCAST_REQUEST_BYTES)
        )
    )
    return (
        asked.selectExpr("coalesce(sum(octet_length(to_json(struct(*)))), 0)").first()[
            0
        ]
        <= max_bytes
    )


def _meet(
    asked: DataFrame, rows: DataFrame, on: list[str], fits_broadcast: bool
) -> DataFrame:
    """Join requests to rows, using a broadcast or salted join to avoid skew on hot keys."""
    if fits_broadcast:
        return F.broadcast(asked).join(rows, on)
    return Groups.of(asked, on, _COST_PER_REQUEST).join(asked, rows)


def _filter_struct(names: Sequence[str], values: Sequence[str]) -> str:
    """Build a SQL struct of filters, where null means unset. Struct fields compare null-safely in joins."""
    return f"struct({', '.join(f'{value} AS {name}' for name, value in zip(names, values))})"


def _find_page_overlaps(
    queries_df: DataFrame, cells_df: DataFrame, leading_column: str
) -> DataFrame:
    """Return each query's page bounds within its listing, along with the sections that any page overlaps.

    Both row types have `rows_before`; only queries have a `question`. Each query is unioned in as an empty section
    sorted just before its `date_to`, so work per listing scales with sections plus queries, not their product.
    Rows with a null date are excluded from all pages.
    """
    dated_cells_df = cells_df.where("utc_date IS NOT NULL").select(
        *_LISTING_KEY, "utc_date", leading_column, "row_count"
    )
    query_markers_df = queries_df.withColumnRenamed("date_to", "utc_date").withColumn(
        "row_count", F.lit(0)
    )
    listing_window = Window.partitionBy(*_LISTING_KEY)
    queries_first = F.asc_nulls_last("question")
    # A section's cells tie in this ordering, so the first can represent the section without another aggregation.
    date_window = listing_window.orderBy(
        F.desc_nulls_first("utc_date"), queries_first, leading_column
    )
    window_columns = {
        "rows_before": F.sum("row_count").over(
            date_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - F.col("row_count"),
        "rows_through": F.sum("row_count").over(date_window),
        "opens_section": F.row_number().over(date_window) == F.rank().over(date_window),
    }
    # A section sorts after the pages that start at or before its last row. It is kept if any of them overlaps it.
    position_window = listing_window.orderBy(
        F.coalesce("first_place", "rows_through"), queries_first
    )
    return (
        dated_cells_df.unionByName(query_markers_df, allowMissingColumns=True)
        .withColumns(window_columns)
        .where("opens_section")
        .withColumn("first_place", F.expr("rows_before + page_offset + 1"))
        .withColumn("last_place", F.expr("rows_before + page_offset + page_limit"))
        .withColumn("reach", F.max("last_place").over(position_window))
        .where("reach > rows_before")
        .select(
            *_LISTING_KEY,
            "utc_date",
            leading_column,
            "rows_before",
            "question",
            "date_from",
            "first_place",
            "last_place",
        )
    )


def _parse_paging_param(
    column: str, default: int, min_value: int, max_value: int
) -> Column:
    parsed = f"try_cast(regexp_extract({column}, r'{LEADING_INTEGER}', 1) AS double)"
    return F.expr(
        f"cast(least(greatest(coalesce({parsed}, {default}), {min_value}), {max_value}) AS bigint)"
    )
