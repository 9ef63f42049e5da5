"""Standard reports on the two stored tables. A missing store raises an error instead of returning an empty result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.jobs import publishing
from meterbook.operators import dashboard, listings, reports, request_queue
from meterbook.operators import filters as row_filters
from meterbook.operators.filters import NO_FILTERS, Filters
from meterbook.operators.listings import Page
from meterbook.plans.workspace import create_scratch_folder
from meterbook.queries.common import amounts, costs
from meterbook.schema import AMOUNT, COST, TABLES
from meterbook.sources.inputs import REPORT_REQUESTS
from meterbook.store.usage_store import UsageStore

# Default parameters. They include edge cases: a nonexistent date, a malformed date and blank values.
MAY_2026 = Filters(date_from="2026-05-01", date_to="2026-05-31")
MID_MONTH_RANGE = Filters(date_from="2026-01-15", date_to="2026-05-15")
CHAT_SPEND = Filters(
    date_from="2026-02-31",
    date_to="2026-05-31",
    user_id="",
    model="chat-base",
    currency="CNY",
)
PRODUCTION_CACHE_MISSES = Filters(
    date_from="2026-03-01",
    date_to="2026-4-30",
    model="",
    api_key_name="prod",
    type="input_cache_miss_tokens",
)
SECOND_PAGE = Page(limit=50, offset=50)
LARGEST_PAGE = Page(limit=500)


def usage_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-wide dashboard, flattened to one row per item. See `operators.dashboard` for the nested form."""
    return dashboard.flatten_dashboard(
        dashboard.build_dashboard(costs(spark, data_dir), amounts(spark, data_dir))
    )


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table."""
    return reports.row_counts(costs(spark, data_dir), amounts(spark, data_dir))


def overall_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates across both tables."""
    return reports.overall_date_range(costs(spark, data_dir), amounts(spark, data_dir))


def cost_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the cost table."""
    return reports.date_range(costs(spark, data_dir))


def cost_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct models in the cost table."""
    return reports.list_cost_models(costs(spark, data_dir))


def cost_by_currency(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return total spend per currency."""
    return reports.cost_by_currency(costs(spark, data_dir), filters)


def cost_summary_day(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return spend per day and currency, newest first."""
    return reports.cost_summary(costs(spark, data_dir), filters, group_by="day")


def cost_summary_month(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Spend per month and currency, newest first."""
    return reports.cost_summary(costs(spark, data_dir), filters, group_by="month")


def cost_for_day(
    spark: SparkSession, data_dir: str, day: str = "2026-05-06"
) -> DataFrame:
    """Return all cost rows for `day`, along with the row count."""
    return listings.cost_for_day(costs(spark, data_dir), day)


def cost_page(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = MAY_2026,
    page: Page = SECOND_PAGE,
) -> DataFrame:
    """Return one page of cost rows, newest first."""
    return listings.list_page(costs(spark, data_dir), COST, filters, page)


def amount_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct metric types in the amount table."""
    return reports.list_amount_types(amounts(spark, data_dir))


def amount_by_type(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return total usage per metric type."""
    return reports.amount_by_type(amounts(spark, data_dir), filters)


def cache_tokens_total(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return total cache-hit and cache-miss input tokens."""
    return reports.cache_tokens(amounts(spark, data_dir), filters)


def cache_tokens_day(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return cache-hit and cache-miss input tokens per day."""
    return reports.cache_tokens(amounts(spark, data_dir), filters, group_by="day")


def amount_page(
    spark: SparkSession,
    data_dir: str,
    filters: Filters = MAY_2026,
    page: Page = LARGEST_PAGE,
) -> DataFrame:
    """Return one page of usage rows, newest first. Credentials are returned as stored."""
    return listings.list_page(amounts(spark, data_dir), AMOUNT, filters, page)


def scan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all rows of both tables into a single schema, for export to another system."""
    return filter_date_range(spark, data_dir, NO_FILTERS)


def filter_date_range(
    spark: SparkSession, data_dir: str, filters: Filters = MID_MONTH_RANGE
) -> DataFrame:
    """Union the rows of both tables within a date range, filling missing columns with null."""
    store = UsageStore(spark, data_dir)
    cost_df, amount_df = (
        row_filters.filter_rows(store.read(spec), spec, filters).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in TABLES
    )
    return cost_df.unionByName(amount_df, allowMissingColumns=True)


def filter_cost(
    spark: SparkSession, data_dir: str, filters: Filters = CHAT_SPEND
) -> DataFrame:
    """Return all matching cost rows, without pagination."""
    return row_filters.filter_rows(costs(spark, data_dir), COST, filters)


def filter_amount(
    spark: SparkSession, data_dir: str, filters: Filters = PRODUCTION_CACHE_MISSES
) -> DataFrame:
    """Return all matching usage rows, without pagination."""
    return row_filters.filter_rows(amounts(spark, data_dir), AMOUNT, filters)


def filter_cache_types(
    spark: SparkSession, data_dir: str, filters: Filters = NO_FILTERS
) -> DataFrame:
    """Return all matching usage rows for the cache-hit and cache-miss metrics."""
    return row_filters.filter_cache_types(filter_amount(spark, data_dir, filters))


def filtered_count(
    spark: SparkSession, data_dir: str, filters: Filters = MAY_2026
) -> DataFrame:
    """Count the matching rows in each table, for pagination."""
    store = UsageStore(spark, data_dir)
    cost_count_df, amount_count_df = (
        reports.filtered_count(store.read(spec), spec, filters).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in TABLES
    )
    return cost_count_df.unionByName(amount_count_df)


def cost_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for all pending cost summary requests."""
    return request_queue.answer_cost_summaries(
        REPORT_REQUESTS.read(spark, data_dir), costs(spark, data_dir)
    )


def amount_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results for all pending usage-by-type and cache-token requests."""
    return request_queue.answer_amount_summaries(
        REPORT_REQUESTS.read(spark, data_dir), amounts(spark, data_dir)
    )


def cost_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages for all pending cost listing requests."""
    return request_queue.answer_listings(
        REPORT_REQUESTS.read(spark, data_dir), costs(spark, data_dir), COST
    )


def amount_page_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages for all pending usage listing requests."""
    return request_queue.answer_listings(
        REPORT_REQUESTS.read(spark, data_dir), amounts(spark, data_dir), AMOUNT
    )


def listing_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching rows for all pending listing and single-day requests."""
    requests_df = REPORT_REQUESTS.read(spark, data_dir)
    return request_queue.count_listing_matches(
        requests_df, costs(spark, data_dir), amounts(spark, data_dir)
    )


def account_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every account's dashboard as nested JSON, and return the output flattened to one row per item."""
    output_dir = f"{create_scratch_folder(spark, 'dashboards')}/json"
    return dashboard.flatten_dashboard(
        publishing.publish_account_dashboards(UsageStore(spark, data_dir), output_dir)
    )


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every account's monthly statements, and return their cost and usage line items."""
    return publishing.publish_monthly_statements(
        UsageStore(spark, data_dir), create_scratch_folder(spark, "statements")
    )
