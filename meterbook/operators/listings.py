"""Paginated and single-day listings of stored rows."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterbook.functions.dates import matches_date_format
from meterbook.operators.filters import NO_FILTERS, Filters, filter_rows
from meterbook.operators.reports import filtered_count
from meterbook.plans.groups import Groups
from meterbook.plans.workspace import materialize
from meterbook.schema import COST, TableSpec

DEFAULT_PAGE_ROWS = 50
MAX_PAGE_ROWS = 500
LEADING_INTEGER = r"^[ \t-\r]*([+-]?[0-9]+)"
# Larger than any table's row count, but small enough that offset + limit cannot overflow.
MAX_OFFSET = 2**53

# Up to this offset, the skipped rows fit comfortably in one task's top-k heap.
_MAX_TOP_K = 10_000


@dataclass(frozen=True)
class Page:
    """Pagination parameters: skip `offset` rows and return up to `limit` rows."""

    limit: int = DEFAULT_PAGE_ROWS
    offset: int = 0

    def __post_init__(self):
        object.__setattr__(self, "limit", max(1, min(self.limit, MAX_PAGE_ROWS)))
        object.__setattr__(self, "offset", max(0, min(self.offset, MAX_OFFSET)))

    @classmethod
    def parse(cls, limit: str | None = None, offset: str | None = None) -> "Page":
        """Parse the leading integer of each parameter: '20rows' gives 20, and 'all' falls back to the default."""
        raw_params = {"limit": limit, "offset": offset}
        matches = {
            name: re.match(LEADING_INTEGER, text or "")
            for name, text in raw_params.items()
        }
        return cls(**{name: int(match[1]) for name, match in matches.items() if match})


FIRST_PAGE = Page()


def listing_order(spec: TableSpec) -> list[Column]:
    """Return a deterministic sort order for pagination: date descending, then the remaining key columns."""
    return [F.desc("utc_date"), *(F.asc(column) for column in spec.listing_order)]


def list_page(
    df: DataFrame,
    spec: TableSpec,
    filters: Filters = NO_FILTERS,
    page: Page = FIRST_PAGE,
) -> DataFrame:
    """Return one page of matching rows as stored, with each row's `row_no` and the `total` match count.

    A page past the end is empty; use `reports.filtered_count` to get the total in that case.
    """
    filtered_df = filter_rows(df, spec, filters)
    order = listing_order(spec)
    if page.offset <= _MAX_TOP_K:
        page_df = filtered_df.orderBy(*order).offset(page.offset).limit(page.limit)
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint")
        numbered_df = page_df.withColumn("row_no", row_number + page.offset)
    else:
        numbered_df = _deep_page(filtered_df, spec, page)
    total = filtered_count(df, spec, filters).scalar()
    return numbered_df.select("row_no", *spec.columns, total.alias("total"))


def cost_for_day(costs: DataFrame, day: str) -> DataFrame:
    """Return all cost rows for one day, sorted by model, with the `total` row count.

    Raises:
        ValueError: if `day` is not in YYYY-MM-DD format.
    """
    if not matches_date_format(day):
        raise ValueError(f"A day must be written YYYY-MM-DD, not {day!r}.")
    day_filter = Filters(date_from=day, date_to=day)
    total = filtered_count(costs, COST, day_filter).scalar()
    return (
        filter_rows(costs, COST, day_filter)
        .withColumn("total", total)
        .orderBy(*COST.listing_order)
    )


def _deep_page(filtered_df: DataFrame, spec: TableSpec, page: Page) -> DataFrame:
    """Fetch a page at a large offset, using daily row counts to number only the days that the page overlaps."""
    first_row = page.offset + 1
    last_row = page.offset + page.limit
    page_days_df = (
        filtered_df.groupBy("utc_date")
        .count()
        .withColumn("through", F.sum("count").over(Window.orderBy(F.desc("utc_date"))))
        .where(f"through >= {first_row} AND through - count < {last_row}")
        .selectExpr("utc_date", "through - count AS rows_before")
    )
    # Safe to broadcast: each day contributes at least one row to the page, so there are at most MAX_PAGE_ROWS days.
    candidates_df = materialize(
        filtered_df.join(F.broadcast(page_days_df), "utc_date"), "page-days"
    )
    day_groups = Groups.of(candidates_df, ["utc_date"])
    numbered_df = day_groups.with_running_sums(
        candidates_df, spec.listing_order, {"place": F.lit(1)}
    )
    return (
        numbered_df.withColumn("row_no", F.expr("rows_before + place"))
        .where(f"row_no BETWEEN {first_row} AND {last_row}")
        .orderBy("row_no")
    )
