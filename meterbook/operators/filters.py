"""The optional filters that every report accepts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.dates import matches_date_format, try_parse_date
from meterbook.schema import CACHE_TYPES, TOKEN_TYPE_SUFFIX, TableSpec
from meterbook.store.table import MONTH_COLUMN, OTHER_MONTH

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Filters:
    """Row filters, combined with AND. None and '' both disable a filter.

    Date bounds are inclusive and compared as strings; a bound not in YYYY-MM-DD format is ignored. The
    other values must match exactly, and each table ignores filters on columns it does not have.
    """

    date_from: str | None = None
    date_to: str | None = None
    user_id: str | None = None
    model: str | None = None
    currency: str | None = None
    api_key_name: str | None = None
    type: str | None = None


NO_FILTERS = Filters()


def filter_rows(df: DataFrame, spec: TableSpec, filters: Filters) -> DataFrame:
    """Apply `filters` to a table and select its public columns."""
    df = filter_date_range(df, filters.date_from, filters.date_to)
    for column in spec.filters:
        if value := getattr(filters, column):
            df = df.where(F.col(column) == value)
    return df.selectExpr(*spec.columns)


def filter_date_range(
    df: DataFrame, date_from: str | None, date_to: str | None
) -> DataFrame:
    """Keep rows within the date bounds. On a stored table, month partitions outside them are pruned."""
    day = F.col("utc_date")
    month = F.col(MONTH_COLUMN)
    conditions = []
    if _is_valid_bound(date_from):
        conditions.append((day >= date_from, month >= date_from[:7]))
    if _is_valid_bound(date_to):
        conditions.append((day <= date_to, month <= date_to[:7]))
    for date_filter, partition_filter in conditions:
        df = df.where(date_filter)
        if MONTH_COLUMN in df.columns:
            df = df.where(partition_filter | (month == OTHER_MONTH))
    return df


def filter_cache_types(amounts: DataFrame) -> DataFrame:
    """Keep rows that count cache-hit or cache-miss input tokens."""
    return amounts.where(F.col("type").isin(*CACHE_TYPES))


def filter_token_types(amounts: DataFrame) -> DataFrame:
    """Keep rows that count tokens of any kind, as opposed to requests or images."""
    return amounts.where(F.col("type").endswith(TOKEN_TYPE_SUFFIX))


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows whose `utc_date` is a valid YYYY-MM-DD date, and add the parsed date as `day`."""
    return df.where(try_parse_date().isNotNull()).withColumn(
        "day", F.expr("try_cast(utc_date AS date)")
    )


def _is_valid_bound(bound: str | None) -> bool:
    if bound and not matches_date_format(bound):
        logger.warning(
            "Ignoring the date bound %r, which is not written YYYY-MM-DD.", bound
        )
    return matches_date_format(bound)
