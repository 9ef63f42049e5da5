"""Dashboard aggregates: date range, spend by currency, usage by type, cache tokens and row counts.

All five sections are aggregated in a single scan of each table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.functions.numbers import exact_sum, sum_numeric_text
from meterbook.schema import AMOUNT, CACHE_TYPES, COST, TableSpec

_SECTIONS = (
    "date_range",
    "total_cost_by_currency",
    "amount_by_type",
    "cache_tokens",
    "row_counts",
)


def build_dashboard(
    costs: DataFrame, amounts: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return one nested record for the whole store, even if it is empty, or one for each `per` group."""
    unit_totals = _aggregate_by_unit(costs, COST, per).unionByName(
        _aggregate_by_unit(amounts, AMOUNT, per)
    )
    is_cost = f"kind = '{COST.kind}'"
    aggregated = unit_totals.groupBy(*per).agg(
        F.expr(
            "struct(min(min_date) AS min_date, max(max_date) AS max_date) AS date_range"
        ),
        F.expr(
            f"""sort_array(collect_list(struct(unit AS currency, total)) FILTER (WHERE {is_cost}))
                AS total_cost_by_currency"""
        ),
        F.expr(
            f"""sort_array(collect_list(struct(unit AS type, total AS total_amount)) FILTER (WHERE NOT {is_cost}))
                AS amount_by_type"""
        ),
        F.expr(
            f"""struct(coalesce(sum(if({is_cost}, row_count, 0)), 0) AS {COST.name},
                       coalesce(sum(if({is_cost}, 0, row_count)), 0) AS {AMOUNT.name}) AS row_counts"""
        ),
    )
    cache_totals = F.filter(
        "amount_by_type", lambda item: item["type"].isin(*CACHE_TYPES)
    )
    return aggregated.withColumn("cache_tokens", cache_totals).select(*per, *_SECTIONS)


def flatten_dashboard(dashboard: DataFrame) -> DataFrame:
    """Flatten nested dashboards into (section, item, text_value, number_value) rows for tabular tools."""
    group_columns = [column for column in dashboard.columns if column not in _SECTIONS]
    scalar_items = [
        *(
            _item_struct("date_range", f"'{bound}'", text=f"date_range.{bound}")
            for bound in ("min_date", "max_date")
        ),
        *(
            _item_struct("row_counts", f"'{name}'", number=f"row_counts.{name}")
            for name in (COST.name, AMOUNT.name)
        ),
    ]
    array_items = [
        f"transform({section}, line -> {_item_struct(section, f'line.{item}', number=f'line.{number}')})"
        for section, item, number in (
            ("total_cost_by_currency", "currency", "total"),
            ("amount_by_type", "type", "total_amount"),
            ("cache_tokens", "type", "total_amount"),
        )
    ]
    return dashboard.selectExpr(
        *group_columns,
        f"inline(concat(array({', '.join(scalar_items)}), {', '.join(array_items)}))",
    )


def _aggregate_by_unit(df: DataFrame, spec: TableSpec, per: Sequence[str]) -> DataFrame:
    df = df.withColumns({"kind": F.lit(spec.kind), "unit": F.col(spec.unit)})
    sums = sum_numeric_text(spec.measure).alias("total"), F.count("*").alias(
        "row_count"
    )
    if not per:
        # min() on a string column forces a sort aggregate, so hash-aggregate the whole store by day first.
        df = df.groupBy("kind", "unit", "utc_date").agg(*sums)
        sums = exact_sum("total").alias("total"), F.sum("row_count").alias("row_count")
    date_range = F.min("utc_date").alias("min_date"), F.max("utc_date").alias(
        "max_date"
    )
    return df.groupBy(*per, "kind", "unit").agg(*sums, *date_range)


def _item_struct(
    section: str, item: str, text: str = "NULL", number: str = "NULL"
) -> str:
    return (
        f"named_struct('section', '{section}', 'item', {item}, "
        f"'text_value', cast({text} AS string), 'number_value', cast({number} AS double))"
    )
