"""Tests for physical plan properties that determine query scalability."""

import re

import pytest

from meterbook.operators.filters import Filters
from meterbook.operators.records import latest_records, normalize, with_origin
from meterbook.queries import insights, reports
from meterbook.schema import COST
from meterbook.sources.archives import damaged_archives, expand_archives
from meterbook.sources.inputs import COST_RECORDS, EXPORT_FILES
from meterbook.store.usage_store import UsageStore
from tests.support import get_query_plan, sample_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_dir("sf0.001")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_query_plan(
        reports.amount_by_type(
            spark, data_dir, Filters(date_from="2026-05-01", model="m")
        )
    )
    assert (
        "GreaterThanOrEqual(utc_date,2026-05-01)" in plan and "EqualTo(model,m)" in plan
    )
    assert (
        "ReadSchema: struct<utc_date:string,model:string,type:string,amount:string>"
        in plan
    )


def test_date_filters_prune_month_partitions_with_merge_on_read(
    spark, tmp_path, data_dir
):
    store = UsageStore.seeded_from(spark, str(tmp_path), data_dir)
    store.create(COST, store.read(COST))
    store.upsert(
        COST,
        with_origin(normalize(COST_RECORDS.read(spark, data_dir), COST)),
        rewrite=False,
    )
    plan = get_query_plan(
        reports.cost_summary_day(
            spark, store.location, Filters("2026-05-03", "2026-05-09")
        )
    )
    assert (
        plan.count("ReadSchema")
        == len(re.findall(r"PartitionFilters: .*utc_month#\d+ >= 2026-05\)", plan))
        > 0
    )


def test_dashboard_scans_each_table_once(spark, data_dir):
    assert (
        get_query_plan(reports.usage_dashboard(spark, data_dir)).count("ReadSchema")
        == 2
    )


def test_pagination_uses_top_k_instead_of_global_sort(spark, data_dir):
    plan = get_query_plan(reports.amount_page(spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, data_dir):
    for result in (
        latest_records(COST_RECORDS.read(spark, data_dir), COST),
        insights.top_spenders(spark, data_dir),
        insights.approx_heavy_accounts(spark, data_dir),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(result))


@pytest.mark.parametrize("step", [expand_archives, damaged_archives])
def test_archives_are_validated_and_unpacked_without_shuffle(spark, data_dir, step):
    assert "Exchange" not in get_query_plan(step(EXPORT_FILES.read(spark, data_dir)))


@pytest.mark.parametrize(
    "query", [insights.balance_runway, insights.spend_with_closing_balance]
)
def test_each_json_response_is_parsed_once(spark, data_dir, query):
    assert get_query_plan(query(spark, data_dir)).count("from_json(") == 1
