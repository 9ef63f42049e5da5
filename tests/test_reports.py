"""Tests for the standard reports on a store imported from two small exports. All credentials are synthetic."""

import json

import pytest

from meterbook.errors import MissingStoreError
from meterbook.jobs.imports import import_downloads
from meterbook.jobs.publishing import (
    publish_account_dashboards,
    publish_monthly_statements,
)
from meterbook.operators import dashboard, listings
from meterbook.operators.filters import NO_FILTERS, Filters, filter_date_range
from meterbook.operators.listings import Page
from meterbook.queries import reports
from meterbook.schema import AMOUNT, CACHE_HIT, CACHE_MISS, COST
from meterbook.store.usage_store import UsageStore
from tests.support import (
    AMOUNT_HEADER,
    COST_HEADER,
    make_archive,
    assert_rows,
    make_downloads,
    collect_rows,
)

FIRST_COSTS = f"""{COST_HEADER}
u1,2026-04-30,model-a,paid,1.50,CNY
u1,2026-05-06,model-a,paid,2.00,CNY
u1,2026-05-06,model-a,granted,0.25,CNY
u1,2026-05-06,model-b,paid,4.00,CNY
u2,2026-05-06,model-a,paid,0.75,USD
u2,2026-05-07,model-b,paid,,USD
u1,2026-05-06,model-a,paid,2.50,CNY
"""
FIRST_AMOUNTS = f"""{AMOUNT_HEADER}
u1,2026-05-06,model-a,prod,key-1,input_cache_hit_tokens,0.0000005,1000
u1,2026-05-06,model-a,prod,key-1,input_cache_miss_tokens,0.000002,400
u1,2026-05-06,model-a,prod,key-1,output_tokens,0.000008,250
u1,2026-05-06,model-a,prod,key-1,request_count,,
u2,2026-05-08,model-c,,,input_cache_hit_tokens,0.0000005,60
u1,2026-05-06,model-a,prod,key-2,input_cache_hit_tokens,0.0000005,1200
"""
CORRECTION = """utc_date,user_id,model,wallet_type,currency,cost
2026-05-06,u1,model-b,paid,USD,3.00
"""


@pytest.fixture(scope="module")
def billed(spark, tmp_path_factory) -> UsageStore:
    store = UsageStore(spark, str(tmp_path_factory.mktemp("store")))
    first_export = make_archive(
        ("cost-1.csv", FIRST_COSTS), ("amount-1.csv", FIRST_AMOUNTS)
    )
    import_downloads(
        store,
        make_downloads(spark, ("first.zip", first_export), ("cost-2.csv", CORRECTION)),
    )
    return store


@pytest.fixture
def ask(spark, billed):
    return lambda query, *args: collect_rows(query(spark, billed.location, *args))


def test_overview_reports(ask):
    assert ask(reports.store_row_counts) == [(6, 5)]
    assert ask(reports.cost_date_range) == [("2026-04-30", "2026-05-07")]
    assert ask(reports.overall_date_range) == [("2026-04-30", "2026-05-08")]
    assert ask(reports.cost_models) == [("model-a",), ("model-b",)]
    assert ask(reports.amount_types) == [
        (CACHE_HIT,),
        (CACHE_MISS,),
        ("output_tokens",),
        ("request_count",),
    ]


def test_cost_summaries_are_sorted_by_period_descending(ask):
    assert ask(reports.cost_summary_day) == [
        ("2026-05-07", "USD", 0),
        ("2026-05-06", "CNY", 2.75),
        ("2026-05-06", "USD", 3.75),
        ("2026-04-30", "CNY", 1.5),
    ]
    assert ask(reports.cost_summary_month) == [
        ("2026-05", "CNY", 2.75),
        ("2026-05", "USD", 3.75),
        ("2026-04", "CNY", 1.5),
    ]


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (Filters(date_from="2026-05-07"), [("2026-05", "USD", 0)]),
        (
            Filters(date_from="2026-5-7", date_to="2026-04-31"),
            [("2026-04", "CNY", 1.5)],
        ),
        (Filters(date_from="2026-05-07", date_to="2026-05-06"), []),
        (
            Filters(user_id="u1", model="model-b", currency="", type="ignored"),
            [("2026-05", "USD", 3)],
        ),
        (Filters(currency="usd"), []),
        (Filters(model="' OR ''='"), []),
    ],
)
def test_filters_apply_before_monthly_aggregation(ask, filters, expected):
    assert ask(reports.cost_summary_month, filters) == expected


def test_usage_summaries(ask):
    totals_by_type = [
        (CACHE_HIT, 1260),
        (CACHE_MISS, 400),
        ("output_tokens", 250),
        ("request_count", 0),
    ]
    assert ask(reports.amount_by_type) == totals_by_type
    assert ask(
        reports.amount_by_type, Filters(api_key_name="prod", type=CACHE_HIT)
    ) == [(CACHE_HIT, 1200)]
    assert sorted(ask(reports.cache_tokens_total)) == totals_by_type[:2]
    assert ask(reports.cache_tokens_total, Filters(type="output_tokens")) == []
    assert ask(reports.cache_tokens_day) == [
        ("2026-05-08", CACHE_HIT, 60),
        ("2026-05-06", CACHE_HIT, 1200),
        ("2026-05-06", CACHE_MISS, 400),
    ]


def test_cost_for_day_filters_by_date_and_validates_format(ask):
    assert [(row[2], row[-1]) for row in ask(reports.cost_for_day)] == [
        ("model-a", 4)
    ] * 3 + [("model-b", 4)]
    assert ask(reports.cost_for_day, "2026-02-31") == []
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        ask(reports.cost_for_day, "2026-5-6")


def test_concatenated_pages_equal_full_listing(ask):
    pages = [
        ask(reports.cost_page, NO_FILTERS, Page(limit=4, offset=offset))
        for offset in (0, 4, 8)
    ]
    assert [len(page) for page in pages] == [4, 2, 0]
    assert pages[0] + pages[1] == ask(reports.cost_page, NO_FILTERS, Page())
    assert pages[0][1] == (
        2,
        "u1",
        "2026-05-06",
        "model-a",
        "granted",
        "0.25",
        "CNY",
        6,
    )


@pytest.mark.parametrize(
    ("typed", "limit", "offset"),
    [
        (None, 50, 0),
        ("all", 50, 0),
        ("0", 1, 0),
        ("-3", 1, 0),
        (" +10abc", 10, 10),
        ("9999", 500, 9999),
    ],
)
def test_parses_and_clamps_pagination_parameters(typed, limit, offset):
    page = Page.parse(typed, typed)
    assert (page.limit, page.offset) == (limit, offset)


@pytest.mark.parametrize("offset", [10_000, 10_001, 19_990, 29_990, 10**30])
def test_pagination_with_large_offsets(spark, any_group_size, offset):
    df = spark.range(30_000).selectExpr(
        "lpad(id, 5, '0') AS user_id",
        "concat('2026-05-0', 9 - id div 10000) AS utc_date",
        *(f"'' AS {column}" for column in COST.columns[2:]),
    )
    page = listings.list_page(df, COST, page=Page(20, offset)).select(
        "row_no", "user_id", "total"
    )
    assert collect_rows(page) == [
        (n + 1, f"{n:05}", 30_000) for n in range(30_000)[offset : offset + 20]
    ]


@pytest.mark.parametrize(
    "bounds", [("2026-05-01", "2026-05-31"), ("2026-05-07", None), (None, "2026-04-20")]
)
def test_partition_pruning_preserves_rows_with_malformed_dates(
    spark, store, awkward_dir, bounds
):
    unpartitioned_df = UsageStore(spark, awkward_dir).read(COST)
    store.create(COST, unpartitioned_df)
    partitioned_df = filter_date_range(store.read(COST), *bounds).select(*COST.columns)
    assert_rows(
        partitioned_df, collect_rows(filter_date_range(unpartitioned_df, *bounds))
    )


def test_builds_nested_dashboard(billed):
    result = (
        dashboard.build_dashboard(billed.read(COST), billed.read(AMOUNT))
        .first()
        .asDict(recursive=True)
    )
    cache_totals = [
        {"type": CACHE_HIT, "total_amount": 1260},
        {"type": CACHE_MISS, "total_amount": 400},
    ]
    other_totals = [
        {"type": "output_tokens", "total_amount": 250},
        {"type": "request_count", "total_amount": 0},
    ]
    assert result == {
        "date_range": {"min_date": "2026-04-30", "max_date": "2026-05-08"},
        "total_cost_by_currency": [
            {"currency": "CNY", "total": 4.25},
            {"currency": "USD", "total": 3.75},
        ],
        "amount_by_type": cache_totals + other_totals,
        "cache_tokens": cache_totals,
        "row_counts": {"usage_cost": 6, "usage_amount": 5},
    }


def test_publishes_account_dashboards_as_json_lines(billed, tmp_path):
    publish_account_dashboards(billed, str(tmp_path / "out"))
    lines = [
        line
        for file in tmp_path.glob("out/*.json")
        for line in file.read_text().splitlines()
    ]
    assert {
        record["user_id"]: record["row_counts"] for record in map(json.loads, lines)
    } == {
        "u1": {"usage_cost": 4, "usage_amount": 4},
        "u2": {"usage_cost": 2, "usage_amount": 1},
    }


def test_republishing_month_overwrites_only_its_partition(spark, billed, tmp_path):
    def list_partition_files() -> dict[str, set[str]]:
        return {
            partition.name: {file.name for file in partition.iterdir()}
            for partition in tmp_path.rglob("period=*")
        }

    statements_df = publish_monthly_statements(billed, str(tmp_path))
    files_before = list_partition_files()
    columns = statements_df.columns
    expected_rows = collect_rows(statements_df)
    assert_rows(
        publish_monthly_statements(billed, str(tmp_path), month="2026-05"),
        expected_rows,
    )
    assert_rows(spark.read.parquet(str(tmp_path)).select(*columns), expected_rows)
    assert sorted(partition.name for partition in tmp_path.rglob("period=*")) == [
        "period=2026-04",
        "period=2026-05",
    ]
    assert [
        list_partition_files()[partition] == files_before[partition]
        for partition in sorted(files_before)
    ] == [True, False]


def test_missing_store_raises_error(spark, tmp_path):
    with pytest.raises(MissingStoreError):
        reports.usage_dashboard(spark, str(tmp_path))
