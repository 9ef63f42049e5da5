"""Test that the withdrawn-row audit shuffles only rows that can affect its result. All accounts are synthetic."""

import random
import re

import pytest

from meterbook.analytics import corrections
from meterbook.plans.groups import HOT_GROUP_ROWS
from meterbook.schema import COST
from tests.support import (
    assert_rows,
    at,
    make_df,
    get_query_plan,
    parse_iso_date,
    settings,
)


def make_cost_row(user_id, day, cost="1", model="m"):
    return (user_id, f"2026-05-{day:02}", model, "paid", cost, "USD")


def run_withdrawn_row_audit(spark, files, stored_rows=()):
    """Run the audit on `files`, given as (file_id, download hour, rows) tuples, and `stored_rows`."""
    file_rows = [
        (file_id, at(hour), *row) for file_id, hour, rows in files for row in rows
    ]
    records_df = make_df(
        spark,
        "cost_records",
        [(record_id, *row) for record_id, row in enumerate(file_rows)],
    )
    return corrections.mark_withdrawn_rows(
        records_df, make_df(spark, COST.name, stored_rows), COST
    )


@pytest.fixture
def joined(monkeypatch):
    """Spy on `skew_join` to capture the DataFrames joined to each month's latest file."""
    captured_dfs = []
    original_join = corrections.skew_join
    monkeypatch.setattr(
        corrections,
        "skew_join",
        lambda df, *args: captured_dfs.append(df) or original_join(df, *args),
    )
    return captured_dfs


def test_superseded_rows_and_months_without_records_are_not_shuffled(spark, joined):
    cumulative_files = [
        (
            day,
            day,
            [
                make_cost_row("u1", usage_day, str(day))
                for usage_day in range(1, day + 1)
            ],
        )
        for day in range(1, 32)
    ]
    stored_rows = [
        make_cost_row("u1", 1),
        make_cost_row("u1", 1, "7", "old"),
        *(make_cost_row(f"u{i}", 1) for i in range(2, 50)),
    ]
    result_df = run_withdrawn_row_audit(spark, cumulative_files, stored_rows)
    assert [df.count() for df in joined] == [32]
    assert_rows(
        result_df.groupBy("cost", "is_withdrawn").count(),
        [("31", False, 31), ("7", True, 1)],
    )


def test_only_skewed_account_rows_are_reshuffled(spark, joined):
    large_file = (1, 0, [make_cost_row("large", day) for day in range(1, 32)])
    with settings(
        spark, {HOT_GROUP_ROWS: 20, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        result_df = run_withdrawn_row_audit(
            spark, [large_file, (2, 0, [make_cost_row("small", 1)])]
        )
        assert (
            len(
                re.findall(
                    r"hashpartitioning\(user_id#\d+, utc_date",
                    get_query_plan(result_df),
                )
            )
            == 1
        )
        assert [df.count() for df in joined] == [1, 31] and result_df.count() == 32


def test_keeps_latest_record_per_key_even_from_older_file(spark):
    files = [
        (2, 0, [make_cost_row("u1", 1, "lost")]),
        (1, 0, [make_cost_row("u1", 1, "won")]),
        (2, 1, [make_cost_row("u1", 2, "new")]),
    ]
    result_df = run_withdrawn_row_audit(spark, files).select(
        "cost", "latest_file_id", "is_withdrawn"
    )
    assert_rows(result_df, [("won", 2, False), ("new", 2, False)])


@pytest.mark.parametrize("sieve_errs", [False, True])
def test_matches_reference_implementation_with_nulls_ties_and_duplicates(
    spark, monkeypatch, sieve_errs
):
    rng = random.Random(1)

    def make_random_row():
        user_id = rng.choice([None, "", *(f"u{i}" for i in range(40))])
        day = rng.choice(
            ["2026-05-01", "2026-05-02", "2026-05-31", "2026-06-01", "2026-02-30"]
        )
        return (
            user_id,
            day,
            rng.choice(["m", ""]),
            "paid",
            str(rng.randrange(99)),
            rng.choice(["USD", "CNY"]),
        )

    def recency_key(version):
        return version[2] or at(-1), version[0], version[7:]

    origins = [
        (i, rng.choice([None, 1, 2, 3]), rng.choice([None, at(0), at(1), at(2)]))
        for i in range(400)
    ]
    records = [
        (*origin, *values)
        for origin in origins
        if (values := make_random_row())[0] is not None
    ]
    records += records[:50]
    stored_rows = [make_random_row() for _ in range(200)] + [
        ("u1", "2026-05-01", None, None, None, None)
    ] * 2

    valid_records = sorted(
        (record for record in records if parse_iso_date(record[4])), key=recency_key
    )
    latest_file_ids = {
        (record[3], record[4][:7]): record[1] for record in valid_records
    }
    versions_by_key = {}
    for version in [
        *valid_records,
        *(
            (-1, None, None, *values)
            for values in stored_rows
            if parse_iso_date(values[1])
        ),
    ]:
        versions_by_key.setdefault(version[3:7], []).append(version)
    expected = [
        (
            *max(versions, key=recency_key)[3:],
            user_month[1],
            latest_file_ids[user_month],
            all(row[1] != latest_file_ids[user_month] for row in versions),
        )
        for key, versions in versions_by_key.items()
        if (user_month := (key[0], key[1][:7])) in latest_file_ids
    ]

    if sieve_errs:
        original_mark_likely = corrections.mark_likely

        def mark_with_false_positives(df, other_df, on, name):
            marked_df = original_mark_likely(df, other_df, on, name)
            return marked_df.selectExpr(
                *df.columns, f"{name} OR hash({', '.join(on)}) % 3 = 0 AS {name}"
            )

        monkeypatch.setattr(corrections, "mark_likely", mark_with_false_positives)
    input_dfs = make_df(spark, "cost_records", records), make_df(
        spark, COST.name, stored_rows
    )
    assert_rows(corrections.mark_withdrawn_rows(*input_dfs, COST), expected)
