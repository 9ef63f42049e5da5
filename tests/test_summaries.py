import random

from pyspark.sql import functions as F

from meterbook.functions.dates import period_of
from meterbook.functions.numbers import sum_numeric_text
from meterbook.jobs.summaries import SpendSummary
from meterbook.operators.records import normalize, with_origin
from meterbook.schema import COST
from tests import awkward_data
from tests.support import assert_rows, at, make_df, collect_rows


def make_normalized_records(store, records):
    return with_origin(normalize(make_df(store.spark, "cost_records", records), COST))


def load(store, records, rewrite=False):
    store.upsert(COST, make_normalized_records(store, records), rewrite)


def assert_matches_full_rebuild(summary, store):
    expected = (
        store.read(COST)
        .groupBy("user_id", period_of(), "currency")
        .agg(F.count("*"), sum_numeric_text("cost"))
    )
    assert_rows(summary.read(), collect_rows(expected))


def test_incremental_refresh_matches_full_rebuild(store):
    records = awkward_data.records(random.Random(8), COST, 600)
    summary = SpendSummary.per_account_and_month(store)
    for batch, rewrite in (
        (records[:100], False),
        (records[100:103], True),
        (records[103:400], False),
    ):
        load(store, batch, rewrite)
        summary.refresh(after=make_normalized_records(store, batch))
        assert_matches_full_rebuild(summary, store)
    load(store, records[400:500])
    store.table(COST).compact()
    load(store, records[500:])
    summary.refresh()
    assert_matches_full_rebuild(summary, store)


def test_applying_pending_batch_is_idempotent(store):
    records = awkward_data.records(random.Random(9), COST, 400)
    summary = SpendSummary.per_account_and_month(store)
    load(store, records[200:300])
    for batch_id, batch in (("older", records[:200]), ("newer", records[300:])):
        for _ in range(2):
            summary.anticipate(make_normalized_records(store, batch), batch_id)
        load(store, batch)
    assert_matches_full_rebuild(summary, store)


def test_refresh_returns_inserted_deleted_and_updated_groups(store):
    def make_record(
        record_id: int, user_id: str, cost: str, currency: str = "CNY"
    ) -> tuple:
        return record_id, 1, at(), user_id, "2026-05-06", "m", "paid", cost, currency

    summary = SpendSummary.per_account_and_month(store)
    load(
        store,
        [
            make_record(1, "moves", "1"),
            make_record(2, "converts", "0"),
            make_record(3, "stays", "1"),
        ],
    )
    summary.refresh()
    load(
        store,
        [
            make_record(4, "moves", "2"),
            make_record(5, "converts", "0", "USD"),
            make_record(6, "stays", "1.0000000001"),
        ],
    )
    assert_rows(
        summary.refresh().drop("period"),
        [
            ("moves", "CNY", 1.0, 2.0),
            ("converts", "CNY", 0.0, None),
            ("converts", "USD", None, 0.0),
        ],
    )
    assert summary.refresh().isEmpty()
    assert summary.read().count() == 3
