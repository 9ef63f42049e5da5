"""Test that streaming results are independent of arrival order, batching, restarts and failures."""

import os
import time
from pathlib import Path

import pytest

from meterbook.models import key_misuse
from meterbook.queries import streams
from meterbook.queries.definitions import build_query_sql
from meterbook.schema import AMOUNT, COST
from meterbook.sources.inputs import (
    AMOUNT_RECORDS,
    BALANCE_RESPONSES,
    COST_RECORDS,
    EXPORT_FILES,
)
from meterbook.store.table import VersionedTable
from meterbook.store.usage_store import UsageStore
from meterbook.streaming.balances import BalanceOutages, LatestBalances
from meterbook.streaming.ingest import DownloadImport, RecordUpsert
from meterbook.streaming.misuse import KeyMisuseAlarms
from meterbook.streaming.monitoring import CostUsagePairing, IngestVolume
from meterbook.streaming.spend import BudgetAlerts, LiveCostSummary
from tests.support import (
    COST_HEADER,
    assert_matches_sql,
    assert_rows,
    at,
    read_table,
    collect_rows,
    sample_dir,
    write_table,
)

JOBS = {
    "stream_upsert_amount": (
        lambda spark, path: RecordUpsert(UsageStore(spark, path), AMOUNT),
        [AMOUNT_RECORDS],
    ),
    "stream_cost_summary": (
        lambda spark, path: LiveCostSummary(UsageStore(spark, path)),
        [COST_RECORDS],
    ),
    "stream_budget_alerts": (BudgetAlerts, [COST_RECORDS]),
    "stream_ingest_volume": (IngestVolume, [AMOUNT_RECORDS]),
    "stream_pair_cost_and_usage": (CostUsagePairing, [COST_RECORDS, AMOUNT_RECORDS]),
    "stream_latest_balance": (LatestBalances, [BALANCE_RESPONSES]),
    "stream_balance_outages": (BalanceOutages, [BALANCE_RESPONSES]),
}


def test_incomplete_records_are_quarantined_exactly_once(spark, store, tmp_path, crash):
    rows = [
        (record_id, 1, at(), "u1", day, "m", "k", None, "t", "", "1")
        for record_id, day in ((1, "d"), (2, None))
    ]
    write_table(tmp_path, "amount_records", rows)
    job = RecordUpsert(store, AMOUNT)
    crash(2, lambda: job.drain(AMOUNT_RECORDS.stream(spark, str(tmp_path))))
    assert job.drain(AMOUNT_RECORDS.stream(spark, str(tmp_path))).count() == 1
    assert_rows(
        job.set_aside.read().select("record_id", "missing_field"), [(2, "utc_date")]
    )


def test_job_with_new_checkpoint_is_not_treated_as_replay(spark, store):
    for day in ("d1", "d2"):
        data_dir = Path(store.location, day)
        content = f"{COST_HEADER}\nu1,{day},m,paid,1,CNY".encode()
        write_table(data_dir, "export_files", [(1, "u1", "cost-1.csv", at(), content)])
        job = DownloadImport(store)
        job.name = f"import_of_{day}"
        job.drain(EXPORT_FILES.stream(spark, str(data_dir)))
    assert_rows(store.read(COST).select("utc_date"), [("d1",), ("d2",)])


def test_alert_is_retracted_by_late_arriving_refund_but_not_by_newer_correction(
    spark, tmp_path
):
    def ingest_and_get_alerts(
        record_id: int, hours: int, wallet: str, cost: str
    ) -> list[tuple]:
        write_table(
            tmp_path,
            "cost_records",
            [(record_id, 1, at(hours), "u1", "2026-05-06", "m", wallet, cost, "CNY")],
        )
        alerts = BudgetAlerts(spark, str(tmp_path), budgets=[10]).drain(
            COST_RECORDS.stream(spark, str(tmp_path))
        )
        return collect_rows(alerts.select("reached_at", "spend"))

    assert ingest_and_get_alerts(1, 5, "paid", "12") == [(at(5), 12)]
    assert ingest_and_get_alerts(2, 9, "paid", "1") == [(at(5), 12)]
    assert ingest_and_get_alerts(3, 2, "refund", "-3") == []


def test_late_arriving_responses_extend_and_split_outage(spark, tmp_path):
    def ingest_and_get_outages(*responses: tuple[int, str]) -> list[tuple]:
        rows = [
            (hours, "u1", at(hours), 200, f'{{"is_available":{flag}}}')
            for hours, flag in responses
        ]
        write_table(tmp_path, "balance_responses", rows)
        outages = BalanceOutages(spark, str(tmp_path)).drain(
            BALANCE_RESPONSES.stream(spark, str(tmp_path))
        )
        return sorted(
            collect_rows(outages.select("started_at", "ended_at", "response_count"))
        )

    assert ingest_and_get_outages((3, "false"), (7, "false"), (9, "true")) == [
        (at(3), at(9), 2)
    ]
    assert ingest_and_get_outages((1, "false")) == [(at(1), at(9), 3)]
    assert ingest_and_get_outages((5, "true"), (7, "false")) == [
        (at(1), at(5), 2),
        (at(7), at(9), 1),
    ]
    assert ingest_and_get_outages((11, "false")) == [
        (at(1), at(5), 2),
        (at(7), at(9), 1),
        (at(11), None, 1),
    ]


@pytest.mark.parametrize("name", ["stream_budget_alerts", "stream_balance_outages"])
def test_in_order_batches_do_not_read_history(
    spark, awkward_dir, tmp_path, monkeypatch, crash, name
):
    make_job, (table,) = JOBS[name]
    job = make_job(spark, str(tmp_path))
    rows = read_table(awkward_dir, table.name)
    times = sorted({row[2] for row in rows})
    original_rows_of = VersionedTable._rows_of
    read_paths = []

    def spy_rows_of(self, *args):
        read_paths.append(self.path)
        return original_rows_of(self, *args)

    def run_stream():
        return job.drain(table.stream(spark, str(tmp_path)))

    monkeypatch.setattr(VersionedTable, "_rows_of", spy_rows_of)
    for batch in range(4):
        write_table(
            tmp_path,
            table.name,
            [row for row in rows if times.index(row[2]) * 4 // len(times) == batch],
        )
        if batch == 3:
            assert read_paths and job.history.path not in read_paths
        if batch >= 2:
            crash(batch, run_stream)
        result_df = run_stream()
    assert_matches_sql(result_df, build_query_sql(name), awkward_dir)


def test_streaming_misuse_scores_match_batch_scores(
    spark, awkward_dir, tmp_path, crash
):
    store = UsageStore.seeded_from(spark, str(tmp_path), awkward_dir)
    global_baseline = key_misuse.baseline(key_misuse.key_days(store.read(AMOUNT)))
    records = read_table(awkward_dir, AMOUNT_RECORDS.name)

    def run_stream():
        return KeyMisuseAlarms(store).drain(AMOUNT_RECORDS.stream(spark, str(tmp_path)))

    for offset, failing_write in ((1, 2), (0, 3)):
        write_table(tmp_path, AMOUNT_RECORDS.name, records[offset::2])
        crash(failing_write, run_stream)
        result_df = run_stream()

    streamed_key_days = {
        (row[3], row[6] or "", row[4]) for row in records if None not in row[3:6]
    }
    batch_scores_df = key_misuse.score_key_days(
        key_misuse.key_days(store.read(AMOUNT)), global_baseline
    )
    expected = collect_rows(
        batch_scores_df.selectExpr(
            *key_misuse.KEY_DAY, "requests", "score", "score > 3"
        )
    )
    assert_rows(result_df, [row for row in expected if row[:3] in streamed_key_days])


def test_misuse_alarms_have_high_recall_and_low_alarm_rate(spark):
    result = streams.stream_key_misuse(spark, sample_dir("sf0.1")).toPandas()
    assert result.confirmed.sum() >= 100 and result.score.notna().all()
    assert result.alarm[result.confirmed].mean() >= 0.75 and result.alarm.mean() <= 0.05
