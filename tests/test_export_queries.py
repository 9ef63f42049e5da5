"""Tests that queries on raw downloads match the row-by-row reference importer on sample and edge-case data."""

import hashlib
import re
from collections import defaultdict

import pytest

from meterbook.queries import imports, insights
from meterbook.schema import AMOUNT, COST, TABLES
from tests import row_by_row
from tests.support import assert_rows, parse_leading_number, read_table, sample_dir


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


@pytest.fixture(scope="module")
def downloads(data_dir) -> list[tuple]:
    return read_table(data_dir, "export_files")


@pytest.fixture(scope="module")
def archives(downloads) -> list[tuple]:
    return [
        (export_id, name, row_by_row.unzip(content))
        for export_id, _, name, _, content in downloads
        if name.lower().endswith(".zip")
    ]


@pytest.fixture(scope="module")
def imported(data_dir, downloads) -> tuple:
    return row_by_row.import_all(
        downloads, {spec: read_table(data_dir, spec.name) for spec in TABLES}
    )


def test_import_exports(spark, data_dir, imported):
    report, _ = imported
    assert {status for _, status, _, _ in report} == {
        "imported",
        "failed",
        "rejected",
        "skipped",
    }
    assert_rows(imports.import_exports(spark, data_dir), report)


def test_imported_tables(spark, data_dir, imported):
    _, tables = imported
    assert_rows(imports.import_cost_table(spark, data_dir), tables[COST])
    assert_rows(imports.import_amount_table(spark, data_dir), tables[AMOUNT])


def test_exports_to_monthly_spend(spark, data_dir, downloads):
    totals = defaultdict(int)
    for _, utc_date, _, _, cost, currency in row_by_row.import_all(downloads, {})[1][
        COST
    ]:
        totals[utc_date[:7], currency] += parse_leading_number(cost)
    expected = [(*group_key, float(total)) for group_key, total in totals.items()]
    assert_rows(imports.exports_to_monthly_spend(spark, data_dir), expected)


def test_export_header_layouts(spark, data_dir, downloads):
    times_by_layout = defaultdict(list)
    for _, _, name, download_time, content in downloads:
        files = [(name, content)]
        if name.lower().endswith(".zip"):
            files = [
                (re.split(r"[/\\]", path)[-1], data)
                for path, _, data in row_by_row.unzip(content) or []
            ]
        for file_name, data in files:
            lines = [
                line
                for line in data.decode("utf-8-sig", "replace").split("\n")
                if line.strip()
            ]
            if lines and (kind := row_by_row.kind_of(file_name)):
                column_names = [
                    re.sub('^"(.*)"$', r"\1", name.strip())
                    for name in lines[0].split(",")
                ]
                times_by_layout[kind, ",".join(column_names)].append(download_time)
    expected = [
        (*layout, len(times), min(times), max(times))
        for layout, times in times_by_layout.items()
    ]
    assert_rows(insights.export_header_layouts(spark, data_dir), expected)
