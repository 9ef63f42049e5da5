import json

import pytest

from meterbook.cli import main
from tests.support import AMOUNT_HEADER, COST_HEADER, assert_rows, sample_dir


@pytest.fixture
def run(capsys):
    def run_cli(*args, status: int = 0) -> str:
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_downloads_to_reports_end_to_end(spark, run, tmp_path):
    store = tmp_path / "store"
    folder = tmp_path / "downloads"
    folder.mkdir()
    (folder / "cost-1.csv").write_text(
        f"{COST_HEADER}\nu1,2026-04-30,m,paid,1,CNY\nu1,2026-05-06,m,paid,2,CNY"
    )
    (folder / "notes.csv").write_text("topic")

    assert "does not exist" in run("import", store, tmp_path / "nowhere", status=1)
    assert "must be named" in run("import", store, folder, "--strict", status=1)
    assert "import an export first" in run("dashboard", store, status=1)
    assert "notes.csv" in run("import", store, folder)
    run("import", store, folder, "--report", tmp_path / "report")
    assert spark.read.json(str(tmp_path / "report")).count() == 2

    (folder / "amount-1.csv").write_text(
        f"{AMOUNT_HEADER}\nu1,2026-05-06,m,k,,output_tokens,,5"
    )
    run("watch", store, folder)
    run("bulk-load", store, "amount", folder)
    assert "utc_month=2026-05" in run("compact", store)
    assert "nothing to migrate" in run("migrate", store)

    assert json.loads(run("dashboard", store))["row_counts"] == {
        "usage_cost": 2,
        "usage_amount": 1,
    }
    assert "2026-05-06" not in run(
        "query", store, "cost_page", "--limit", "1", "--offset", "1"
    )
    assert "takes no filters" in run(
        "query", store, "top_spenders", "--user-id", "u1", status=1
    )
    run(
        "query",
        store,
        "cost_summary_month",
        "--date-from",
        "2026-05-01",
        "--output",
        tmp_path / "may",
    )
    assert_rows(spark.read.parquet(str(tmp_path / "may")), [("2026-05", "CNY", 2.0)])


def test_records_to_statements_end_to_end(run, tmp_path):
    assert "new_files" in run(
        "import-records", tmp_path / "store", sample_dir("sf0.001")
    )
    run("statements", tmp_path / "store", tmp_path / "statements", "--month", "2026-06")
    assert [folder.name for folder in tmp_path.glob("statements/*")] == [
        "period=2026-06"
    ]


def test_lists_queries_with_descriptions(run):
    assert "cost_summary_month          Spend per month and currency" in run("queries")
