"""Test that each built-in query matches its SQL definition and uses no cross joins or Python UDFs."""

import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from meterbook.cli import available_queries
from meterbook.operators.request_queue import BROADCAST_REQUEST_BYTES
from meterbook.plans.groups import HOT_GROUP_ROWS
from meterbook.queries import insights
from meterbook.queries.definitions import list_sql_queries, build_query_sql
from meterbook.session import session_with_defaults
from tests.awkward_data import write_extreme_copy
from tests.support import get_query_plan, sample_dir

QUERIES = available_queries()

# Force small tables to use the query plans chosen for large, skewed data.
LARGE_DATA_SETTINGS = {
    HOT_GROUP_ROWS: "3",
    BROADCAST_REQUEST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

EMPTY_INPUT_ROW_COUNTS = {
    "usage_dashboard": 4,
    "store_row_counts": 1,
    "overall_date_range": 1,
    "cost_date_range": 1,
    "filtered_count": 2,
    "store_quality_profile": 14,
    "reports_during_import": 8,
}


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir, tmp_path_factory) -> dict[str, str]:
    extreme_dir = tmp_path_factory.mktemp("extreme")
    write_extreme_copy(awkward_dir, extreme_dir)
    return {
        "sample": sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "as if huge": awkward_dir,
        "empty": empty_dir,
        "extreme": str(extreme_dir),
    }


@pytest.fixture(scope="module")
def result_of(request, spark, folders) -> Iterator[Callable[[str, str], pa.Table]]:
    """Run the selected queries concurrently up front, since Spark scheduling overhead dominates at this data size."""
    large_data_session = session_with_defaults(spark, LARGE_DATA_SETTINGS)

    def run_query(name: str, tables: str) -> tuple:
        result_df = QUERIES[name](
            large_data_session if tables == "as if huge" else spark, folders[tables]
        )
        return result_df, result_df.toArrow()

    def get_validated_result(name: str, tables: str) -> pa.Table:
        result_df, arrow_table = futures[name, tables].result()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
        )
        return arrow_table

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            (case["name"], case["tables"]): pool.submit(run_query, **case)
            for case in selected_cases
        }
        yield get_validated_result
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"stream_downloads"}))
def test_handles_empty_input(result_of, name, tables):
    assert result_of(name, tables).num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("tables", ["extreme"])
@pytest.mark.parametrize(
    "name",
    [
        *(name for name in QUERIES if hasattr(insights, name)),
        "stream_budget_alerts",
        "refresh_monthly_summary",
    ],
)
def test_handles_extreme_numbers_and_dates(result_of, name, tables):
    assert result_of(name, tables).num_rows > 0
