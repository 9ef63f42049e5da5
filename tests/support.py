"""Test data builders and assertion helpers. All accounts and credentials are synthetic."""

import io
import math
import os
import re
import warnings
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterbook.schema import AMOUNT, COST
from meterbook.sources import inputs

COST_HEADER = ",".join(COST.columns)
AMOUNT_HEADER = ",".join(AMOUNT.columns)

SCHEMAS = {
    COST.name: COST.ddl,
    AMOUNT.name: AMOUNT.ddl,
    "legacy_cost": f"row_id bigint, {COST.ddl}, source_file string",
    "legacy_amount": f"row_id bigint, {AMOUNT.ddl}, api_key_masked string, source_file string",
    **{
        table.name: table.schema
        for table in vars(inputs).values()
        if isinstance(table, inputs.InputTable)
    },
}


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(hours: float = 0) -> datetime:
    """Return the timestamp `hours` hours after 2026-06-01 00:00 UTC."""
    return datetime(2026, 6, 1, tzinfo=UTC) + timedelta(hours=hours)


def parse_leading_number(text: str | None) -> Decimal:
    match = re.match(
        r"\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)", text or "", re.ASCII
    )
    return Decimal(match[1] if match else 0)


def parse_iso_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from `rows`; `schema` is a DDL string or the name of a table in `SCHEMAS`."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_table(data_dir: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append `rows` to the table in `data_dir` as a new Parquet part file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def read_table(data_dir: str | Path, table_name: str) -> list[tuple]:
    return as_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def make_archive(*entries: tuple, compression: int = zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from (name, content) or (name, content, modification hour) entries."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, content, *hour in entries:
            archive.writestr(
                zipfile.ZipInfo(name, (2026, 6, 1, *(hour or [0]), 0, 0)),
                content,
                compression,
            )
    return buffer.getvalue()


def make_downloads(spark: SparkSession, *files: tuple[str, str | bytes]) -> DataFrame:
    """Create a downloads DataFrame from (file name, content) pairs, with IDs from 1 and hourly timestamps."""
    rows = [
        (
            export_id,
            "u1",
            name,
            at(export_id),
            content.encode() if isinstance(content, str) else content,
        )
        for export_id, (name, content) in enumerate(files, start=1)
    ]
    return make_df(spark, "export_files", rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def as_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as tuples, preserving row order."""
    return as_tuples(df.toArrow())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str | Path) -> None:
    assert_same_table(df.toArrow(), run_sql(query, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    _assert_same_rows(as_tuples(actual), as_tuples(expected))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    _assert_same_rows(collect_rows(df), map(tuple, expected))


def _assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"unmatched: {actual[len(expected) :][:3] or expected[len(actual) :][:3]}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [
        (value is None, f"{value:.6e}" if isinstance(value, float) else value)
        for value in row
    ]
