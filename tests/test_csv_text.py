"""Tests for parsing the export CSV dialect. The malformed and corrupt inputs are synthetic."""

import random

import pytest

from meterbook.operators.export_csv import (
    import_report,
    parse_downloads,
    read_export_csv,
)
from tests import row_by_row
from tests.support import (
    AMOUNT_HEADER,
    make_archive,
    assert_rows,
    make_downloads,
    collect_rows,
)

CASES = {
    "blank is not absent": ("a,b,c\n1,\n", [{"a": "1", "b": ""}]),
    "surplus fields drop": ("a\n1,2,3", [{"a": "1"}]),
    "padding stays only inside quotes": (
        '" a" ,\tb\n " x " ,  y z\t',
        [{"a": " x ", "b": "y z"}],
    ),
    "quotes enclose anything": (
        'a,b\r\n"1,\r\n\n2","say ""hi"""\r\n',
        [{"a": "1,\r\n\n2", "b": 'say "hi"'}],
    ),
    "blank lines are skipped": ('\n \t\na\n\n1\n  \r\n""\n', [{"a": "1"}, {"a": ""}]),
    "the last field present wins": (
        "a,b,a\n1,2,3\n4,5",
        [{"a": "3", "b": "2"}, {"a": "4", "b": "5"}],
    ),
    "byte-order mark and bad bytes": (
        b'\xef\xbb\xbf"a"\nx\xffy',
        [{"a": "x\N{REPLACEMENT CHARACTER}y"}],
    ),
    "only a header": ("a,b\n", []),
    "no bytes": ("", []),
}


def parsed_fields(files_df):
    return read_export_csv(files_df).where("problem IS NULL").drop("problem")


def unparsable_files(files_df):
    return read_export_csv(files_df).where("problem IS NOT NULL").select("export_id")


def to_field_rows(export_id: int, records: list[dict]) -> list[tuple]:
    return [
        (export_id, row_no, *field)
        for row_no, record in enumerate(records, 1)
        for field in record.items()
    ]


@pytest.mark.parametrize("case", CASES)
def test_dialect(spark, case):
    content, records = CASES[case]
    assert_rows(
        parsed_fields(make_downloads(spark, ("x.csv", content))),
        to_field_rows(1, records),
    )


def test_malformed_quote_invalidates_entire_file(spark):
    malformed_contents = ['a\n1\n"2', 'a\n1\n2"x"', 'a\n1\n"2"x', 'a\n"1" "2"', '"a\n1']
    files_df = make_downloads(
        spark, *(("x.csv", content) for content in malformed_contents)
    )
    assert parsed_fields(files_df).isEmpty()
    assert unparsable_files(files_df).count() == len(malformed_contents)


def test_matches_reference_parser_on_random_input(spark):
    rng = random.Random(5)
    tokens = [
        "a",
        "b",
        "c",
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        " ",
        "\t",
        '"',
        '""',
        '"q,\n"',
    ]
    contents = [
        "".join(rng.choices(tokens, k=rng.randrange(14))).encode() for _ in range(6000)
    ]
    expected_fields, expected_unparsable = [], []
    for export_id, content in enumerate(contents, start=1):
        try:
            expected_fields += to_field_rows(export_id, row_by_row.read_csv(content))
        except row_by_row.InvalidFileError:
            expected_unparsable.append((export_id,))
    files_df = make_downloads(spark, *(("x.csv", content) for content in contents))
    assert_rows(parsed_fields(files_df), expected_fields)
    assert_rows(unparsable_files(files_df), expected_unparsable)


def test_large_field_does_not_cause_stack_overflow(spark):
    content = 'a\n"' + 'x""\n' * 300_000 + '"'
    assert_rows(
        parsed_fields(make_downloads(spark, ("x.csv", content))),
        [(1, 1, "a", 'x"\n' * 300_000)],
    )


@pytest.mark.parametrize("piece_bytes", [1, 37, 500])
def test_chunking_files_preserves_records_and_order(spark, piece_bytes):
    names = [f'key\n"{i}",\n\n' if i % 3 else f"key {i}" for i in range(60)]
    lines = [
        f'u1,2026-05-06,m,"{name.replace(chr(34), chr(34) * 2)}",,t,,1'
        for name in names
    ]
    text = "\n".join(["", AMOUNT_HEADER, *lines])
    files_df = make_downloads(
        spark,
        ("amount-1.csv", text),
        ("e.zip", make_archive(("cost-1.csv", ""), ("amount-1.csv", text))),
    )
    parsed_df = parse_downloads(files_df, piece_bytes)
    sorted_df = parsed_df.where("line_no IS NOT NULL").orderBy("export_id", "line_no")
    assert collect_rows(sorted_df.select("api_key_name")) == [
        (name,) for name in names * 2
    ]
    assert_rows(
        import_report(parsed_df).select("status", "amount_rows"), [("imported", 60)] * 2
    )
    key_names_df = read_export_csv(files_df, piece_bytes).where(
        "field_name = 'api_key_name'"
    )
    assert_rows(key_names_df.select("row_no", "field_value"), enumerate(names, start=1))
