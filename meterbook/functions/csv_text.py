"""Native Spark SQL expressions for parsing the CSV dialect used by billing exports.

Spark's CSV reader is unsuitable here: it maps fields by position, reads both empty and missing fields
as null, and silently consumes subsequent lines after an unclosed quote.

Functions accept a column name or any SQL expression. Repeated regex groups are possessive, so matching
takes linear time and constant stack space regardless of field length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD = r'(?=\S)(?:[^"\r\n]+|"[^"]*"?|\r(?!\n|\z))++'
_FIELD = r'[ \t]*+(?>"(?:[^"]+|"")*+"[ \t]*|[^",]*)'
_WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_AND_COMMA = r'((?:[^",]+|"[^"]*")*+),'
_SURROUNDING_SPACE = r"(?U)\A[\s\uFEFF]++|(?<![\s\uFEFF])[\s\uFEFF]++\z"


def decode_utf8(content: str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.expr(f"make_valid_utf8(cast({content} AS string))")


def split_records(text: Column) -> Column:
    """Split text into CSV records, dropping line endings and blank lines but preserving quoted line breaks."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def all_well_formed(records: str) -> Column:
    """Whether no record has an unclosed quote, a quote in an unquoted field or text after a quote."""
    return F.expr(
        f"""forall({records}, r -> NOT contains(r, '"') OR r RLIKE r'{_WELL_FORMED_RECORD}')"""
    )


def split_fields(record: str, trim: bool = True) -> Column:
    """Split a record into field values, or return null if its quoting is malformed.

    Whitespace inside quotes is always preserved. Unquoted values are trimmed unless `trim` is false.
    """
    trimmed_sql = r"btrim(field, ' \t')"
    value_sql = f"""CASE WHEN contains(field, '"')
                     THEN replace(substring({trimmed_sql}, 2, length({trimmed_sql}) - 2), '""', '"')
                     ELSE {trimmed_sql if trim else "field"} END"""
    special_chars = ('"', " ", r"\t") if trim else ('"',)
    has_special_chars = " OR ".join(
        f"contains({record}, '{char}')" for char in special_chars
    )
    return F.expr(f"""CASE WHEN NOT ({has_special_chars}) THEN split({record}, ',')
                 WHEN {record} RLIKE r'{_WELL_FORMED_RECORD}'
                 THEN transform(regexp_extract_all(concat({record}, ','), r'{_FIELD_AND_COMMA}', 1),
                                field -> {value_sql}) END""")


def header_names(record: str) -> Column:
    """Parse column names from a header, trimming even inside quotes. Return null if its quoting is malformed."""
    # Most exports have only a few dozen lines, so a fast path for plain headers is worthwhile.
    is_plain = F.expr(record).rlike(r"\A[\w,]*\z")
    trimmed_names = F.transform(
        split_fields(record), lambda name: strip_whitespace(name)
    )
    return F.when(is_plain, F.split(F.expr(record), ",")).otherwise(trimmed_names)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, _SURROUNDING_SPACE, "")


def present_names(header: str, fields: str) -> Column:
    """Return the header names that have a field in the record, in reverse order as `field_value` expects."""
    return F.expr(f"reverse(slice({header}, 1, array_size({fields})))")


def field_value(reversed_names: str, fields: str, name_expr: str) -> Column:
    """Return the last field whose header name equals the value of `name_expr`, or null if there is none."""
    position_from_end = (
        f"nullif(cast(array_position({reversed_names}, {name_expr}) AS int), 0)"
    )
    return F.expr(f"get({fields}, array_size({reversed_names}) - {position_from_end})")
