"""Arithmetic on numeric strings.

Costs, prices and amounts are stored as raw provider strings, including malformed ones. A string is parsed
as its leading ASCII number, ignoring leading ASCII whitespace, and defaults to 0: '12 est.' is 12,
'1,234' is 1, and 'NaN', '' and null are 0.

Values are passed between steps as doubles, but added and subtracted as decimals. As a result, 0.1 + 0.2 - 0.3
is 0, equal sums compare equal, and results do not depend on partitioning. A value that exceeds the decimal
range or scale falls back to a double instead of failing the job, being rounded or being treated as 0.

A `text` argument is a column name or any SQL expression.
"""

import sys
from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# A scale of 15 keeps per-token prices exact. Only values below 1e10 are summed as decimals, so SUM_TYPE can
# sum 1e13 of them without overflow. Larger values are token counts, which sum exactly as doubles.
_VALUE_TYPE = "decimal(25,15)"
SUM_TYPE = "decimal(38,15)"
# At or above this magnitude, rounding to 15 decimal places preserves 12 significant digits.
_SMALL_VALUE_THRESHOLD = "0.001"


def number(text: str) -> Column:
    """Parse the leading number of a string as a double, defaulting to 0."""
    return F.expr(f"coalesce({_as_double(text)}, 0d)")


def is_number(text: str) -> Column:
    """Check whether the entire string is a single number, with no leading or trailing characters."""
    return F.expr(rf"{text} RLIKE r'\A{NUMBER_PATTERN}\z'")


def clamp_to_finite(value: str) -> str:
    """Return SQL that replaces infinity and NaN with the largest finite double. `value` must be non-negative."""
    return f"least({value}, {sys.float_info.max}d)"


def sum_numeric_text(text: str) -> Column:
    """Return an aggregate expression that sums numeric strings."""
    return _sum_with_fallback(F.expr(_as_decimal(text)), number(text))


def sum_of_products(price_text: str, amount_text: str) -> Column:
    """Return an aggregate expression that sums price times amount."""
    # Spark reduces the scale when multiplying two high-precision decimals, so downcast the price first.
    product = F.expr(
        f"try_cast({_as_decimal(price_text)} AS decimal(20,15)) * {_as_decimal(amount_text)}"
    )
    exact = F.when(
        F.abs(product) >= F.lit(Decimal(_SMALL_VALUE_THRESHOLD)),
        product.try_cast(_VALUE_TYPE),
    )
    double_product = number(price_text) * number(amount_text)
    return _sum_with_fallback(
        F.coalesce(exact, _double_to_decimal(double_product)), double_product
    )


def exact_sum(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum a double column as an aggregate or over a window, returning 0 if it has no values."""
    value = F.col(value) if isinstance(value, str) else value
    return _sum_with_fallback(_double_to_decimal(value), value, window)


def evaluate_as_decimal(formula: Callable[..., Column], *columns: str) -> Column:
    """Evaluate a formula of sums, differences and small multiples of double columns using decimal arithmetic."""
    values = [F.col(column) for column in columns]
    decimal_result = formula(*map(_double_to_decimal, values))
    return F.coalesce(decimal_result.cast("double"), formula(*values))


def split_sum_parts(name: str, value: Column) -> dict[str, Column]:
    """Split a double into two named columns that a plain sum adds exactly. Recombine with `combine_sum_parts`."""
    exact = _double_to_decimal(value).cast(SUM_TYPE)
    fallback = F.when(exact.isNull(), value).otherwise(0.0)
    return {f"{name}_exact": F.coalesce(exact, F.lit(0)), f"{name}_oversized": fallback}


def combine_sum_parts(name: str) -> Column:
    return F.expr(f"double({name}_exact) + {name}_oversized")


def _sum_with_fallback(
    exact: Column, fallback: Column, window: WindowSpec | None = None
) -> Column:
    sums = F.sum(exact.cast(SUM_TYPE)), F.sum(F.when(F.isnull(exact), fallback))
    decimal_sum, fallback_sum = (
        F.zeroifnull(part.over(window) if window else part) for part in sums
    )
    return decimal_sum.cast("double") + fallback_sum


def _double_to_decimal(value: Column) -> Column:
    """Cast a double to a decimal, returning null on overflow or significant precision loss."""
    rounded = value.try_cast(_VALUE_TYPE)
    is_close = F.abs(rounded.cast("double") - value) <= 1e-12 * F.abs(value)
    return F.when((F.abs(value) >= float(_SMALL_VALUE_THRESHOLD)) | is_close, rounded)


def _as_decimal(text: str) -> str:
    """Return SQL that parses a string as an exact decimal, yielding null only if it exceeds the range or scale."""
    # Nearly all values are plain digits, and casting those directly is twice as fast as regex matching first.
    is_plain = f"""{text} >= '+' AND {text} < ':' AND length({text}) = octet_length({text})
                   AND NOT contains({text}, 'e') AND NOT contains({text}, 'E') AND length({text}) <= 16"""
    value = f"coalesce({_as_double(text)}, 0d)"
    rounded = f"try_cast({value} AS {_VALUE_TYPE})"
    return f"""coalesce(CASE WHEN {is_plain} THEN try_cast({text} AS {_VALUE_TYPE}) END,
                        CASE WHEN double({rounded}) = {value} THEN {rounded} END)"""


def _as_double(text: str) -> str:
    return f"try_cast({_extract_leading_number(text)} AS double)"


def _extract_leading_number(text: str) -> str:
    return rf"regexp_extract({text}, r'^\s*+({NUMBER_PATTERN})', 1)"
