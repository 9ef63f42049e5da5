"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap a `withColumn` expression so that downstream filters do not re-evaluate it. The value is unchanged.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. A generator blocks this pushdown.
    """
    return F.explode(F.array(expr))
