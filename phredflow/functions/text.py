"""Text renderings and label predicates shared by the serving table and dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phredflow.panel import NON_FINDINGS


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double (30.0, 34.56)."""
    return value.cast("string")


def fixed_decimals(value: Column, decimals: int) -> Column:
    """Fixed-point text rounded half-even from the exact binary value, no separators.

    A negative value that rounds to zero keeps its sign ('-0.0').
    """
    return F.regexp_replace(F.format_number(value, decimals), ",", "")


def is_finding(label: Column) -> Column:
    """True unless the label is exactly NONE or Unknown (case and white space count)."""
    return ~label.isin(*NON_FINDINGS)
