"""Expressions over FASTQ payloads: decoding, line access, Phred scoring, motif screening."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from phredflow.panel import DEFAULT_PANEL, NO_MATCH

MICROS_PER_DAY = 86_400_000_000


def decode_utf8(payload: Column) -> Column:
    """Bytes to text; invalid UTF-8 sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(payload.cast("string"))


def payload_lines(text: Column) -> Column:
    """Split at every LF only; a CR stays inside its line, empty lines are kept."""
    return F.split(text, "\n", -1)


def line_at(lines: Column, index: int) -> Column:
    """Line `index` (0-based) or null when the payload has fewer lines."""
    return F.get(lines, index)


def first_line(text: Column) -> Column:
    """Text before the first LF, or all of it when there is none."""
    return F.substring_index(text, "\n", 1)


def phred_mean(quality: Column) -> Column:
    """Arithmetic mean of (code point - 33) over a Phred+33 quality string.

    The integer sum is taken once and divided once; null or empty strings score 0.0.
    The value is neither rounded nor clamped.
    """
    total = F.aggregate(
        F.split(quality, ""),
        F.lit(0).cast("bigint"),
        lambda acc, c: acc + (F.ascii(c) - 33),
    )
    n = F.length(quality)
    return F.when(n > 0, total / n).otherwise(F.lit(0.0))


def classify(bases: Column, panel: Iterable[tuple[str, str]] = DEFAULT_PANEL) -> Column:
    """First label of `panel`, in order, whose motif occurs in `bases`; else NONE.

    Matching is exact and forward-strand; a null sequence gives NONE.
    """
    expr = None
    for label, motif in panel:
        cond = bases.contains(motif)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(NO_MATCH)
    return expr.otherwise(F.lit(NO_MATCH))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))
