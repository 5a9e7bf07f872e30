"""Column expressions used by the operators; all evaluate inside the JVM."""

from phredflow.functions.fastq import (
    classify,
    decode_utf8,
    first_line,
    line_at,
    payload_lines,
    phred_mean,
    utc_date,
)
from phredflow.functions.headers import barcode, header_fields, sample_fields
from phredflow.functions.text import double_text, fixed_decimals, is_finding

__all__ = [
    "barcode",
    "classify",
    "decode_utf8",
    "double_text",
    "first_line",
    "fixed_decimals",
    "header_fields",
    "is_finding",
    "line_at",
    "payload_lines",
    "phred_mean",
    "sample_fields",
    "utc_date",
]
