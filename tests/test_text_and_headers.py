"""Header fields, barcodes and the dashboard's number texts."""

import pytest
from pyspark.sql import functions as F

from phredflow.functions import barcode, double_text, fixed_decimals, header_fields, is_finding


@pytest.mark.parametrize(
    "read_id, fields, code",
    [
        ("@INS:12:FC1:3:1101:5:7 1:N:0:ACGT", ("INS", 12, "FC1", 3), "ACGT"),
        ("@INS:x12:FC1:3:1101:5:7 1:N:0:ACGT", ("INS", None, "FC1", 3), "ACGT"),
        ("INS:12:FC1:3:1101:5:7 1:N:0:ACGT", (None, None, None, None), "ACGT"),
        ("@INS:12:FC1:3:1101:5 1:N:0:ACGT", (None, None, None, None), "ACGT"),
        ("@INS:12:FC1:3:1101:5:7", ("INS", 12, "FC1", 3), None),
        ("@INS:12:FC1:3:1101:5:7 plain", ("INS", 12, "FC1", 3), None),
        ("@INS:12:FC1:3:1101:5:7 1:N:0:AC\r", ("INS", 12, "FC1", 3), "AC\r"),
        (None, (None, None, None, None), None),
    ],
)
def test_header_fields_and_barcode(spark, read_id, fields, code):
    df = spark.createDataFrame([(read_id,)], "read_id string")
    h = header_fields(F.col("read_id"))
    row = df.select(h["instrument"], h["run"], h["flowcell"], h["lane"], barcode(F.col("read_id"))).first()
    assert tuple(row[:4]) == fields
    assert row[4] == code


@pytest.mark.parametrize(
    "value, two, one",
    [(30.0, "30.00", "30.0"), (34.565, "34.56", "34.6"), (-0.04, "-0.04", "-0.0"), (1234.5, "1234.50", "1234.5")],
)
def test_fixed_decimals(spark, value, two, one):
    row = spark.createDataFrame([(value,)], "v double").select(
        fixed_decimals(F.col("v"), 2), fixed_decimals(F.col("v"), 1)
    ).first()
    assert (row[0], row[1]) == (two, one)
    assert format(value, ".2f") == two and format(value, ".1f") == one


def test_double_text_is_shortest_round_trip(spark):
    values = [30.0, 34.56, 33.333333333333336, 0.001]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(double_text(F.col("v"))).collect()]
    assert got == [repr(v) for v in values]


def test_findings_are_compared_exactly(spark):
    labels = ["NONE", "Unknown", "none", "EGFR_L858R ", "", "OTHER"]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in labels], "m string").select(is_finding(F.col("m"))).collect()]
    assert got == [False, False, True, True, True, True]
