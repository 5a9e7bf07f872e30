"""The read transform on handmade messages, checked against a plain-Python version."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from phredflow.operators import qc
from phredflow.panel import DEFAULT_PANEL
from phredflow.schemas import ENVELOPE

# Made-up payloads covering well-formed and off-format messages.
PAYLOADS = [
    b"@r1 1:N:0:AC\nACGTTGTCGATGGAC\n+\nIIIIIIIIIIIIIII",
    b"@r2\nCCTCTAACCTGTCGATGG\n+\n!!!!!!!!!!!!!!!!!!",
    b"@r3\r\nGTGGAGCAC\r\n+\r\nIIIIIIIII\r",
    b"@r4\nACGT",
    b"",
    None,
    b"@r5\xff\xfe\nTAGCTACAG\n+\n?????????",
    b"@r6\ntagctacag\n+\nIIIIIIIII",
    b"@r7\nCTGTAGCTA\n+\nIIIIIIIII\n@r8\nACGT\n+\nIIII",
    b"  @r9\nNNNNGCTTTTTGNN\n+\n",
    b"junk text without breaks",
    b"@r10\nCGGAGGAGGCTTTTTG\n+\n?" + b"?" * 15,
    b"@r11\nA\n+\n" + "é".encode(),
]


def expected_row(value):
    text = None if value is None else value.decode("utf-8", errors="replace")
    lines = None if text is None else text.split("\n")

    def line(i):
        return lines[i] if lines is not None and i < len(lines) else None

    read_id, bases, quals = line(0), line(1), line(3)
    score = sum(ord(c) - 33 for c in quals) / len(quals) if quals else 0.0
    label = "NONE"
    for name, motif in DEFAULT_PANEL:
        if bases is not None and motif in bases:
            label = name
            break
    return text, read_id, bases, quals, score, label


@pytest.fixture(scope="module")
def envelope(spark):
    ts = datetime(2026, 3, 2, 23, 30, tzinfo=timezone.utc)
    rows = [(None, v, "t", 0, i, ts, 0) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_scored_messages_match_plain_python(envelope):
    got = {r["offset"]: r for r in qc.scored_messages(envelope).collect()}
    assert len(got) == len(PAYLOADS)
    for i, value in enumerate(PAYLOADS):
        text, read_id, bases, quals, score, label = expected_row(value)
        row = got[i]
        assert row["raw_fastq"] == text
        assert (row["read_id"], row["dna_sequence"], row["quality_string"]) == (read_id, bases, quals)
        assert row["quality_score"] == pytest.approx(score, abs=1e-12)
        assert row["mutation_detected"] == label
        assert str(row["processing_date"]) == "2026-03-02"


def test_gate_and_rejects_partition_the_messages(envelope):
    passed = {r["offset"] for r in qc.qc_transform(envelope).collect()}
    rejected = {r["offset"] for r in qc.quality_rejects(qc.score_reads(qc.parse_reads(qc.decode_payload(envelope)))).collect()}
    assert passed.isdisjoint(rejected)
    assert passed | rejected == set(range(len(PAYLOADS)))
    expected = {i for i, v in enumerate(PAYLOADS) if expected_row(v)[4] >= 30}
    assert passed == expected


def test_gate_threshold_is_inclusive(spark):
    # '?' is Phred 30, so a read of only '?' scores exactly 30.0 and passes.
    ts = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(None, b"@x\nACGT\n+\n????", "t", 0, 0, ts, 0), (None, b"@y\nACGT\n+\n>>>>", "t", 0, 1, ts, 0)]
    df = spark.createDataFrame(rows, ENVELOPE)
    assert [r["read_id"] for r in qc.qc_transform(df).collect()] == ["@x"]


def test_panel_order_beats_position(spark):
    # The BRAF motif comes first in the read, but BRCA1 has priority in the panel.
    ts = datetime(2026, 3, 2, tzinfo=timezone.utc)
    df = spark.createDataFrame([(None, b"@z\nTAGCTACAGTGTCGATGG\n+\nIIIIIIIIIIIIIIIIII", "t", 0, 0, ts, 0)], ENVELOPE)
    assert qc.qc_transform(df).first()["mutation_detected"] == "BRCA1_DEL_AG"


def test_processing_date_is_utc_whatever_the_session_zone(spark):
    ts = datetime(2026, 3, 2, 23, 30, tzinfo=timezone.utc)
    df = spark.createDataFrame([(None, b"@a\nA\n+\nI", "t", 0, 0, ts, 0)], ENVELOPE)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        day = qc.with_processing_date(df).select(F.col("processing_date").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert day == "2026-03-02"
