"""Framing of landed FASTQ files, checked against a plain-Python framer."""

import gzip
from datetime import datetime, timezone

import pytest

from phredflow.schemas import LANDED_FILE
from phredflow.sources import fastq_files
from rows import assert_same_rows

REC = "@I:1:F:1:1:1:1 1:N:0:{n}\nACGT{n}\n+\nIIII{n}\n"

# Made-up landed files: plain, CRLF, gzip (two members), missing final break,
# incomplete tail records and an empty file.
FILES = {
    "plain.fq": (REC.format(n=1) + REC.format(n=2)).encode(),
    "crlf.fq": (REC.format(n=3) + REC.format(n=4)).replace("\n", "\r\n").encode(),
    "two.fq.gz": gzip.compress(REC.format(n=5).encode()) + gzip.compress(REC.format(n=6).encode()),
    "nobreak.fq": (REC.format(n=7) + REC.format(n=8)).rstrip("\n").encode(),
    "cut.fq": (REC.format(n=9) + "@I:1:F:1:1:1:1 1:N:0:X\nACG\n").encode(),
    "cut.fq.gz": gzip.compress((REC.format(n=10) + "@tail only").encode()),
    "empty.fq": b"",
    "blank_line.fq": (REC.format(n=11) + "\n").encode(),
}


def plain_lines(path, content):
    data = gzip.decompress(content) if path.endswith(".gz") else content
    text = data.decode("utf-8", errors="replace")
    if text == "":
        return []
    if text.endswith("\r\n"):
        text = text[:-2]
    elif text.endswith("\n"):
        text = text[:-1]
    return [line[:-1] if line.endswith("\r") else line for line in text.split("\n")]


def expected_records():
    out = []
    for path, content in FILES.items():
        lines = plain_lines(path, content)
        for k in range(len(lines) // 4):
            out.append((path, k + 1, lines[4 * k], lines[4 * k + 1], lines[4 * k + 3]))
    return out


def expected_rejects():
    out = []
    for path, content in FILES.items():
        lines = plain_lines(path, content)
        n, left = len(lines) // 4, len(lines) % 4
        if left:
            out.append((path, len(lines), n, left, lines[4 * n]))
    return out


@pytest.fixture(scope="module")
def landed(spark):
    ts = datetime(2026, 3, 3, tzinfo=timezone.utc)
    return spark.createDataFrame([(p, ts, len(c), c) for p, c in FILES.items()], LANDED_FILE)


def test_records_match_plain_framer(landed):
    got = fastq_files.fastq_records(landed).select(*fastq_files.RECORD_COLUMNS).collect()
    assert_same_rows([tuple(r) for r in got], expected_records())


def test_incomplete_tails_are_quarantined(landed):
    got = fastq_files.fastq_rejects(landed).select(*fastq_files.REJECT_COLUMNS).collect()
    assert_same_rows([tuple(r) for r in got], expected_rejects())


def test_ingest_dedupes_repeated_paths(spark, scratch_dir):
    from phredflow.plans import files

    ts = datetime(2026, 3, 3, tzinfo=timezone.utc)
    rows = [(p, ts, len(c), c) for p, c in FILES.items()]
    spark.createDataFrame(rows + rows[:2], LANDED_FILE).write.parquet(f"{scratch_dir}/fastq_files.parquet")
    got = files.fastq_file_ingest(spark, scratch_dir).collect()
    assert_same_rows([tuple(r) for r in got], expected_records())


def test_files_cut_into_splits_give_the_same_records(spark, tmp_path):
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30b")
    try:
        assert fastq_files.folder_lines(spark, str(tmp_path)).where("path like '%/plain.fq'").select("path").count() == 8
        got = fastq_files.folder_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert_same_rows([(r.path.rsplit("/", 1)[1], *r[1:]) for r in got], expected_records())
