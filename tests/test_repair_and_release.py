"""Reads found in off-format payloads, and the release of reads without identities."""

import re
from datetime import datetime

import pytest

from conftest import tables_dir
from phredflow.operators import qc
from phredflow.plans import cohort, reads, serving


def plain_records(text):
    lines, found, i = [line.strip(" \t\r") for line in (text or "").split("\n")], [], 0
    while i + 4 <= len(lines):
        name, bases, plus, quality = lines[i : i + 4]
        if name and re.fullmatch("[ACGTNacgtn]+", bases) and plus.startswith("+") and len(quality) == len(bases) and re.fullmatch("[!-~]+", quality):
            found.append((name if name.startswith("@") else "@" + name, bases, quality))
            i += 4
        else:
            i += 1
    return found


def test_records_are_found_wherever_they_stand(spark):
    # Made-up payloads, most of them damaged on purpose.
    good = "@a 1:x\nACGT\n+\nIIII"
    texts = [None, "", good, good + "\n", f"{good}\n{good.replace('@a', '@z')}", f"{good}\n{good}", good.replace("\n", "\r\n"), "junk\n" + good, " b\nacgn\n+b\n5555\n@c\nAC\n+\nII", "@a\nACGT\n+\nIII", "@a\nACXT\n+\nIIII", "\n\n\n\n"]
    rows = [("t", 0, i, datetime(2026, 3, 2), text) for i, text in enumerate(texts)]
    found = qc.find_records(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, raw_fastq string"))
    assert {row.offset: [tuple(record) for record in row.records or []] for row in found.collect()} == {i: plain_records(text) for i, text in enumerate(texts)}
    repaired = {(row.offset, row.record_no) for row in qc.repair_reads(found).collect()}
    assert repaired == {(4, 2), (6, 1), (7, 1), (8, 2)}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_repaired_reads_are_those_the_transform_lacks(spark, data):
    stored = {(row.topic, row.partition, row.offset, row.read_id, row.dna_sequence, row.quality_string) for row in reads.qc_reads(spark, tables_dir(data)).collect()}
    expected = set()
    for row in reads.decode_payload(spark, tables_dir(data)).collect():
        for n, record in enumerate(plain_records(row.raw_fastq), 1):
            key = (row.topic, row.partition, row.offset)
            if sum(map(ord, record[2])) / len(record[2]) - 33 >= 30 and (*key, *record) not in stored:
                expected.add((*key, n, *record))
    found = reads.repaired_reads(spark, tables_dir(data)).collect()
    assert {tuple(row)[:7] for row in found} == expected and len(found) == len(expected)


def test_periods_without_an_end_are_what_is_served(spark):
    history = serving.serving_history(spark, tables_dir("odd"))
    current = history.where("valid_to IS NULL").select("read_id", "mutation", "quality", "date")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, serving.serving_scan(spark, tables_dir("odd")).collect()))


def test_a_release_names_nobody(spark, scratch_dir):
    folder = tables_dir("odd")
    one = cohort.research_release(spark, folder, "made-up secret", f"{scratch_dir}/one")
    again = cohort.research_release(spark, folder, "made-up secret", f"{scratch_dir}/again")
    other = cohort.research_release(spark, folder)
    assert one.columns == ["subject", "day_no", "dna_sequence", "quality_string", "quality_score", "mutation_detected"]
    assert sorted(map(tuple, one.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    patients = {}
    for row in cohort.manifest(spark, folder).where("patient_id IS NOT NULL").collect():
        patients.setdefault(row.read_id, set()).add(row.patient_id)
    rows = [(patient, row.processing_date, row.dna_sequence) for row in reads.qc_reads(spark, folder).collect() for patient in patients.get(row.read_id, ())]
    first = {patient: min(date for owner, date, _ in rows if owner == patient) for patient, _, _ in rows}
    assert sorted(((date - first[patient]).days, bases or "") for patient, date, bases in rows) == sorted((row.day_no, row.dna_sequence or "") for row in one.collect())
    subjects = {row.subject for row in one.collect()}
    assert len(subjects) == len(first) and not subjects & {row.subject for row in other.collect()}
