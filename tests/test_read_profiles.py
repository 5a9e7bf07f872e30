"""Read rescue, quality by cycle and motif enrichment against plain versions, on made-up reads."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from phredflow.operators.motifs import motif_enrichment
from phredflow.operators.qc import rescue_reads
from phredflow.operators.reports import cycle_quality

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, read_id string, dna_sequence string, quality_string string, quality_score double"


@pytest.fixture(scope="module")
def reads(spark):
    rng = random.Random(3)
    rows = [(None, None), ("", ""), ("ACGT", None), ("ACG", "IIII"), ("AC GT", "IIIII"), ("ACGT\r", "IIII\r"), ("NNNN", "!!!!"), ("acgtn", "~~~~~")]
    for n in [1, 8, 9, 35, 36, 37, 2500] + [rng.randrange(20, 160) for _ in range(150)]:
        good = rng.randrange(n + 1)
        bases = "".join(rng.choices("ACGTN", (9, 9, 5, 9, 1), k=n))
        rows.append((bases, "".join(chr(33 + rng.randrange(25, 42) if i < good else 33 + rng.randrange(0, 30)) for i in range(n))))
    rows.append(rows[-1])
    headers = ["@M1:7:FC1:1:2:3:4 1:N:0:AC", "@M1:7:FC2:1:2:3:4", "no header", None]
    table = [("t", 0, i, None, headers[i % 4], *row, 0.0) for i, row in enumerate(rows)]
    return spark.createDataFrame(table, SCHEMA).withColumn("timestamp", F.timestamp_micros(F.lit(0)))


def test_rescued_part_is_the_longest_that_reaches_the_threshold(reads):
    expected = {}
    for row in reads.collect():
        bases, quality = row.dna_sequence, row.quality_string
        if bases is not None and quality is not None and len(bases) == len(quality):
            fit = [n for n in range(36, len(quality) + 1) if sum(map(ord, quality[:n])) / n - 33 >= 30]
            if fit:
                expected[row.offset] = (fit[-1], bases[: fit[-1]], quality[: fit[-1]])
    found = {row.offset: (row.kept_length, row.dna_sequence, row.quality_string) for row in rescue_reads(reads).collect()}
    assert len(expected) > 20
    assert found == expected


def test_quality_by_cycle(reads):
    places = defaultdict(list)
    for row in reads.collect():
        bases, quality = row.dna_sequence or "", row.quality_string or ""
        if bases and len(bases) == len(quality) and set(bases.upper()) <= set("ACGTN") and all("!" <= c <= "~" for c in quality):
            flowcell = row.read_id.split(":")[2] if (row.read_id or "").startswith("@") else None
            for i, (base, c) in enumerate(zip(bases.upper(), quality), 1):
                places[flowcell, i].append((ord(c) - 33, base))
    found = {(row.flowcell, row.position): row for row in cycle_quality(reads).collect()}
    assert set(found) == set(places)
    for key, values in places.items():
        row, n, qualities = found[key], len(values), sorted(q for q, _ in values)
        known = [base for _, base in values if base != "N"]
        assert (row.n_reads, row.lower_quartile, row.median) == (n, qualities[math.ceil(n / 4) - 1], qualities[math.ceil(n / 2) - 1])
        assert row.mean_quality == pytest.approx(sum(qualities) / n)
        assert row.error_rate == pytest.approx(sum(10 ** (-q / 10) for q in qualities) / n)
        assert row.gc_share == (pytest.approx(sum(base in "GC" for base in known) / len(known)) if known else None)
        assert row.n_share == pytest.approx(1 - len(known) / n)


@pytest.mark.parametrize("k", [1, 3, 9])
def test_motifs_against_chance(reads, k):
    n_places, n_reads, bases = Counter(), Counter(), Counter()
    for _, sequence in {(row.read_id, row.dna_sequence) for row in reads.collect() if row.dna_sequence}:
        bases.update(base for base in sequence if base in "ACGT")
        motifs = [sequence[i : i + k] for i in range(len(sequence) - k + 1) if set(sequence[i : i + k]) <= set("ACGT")]
        n_places.update(motifs)
        n_reads.update(set(motifs))
    found = {row.motif: row for row in motif_enrichment(reads, k).collect()}
    assert {motif: (row.n_places, row.n_reads) for motif, row in found.items()} == {motif: (n, n_reads[motif]) for motif, n in n_places.items()}
    for motif, row in found.items():
        chance = math.prod(bases[base] / bases.total() for base in motif)
        assert row.expected == pytest.approx(n_places.total() * chance)
        assert row.enrichment == pytest.approx(n_places[motif] / row.expected)
