"""How often short motifs occur in passing reads, against what chance explains."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.functions import classify
from phredflow.session import run_folder

BASES = "ACGT"

# Bases that a task counts at a time.
SLICE = 1 << 22

# A motif as a number in base 4, -1 to -4 for the single bases.
COUNTS = "motif bigint, n_places bigint, n_reads bigint"

_DIGIT = np.full(256, -1, np.int8)
_DIGIT[list(BASES.encode())] = range(4)


def _count(sequences: list[str], k: int) -> pa.RecordBatch:
    # Line feeds keep motifs from reaching into the next read.
    digits = _DIGIT[np.frombuffer("\n".join([*sequences, ""]).encode(), np.uint8)]
    read = np.repeat(np.arange(len(sequences)), [len(s.encode()) + 1 for s in sequences])
    at = len(digits) - k + 1
    codes, plain = np.zeros(max(at, 0), np.int64), np.ones(max(at, 0), bool)
    for i in range(k if at > 0 else 0):
        codes = codes * 4 + digits[i : i + at]
        plain &= digits[i : i + at] >= 0
    # One entry for each motif of each read, then one for each motif.
    pairs, places = np.unique(read[: len(codes)][plain] * 4**k + codes[plain], return_counts=True)
    motifs, of = np.unique(pairs % 4**k, return_inverse=True)
    bases = np.bincount(digits[digits >= 0], minlength=4)
    columns = (
        np.concatenate([motifs, [-1, -2, -3, -4]]),
        np.concatenate([np.bincount(of, places, len(motifs)).astype(np.int64), bases]),
        np.concatenate([np.bincount(of, minlength=len(motifs)), np.zeros(4, np.int64)]),
    )
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["motif", "n_places", "n_reads"])


def _counted(k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, size = [], 0
            for sequence in batch["dna_sequence"].to_pylist():
                part.append(sequence)
                size += len(sequence)
                if size >= SLICE:
                    yield _count(part, k)
                    part, size = [], 0
            yield _count(part, k)

    return run


def motif_enrichment(reads: DataFrame, k: int = 9) -> DataFrame:
    """Places, reads and enrichment of every motif of `k` bases (A, C, G, T; at most 20) in distinct reads.

    Reads equal in id and bases count once. `expected` is the number of places that a motif
    would have if bases followed each other by chance, at their shares in these reads;
    `mutation_detected` tells known signatures from new ones. Tasks count motifs as numbers in
    Arrow batches, which takes a small part of the time that text functions take, and Spark adds
    up each task's counts before the shuffle, so no row per place ever leaves a task.
    """
    if not 1 <= k <= 20:
        raise ValueError("motifs have 1 to 20 bases")
    distinct = reads.select("read_id", "dna_sequence").where("dna_sequence IS NOT NULL").distinct()
    counted = distinct.select("dna_sequence").mapInArrow(_counted(k), COUNTS)
    path = f"{run_folder(reads.sparkSession, 'motif_counts')}/counts"
    counted.groupBy("motif").agg(F.sum("n_places").alias("n_places"), F.sum("n_reads").alias("n_reads")).write.parquet(path)
    counts = reads.sparkSession.read.schema(COUNTS).parquet(path)

    bases = dict(counts.where("motif < 0").select("motif", "n_places").collect())
    places = counts.where("motif >= 0").agg(F.sum("n_places")).first()[0]
    # Two bits of the number for each base.
    text = F.concat(*(F.substr(F.lit(BASES), (F.shiftright("motif", 2 * i) % 4 + 1).cast("int"), F.lit(1)) for i in reversed(range(k))))
    motif = F.col("motif")
    chance = F.lit(float(places or 0))
    for code, base in enumerate(BASES):
        share = bases.get(-1 - code, 0) / max(sum(bases.values()), 1)
        chance = chance * F.pow(F.lit(share), k - F.length(F.replace(motif, F.lit(base))))
    return (
        counts.where("motif >= 0")
        .select(text.alias("motif"), "n_places", "n_reads")
        .select("*", chance.alias("expected"))
        .select("*", (F.col("n_places") / F.col("expected")).alias("enrichment"), classify(motif).alias("mutation_detected"))
    )
