"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each label, the same in every run: those whose ids hash lowest.

    ``rows`` has ``doc_id`` and ``label``. The hashes are counted in 4,096 slices first, so only rows
    of the slices that hold a label's lowest ``most`` are ranked, however many rows have that label.
    """
    order = F.xxhash64("doc_id")
    known = rows.select("doc_id", label, F.shiftright(order, 52).alias("slice")).where(F.col(label).isNotNull())
    counts = known.groupBy(label, "slice").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy(label).orderBy("slice")) - F.col("n")
    lowest = counts.withColumn("before", before).where(F.col("before") < most).groupBy(label).agg(F.max("slice").alias("last"))
    few = known.join(F.broadcast(lowest), label).where("slice <= last")
    ranked = few.withColumn("nth", F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id")))
    return ranked.where(F.col("nth") <= most).select("doc_id", label)


def held_out(remainder: int, divisor: int):
    """Whether a document is kept from training: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor == remainder
