"""Dealing documents to shards of equal size in bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.llm.store import settle, settle_numbered

#: Bytes that a document takes in a shard besides its text.
RECORD_BYTES = 16

#: Share of a shard's size by which a cut may move to leave equal texts together.
SLACK = 0.01


def _running(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their partition, and the bytes and rows before them in it."""
    part, size, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        ends = size + np.cumsum(batch["size"].to_numpy(), dtype=np.int64)
        before = ends - batch["size"].to_numpy()
        slot = np.arange(rows, rows + len(batch))
        columns = [*batch.columns, pa.array(np.full(len(batch), part, np.int32)), pa.array(before), pa.array(slot)]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "part", "before", "slot"])
        if len(batch):
            size, rows = int(ends[-1]), rows + len(batch)


def _cuts(located: DataFrame, total: int, shards: int, slack: float) -> list[int]:
    """First byte of each shard after the first: at equal distances, or at the end of a group of equal texts close by."""
    targets = [total * k // shards for k in range(1, shards)]
    width = total / shards
    end = F.col("before") + F.col("size")
    # The groups that a target cuts through: one at most for each.
    near = located.where(F.floor(F.col("before") / width) != F.floor(end / width)).select("print").distinct()
    groups = located.join(F.broadcast(near), "print").groupBy("print").agg(F.min("before").alias("start"), F.max(end).alias("end")).collect()
    edges = np.array(sorted({edge for group in groups for edge in (group.start, group.end)}))
    cuts = []
    for target in targets:
        nearest = int(edges[np.abs(edges - target).argmin()]) if len(edges) else target
        cuts.append(nearest if abs(nearest - target) <= slack * width else target)
    return cuts


def place_in_shards(documents: DataFrame, shards: int, slack: float = SLACK, ids: str = "doc_id") -> DataFrame:
    """The shard of each document and its place there: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length and ``RECORD_BYTES``. Documents are put in the order of a
    hash of their texts, so equal texts follow each other and every shard is a fair mix. Sums of
    the sizes within each partition, and the totals of the partitions before, give each document
    its place in the whole; the whole is cut into ``shards`` pieces of equal size, and a document
    goes where its middle lies. A cut that would part equal texts moves to the end of their group
    if no more than ``slack`` of a shard away, so only large groups are ever cut. ``slot`` counts
    a shard's documents from 0 without gaps.

    Null text counts as empty. Rows that repeat an id, or have none, are placed as rows of their
    own. An empty table gives no rows; with few documents, some shards stay empty. ``ids`` names
    the column to return as the document's; others besides ``text`` are not read.
    """
    text = F.coalesce("text", F.lit(""))
    key = ["print", ids, "row"]
    sizes = settle(
        documents.select(
            F.col(ids),
            (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("print"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    ordered = sizes.repartitionByRange(*key).sortWithinPartitions(*key)
    fields = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in sizes.schema)
    placed = settle(ordered.mapInArrow(_running, f"{fields}, part int, before bigint, slot bigint"), "document-places")
    # One row for each partition.
    parts = sorted(placed.groupBy("part").agg(F.sum("size"), F.count("*")).collect())
    bytes_before, rows_before = ([0, *accumulate(part[k] for part in parts)] for k in (1, 2))
    total = bytes_before[-1] or 1
    starts = documents.sparkSession.createDataFrame(
        [(part[0], size, rows) for part, size, rows in zip(parts, bytes_before, rows_before)], "part int, part_bytes bigint, part_rows bigint"
    )
    located = placed.join(F.broadcast(starts), "part").select(
        ids, "size", "text_crc32", "print", (F.col("before") + F.col("part_bytes")).alias("before"), (F.col("slot") + F.col("part_rows")).alias("place")
    )
    cuts = F.lit([0, *_cuts(located, total, shards, slack), total + 1])
    middle = F.col("before") + F.floor(F.col("size") / 2)
    near = F.least(F.floor(middle / (total / shards)), F.lit(shards - 1)).cast("int")
    shard = near + F.when(middle >= F.get(cuts, near + 1), 1).when(middle < F.get(cuts, near), -1).otherwise(0)
    dealt = located.withColumn("shard", shard)
    firsts = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").select(ids, "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def write_shards(documents: DataFrame, path: str, shards: int) -> None:
    """Write the documents, all columns kept, as folders ``shard=0`` and on under ``path``, each in its slots' order."""
    numbered = settle_numbered(documents, "numbered-documents")
    places = place_in_shards(numbered.select("row_id", "row.text"), shards, ids="row_id").select("row_id", "shard", "slot")
    dealt = numbered.join(places, "row_id").repartition(shards, "shard").sortWithinPartitions("shard", "slot")
    dealt.select("row.*", F.col("shard")).write.partitionBy("shard").parquet(path)
