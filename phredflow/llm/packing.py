"""Packing documents into fixed-length token sequences."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from phredflow.llm.store import settle
from phredflow.llm.text import slices
from phredflow.llm.tokens import ENCODED_BYTES, tokenizer_json, word_encoder

#: Tokens that a sequence holds.
SEQUENCE_TOKENS = 4096

#: Sequences that a task keeps open for further pieces.
OPEN_SEQUENCES = 256

#: Pieces that one task packs.
TASK_PIECES = 1 << 16


def _cut(batches: Iterable[pa.RecordBatch], definition: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode = word_encoder(definition)
    for batch in slices(batches, limit=ENCODED_BYTES):
        ids, bounds = encode(batch["text"])
        sizes = np.diff(bounds)
        pieces = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        length = np.minimum(sizes[row] - start, capacity)
        data, at = ids.astype("<u4"), bounds[row] + start
        sums = [zlib.crc32(data[a:b]) for a, b in zip(at, at + length)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"],
        )


def cut_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of each document: only documents longer than ``capacity`` are cut.

    Null text counts as empty, which still has its end id. A row that occurs twice gives its
    pieces twice. Columns besides ``doc_id`` and ``text`` are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    cut = partial(_cut, definition=tokenizer_json(tokenizer), capacity=capacity)
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: list[int], capacity: int, open_limit: int) -> tuple[list[int], list[int], set[int]]:
    """Sequence and offset of each piece in turn, and the sequences still open at the end.

    A piece goes to the open sequence with the least free space that holds it. Bit ``f`` of
    ``free`` is set while a sequence with ``f`` free tokens is open, so that sequence is the
    lowest set bit from the piece's length on. When too many are open, the fullest closes.
    """
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = n_open = opened = 0
    sequences, offsets = [], []

    def take(space: int) -> int:
        nonlocal free, n_open
        sequence = by_free[space].pop()
        if not by_free[space]:
            free ^= 1 << space
        n_open -= 1
        return sequence

    for length in lengths:
        if fitting := free >> length:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = take(space)
        else:
            space, sequence = capacity, opened
            opened += 1
        sequences.append(sequence)
        offsets.append(capacity - space)
        if left := space - length:
            if n_open == open_limit:
                take((free & -free).bit_length() - 1)
            by_free[left].append(sequence)
            free |= 1 << left
            n_open += 1
    return sequences, offsets, {sequence for group in by_free for sequence in group}


def _pack(batches: Iterable[pa.RecordBatch], capacity: int, open_limit: int, level: int, last: bool) -> Iterator[pa.RecordBatch]:
    if not (held := [batch for batch in batches if len(batch)]):
        return
    rows = pa.Table.from_batches(held)
    sequences, offsets, still_open = best_fit(rows["length"].to_pylist(), capacity, open_limit)
    first = (level << 56) + (TaskContext.get().partitionId() << 32)
    placed = np.array([last or sequence not in still_open for sequence in sequences])
    rows = rows.append_column("sequence_id", pa.array(np.array(sequences) + first, pa.int64(), mask=~placed))
    yield from rows.append_column("offset", pa.array(offsets, pa.int64(), mask=~placed)).to_batches()


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, open_limit: int = OPEN_SEQUENCES, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Best-fit packing of pieces by their ``length`` (1 to ``capacity``) into sequences.

    Adds ``sequence_id`` and ``offset``. Each task packs its share with a bounded number of open
    sequences. The pieces of those still open at its end are packed again together with those of
    other tasks, in ever fewer tasks, so only the last task leaves sequences that never filled.
    """
    rest, done, level = settle(pieces, "pieces"), [], 0
    tasks = -(-rest.count() // task_pieces) or 1
    schema = StructType([*rest.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    while True:
        step = partial(_pack, capacity=capacity, open_limit=open_limit, level=level, last=tasks == 1)
        spread = rest.coalesce(1) if tasks == 1 else rest.repartition(tasks)
        packed = settle(spread.mapInArrow(step, schema), "packed")
        done.append(packed.where("sequence_id is not null"))
        if tasks == 1:
            return reduce(DataFrame.unionByName, done)
        rest = packed.where("sequence_id is null").drop("sequence_id", "offset")
        tasks = min(tasks // 2, -(-rest.count() // task_pieces)) or 1
        level += 1


def pack_documents(documents: DataFrame, capacity: int = SEQUENCE_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Cut ``documents`` into token pieces and pack them into sequences of ``capacity`` tokens."""
    return pack(cut_documents(documents, capacity, tokenizer), capacity)
