"""Token ids of a corpus in compressed files.

The file format is a Parquet folder with one file per range of document ids; files and their rows
are in ascending order, and ``range`` numbers the files. A row holds one document: ``bits``, its ids in a canonical Huffman code padded to whole
32-bit big-endian words, and ``checkpoints``, the bit offset of every 256th id as little-endian
32-bit integers. Decoding can start at any checkpoint, so each run of 256 ids is a block of its
own. The code is known from the length of each id's code word (``Code.lengths``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.llm.store import settle
from phredflow.llm.text import slices, utf8
from phredflow.llm.tokens import ENCODED_BYTES, tokenizer_json, word_encoder

#: Longest code word, in bits: up to 2 ** 20 different ids have a code.
MAX_BITS = 20

#: Ids between two checkpoints.
CHECKPOINT_IDS = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Code word lengths that give the shortest total for ``counts`` with none over ``max_bits``.

    Package-merge: on each level the two lightest items form a package for the level above. Of
    the lightest 2n - 2 items on the top level, every leaf inside adds one bit to its symbol.
    """
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need more than {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    leaves, packages, levels = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < n)
        packages = items[rank][: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for is_leaf in reversed(levels):
        n_leaves = int(is_leaf[:taken].sum())
        lengths[order[:n_leaves]] += 1
        taken = 2 * (taken - n_leaves)
    return lengths


@dataclass
class Code:
    """Canonical Huffman code: of equally long code words, the smaller id has the smaller one."""

    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_counts(cls, ids: np.ndarray, counts: np.ndarray) -> Code:
        lengths = code_lengths(counts)
        order = np.lexsort((ids, lengths))
        return cls(ids[order].astype(np.int64), lengths[order].astype(np.int64))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """By id: the code word and its length."""
        room = 1 << (MAX_BITS - self.lengths)
        size = int(self.ids.max(initial=0)) + 1
        word, length = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        word[self.ids] = (np.cumsum(room) - room) >> (MAX_BITS - self.lengths)
        length[self.ids] = self.lengths
        return word, length

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """By the next MAX_BITS bits: the id they begin with and the length of its code word."""
        room = 1 << (MAX_BITS - self.lengths)
        gap = (1 << MAX_BITS) - int(room.sum())
        return np.append(np.repeat(self.ids, room), np.zeros(gap, np.int64)).astype(np.uint32), np.append(np.repeat(self.lengths, room), np.ones(gap, np.int64)).astype(np.uint8)


def encode(ids: np.ndarray, bounds: np.ndarray, word: np.ndarray, length: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Bits and checkpoints of each document, whose ids lie between ``bounds``."""
    size = length[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    words32 = -(-np.diff(ends[bounds]) // 32)
    first = np.concatenate([[0], np.cumsum(words32)])
    within = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
    at = within + 32 * np.repeat(first[:-1], np.diff(bounds))
    value = word[ids] << (64 - (at & 31) - size).astype(np.uint64)
    place, n = at >> 5, int(first[-1]) + 1
    # Code words share no bit, so the sums below never carry and stay exact in float64.
    packed = np.bincount(place, (value >> np.uint64(32)).astype(np.float64), n) + np.bincount(place + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n + 1)[:n]
    packed = packed.astype(">u4")
    bits = [packed[a:b].tobytes() for a, b in zip(first, first[1:])]
    return bits, [within[a:b:CHECKPOINT_IDS].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]


def decode(bits: pa.Array, checkpoints: pa.Array, sizes: np.ndarray, symbol: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Ids of all documents end to end; every checkpoint's block is decoded at the same time."""
    data, starts = utf8(bits)
    marks, mark_bounds = utf8(checkpoints)
    data = np.append(data, np.zeros(4, np.uint8)).astype(np.uint32)
    ahead = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    blocks = np.diff(mark_bounds) // 4
    at = np.frombuffer(marks.tobytes(), "<u4").astype(np.int64) + 8 * np.repeat(starts[:-1], blocks)
    nth = np.arange(len(at)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    left = np.minimum(np.repeat(sizes, blocks) - nth * CHECKPOINT_IDS, CHECKPOINT_IDS)
    to = np.repeat(np.cumsum(sizes) - sizes, blocks) + nth * CHECKPOINT_IDS
    order = np.argsort(-left, kind="stable")
    at, to, left = at[order], to[order], -left[order]
    ids = np.zeros(int(sizes.sum()), np.uint32)
    for step in range(CHECKPOINT_IDS):
        active = int(np.searchsorted(left, -step))
        if not active:
            break
        at, to = at[:active], to[:active]
        seen = ahead[at >> 3] >> (32 - MAX_BITS - (at & 7)).astype(np.uint32) & ((1 << MAX_BITS) - 1)
        ids[to + step] = symbol[seen]
        at = at + length[seen]
    return ids


def _tokenize(batches: Iterable[pa.RecordBatch], definition: str) -> Iterator[pa.RecordBatch]:
    encoder = word_encoder(definition)
    for batch in slices(batches, limit=ENCODED_BYTES):
        ids, bounds = encoder(batch["text"])
        ids = ids.astype("<u4") if ids.max(initial=0) >> 16 else ids.astype("<u2")
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(np.diff(bounds), pa.int64()), pa.array([ids[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            ["doc_id", "n_tokens", "ids"],
        )


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a batch end to end and their bounds; two or four bytes each, by document."""
    sizes = batch["n_tokens"].to_numpy()
    ids = [np.frombuffer(raw.as_buffer(), f"<u{raw.as_buffer().size // n}") for raw, n in zip(batch["ids"], sizes)]
    return np.concatenate([*ids, np.zeros(0, np.uint16)]), np.concatenate([[0], np.cumsum(sizes)])


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in slices(batches, "ids"):
        counts = np.bincount(_ids(batch)[0])
        if len(counts) > len(total):
            counts, total = total, counts
        total[: len(counts)] += counts
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], ["id", "n"])


def _encode(batches: Iterable[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    word, length = code.words()
    for batch in slices(batches, "ids", 1 << 20):
        bits, marks = encode(*_ids(batch), word, length)
        yield pa.RecordBatch.from_arrays([batch["range"], batch["doc_id"], batch["n_tokens"], pa.array(bits, pa.binary()), pa.array(marks, pa.binary())], ["range", "doc_id", "n_tokens", "bits", "checkpoints"])


def write_token_files(documents: DataFrame, tokenizer: str | None = None) -> tuple[DataFrame, Code]:
    """Tokenize every whole text, and write all ids in ascending ``doc_id`` order.

    Gives the written files as a table and the code they are in. Null text counts as empty: its
    only id is the end id. Rows with equal ids are kept, each on its own. Columns besides
    ``doc_id`` and ``text`` are not read. The driver holds one count per id of the vocabulary.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    tokens = documents.select("doc_id", "text").mapInArrow(partial(_tokenize, definition=tokenizer_json(tokenizer)), f"doc_id {kind}, n_tokens bigint, ids binary")
    tokens = settle(tokens, "tokens")
    counts = tokens.select("n_tokens", "ids").mapInArrow(_count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    code = Code.from_counts(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("range", F.spark_partition_id())
    return settle(ordered.mapInArrow(partial(_encode, code=code), f"range int, doc_id {kind}, n_tokens bigint, bits binary, checkpoints binary"), "token-files"), code


def _sums(batches: Iterable[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    symbol, length = code.table()
    for batch in slices(batches, "bits", 1 << 20):
        sizes = batch["n_tokens"].to_numpy()
        ids = decode(batch["bits"], batch["checkpoints"], sizes, symbol, length).astype("<u4")
        ends = np.cumsum(sizes)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
        yield pa.RecordBatch.from_arrays([batch["range"], batch["doc_id"], batch["n_tokens"], pa.array(sums, pa.int64())], ["range", "doc_id", "n_tokens", "ids_crc32"])


def token_checksums(files: DataFrame, code: Code) -> DataFrame:
    """Decode the files: each document's place among all ids, its number of ids and their checksum."""
    kind = files.schema["doc_id"].dataType.simpleString()
    sums = files.select("range", "doc_id", "n_tokens", "bits", "checkpoints").mapInArrow(partial(_sums, code=code), f"range int, doc_id {kind}, n_tokens bigint, ids_crc32 bigint")
    # One row per range, so this window over all of them stays small.
    before = files.groupBy("range").agg(F.sum("n_tokens").alias("n")).select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("range").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    return sums.withColumn("within", within).join(before, "range").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
