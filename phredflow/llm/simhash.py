"""Near copies of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phredflow.llm.components import component_roots
from phredflow.llm.store import settle, settle_numbered
from phredflow.llm.text import slices, utf8, word_bounds

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

#: Fingerprints that are compared with as many others at a time.
TILE = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_LOWER[9:14] = 32

#: By byte value: its bits, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64).ravel()


def fingerprints(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text: a bit is set if it is set in over half the shingles' hashes."""
    data, rows = utf8(column)
    starts, ends, bounds = word_bounds(data, rows)
    n_words = np.diff(bounds)
    kept = np.zeros(len(data) + 1, bool)
    kept[:-1] = _LOWER[data] != 32
    kept[ends] = True
    place = np.cumsum(kept) - kept
    plain = _LOWER[np.append(data, np.uint8(32))[kept]].tobytes()
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    first = np.cumsum(n_shingles) - n_shingles
    word = np.arange(n_shingles.sum()) + np.repeat(bounds[:-1] - first, n_shingles)
    last = np.minimum(word + shingle_words, np.repeat(bounds[1:], n_shingles)) - 1
    begin, end = place[starts[word]].tolist(), place[ends[last]].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(plain[a:b], HASH_SEED) for a, b in zip(begin, end)), np.uint64, len(begin))
    return _majority(hashes, first, n_shingles)


def _majority(hashes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    result = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return result
    # Up to 255 hashes are summed with eight bits' counts in one integer, then the sums by text.
    parts = -(-sizes[full] // 255)
    part_first = np.cumsum(parts) - parts
    nth = np.arange(parts.sum()) - np.repeat(part_first, parts)
    part_starts = np.repeat(first[full], parts) + 255 * nth
    octets = hashes.view(np.uint8).reshape(-1, 8)
    for k in range(8):
        counts = np.add.reduceat(_SPREAD[octets[:, k]], part_starts).view(np.uint8).reshape(-1, 8)
        counts = np.add.reduceat(counts, part_first, axis=0, dtype=np.int64)
        bits = np.packbits(2 * counts > sizes[full][:, None], axis=1, bitorder="little").ravel()
        result[full] |= bits.astype(np.uint64) << np.uint64(8 * k)
    return result


def _prints(batches: Iterable[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fingerprints(batch["text"], shingle_words).view(np.int64))], ["doc_id", "print"])


def _tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of fingerprints of one cell, as binary arrays."""
    for batch in batches:
        cell, prints = batch["cell"].to_numpy(), batch["print"].to_numpy()
        edges = np.flatnonzero(np.diff(cell, prepend=-1, append=-1))
        cuts = [(a, min(a + TILE, end)) for start, end in zip(edges, edges[1:]) for a in range(start, end, TILE)]
        yield pa.RecordBatch.from_arrays([pa.array([cell[a] for a, _ in cuts], pa.int32()), pa.array([prints[a] for a, _ in cuts], pa.int64()), pa.array([prints[a:b].tobytes() for a, b in cuts], pa.binary())], ["cell", "first", "prints"])


def forest(a: np.ndarray, b: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of ``a`` and ``b`` which the close pairs among them join.

    Every close pair is found, but a group of n is linked by less than n links.
    """
    i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_distance)
    values, place = np.unique(np.concatenate([a[i], b[j]]), return_inverse=True)
    one, other = place[: len(i)], place[len(i) :]
    root = np.arange(len(values))
    while True:
        least = root.copy()
        np.minimum.at(least, one, root[other])
        np.minimum.at(least, other, root[one])
        least = least[least]
        if (least == root).all():
            break
        root = least
    linked = root != np.arange(len(values))
    return values[linked], values[root[linked]]


def _close(batches: Iterable[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(np.zeros(0, np.uint64),) * 2]
        for a, b in zip(batch["prints"], batch["others"]):
            found.append(forest(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), max_distance))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*found)], ["a", "b"])


def close_prints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between distinct fingerprints that differ in at most ``max_distance`` bits.

    Fingerprints are dealt to cells by the number of set bits in each quarter. Two that are close
    differ by no more than ``max_distance`` over the four counts, so a tile of one cell is compared,
    bit by bit and in full, with the tiles of those cells only.
    """
    quarter = lambda k: F.bit_count(F.shiftrightunsigned("print", 16 * k).bitwiseAND(F.lit(0xFFFF))).cast("int")
    cell: Column = sum((quarter(k) * 64**k for k in range(4)), F.lit(0))
    dealt = prints.select("print").distinct().withColumn("cell", cell)
    tiles = settle(dealt.repartition("cell").sortWithinPartitions("cell", "print").mapInArrow(_tiles, "cell int, first bigint, prints binary"), "tiles")
    reach = range(-max_distance, max_distance + 1)
    steps = [sum(d * 64**k for k, d in enumerate(step)) for step in product(reach, repeat=4) if sum(map(abs, step)) <= max_distance]
    near = tiles.select("cell", "first", "prints", F.explode(F.array(*(F.lit(step) for step in sorted(steps) if step >= 0))).alias("step"))
    near = near.where("step + cell >= 0").select((F.col("cell") + F.col("step")).alias("cell"), "step", "first", "prints")
    others = tiles.select("cell", F.col("first").alias("other"), F.col("prints").alias("others"))
    pairs = near.join(others, "cell").where("step > 0 or first <= other").select("prints", "others")
    return pairs.mapInArrow(partial(_close, max_distance=max_distance), "a bigint, b bigint")


def near_copies(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked; a group is all
    that links reach, named by its smallest ``doc_id``. Null and empty texts have fingerprint zero
    and are linked like others. Columns besides ``doc_id`` and ``text`` are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    prints = settle(documents.select("doc_id", "text").mapInArrow(partial(_prints, shingle_words=shingle_words), f"doc_id {kind}, print bigint"), "fingerprints")
    roots = component_roots(close_prints(prints, max_distance)).toDF("print", "root")
    least = prints.groupBy("print").agg(F.min("doc_id").alias("least")).join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = settle(least, "least-documents")
    groups = least.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = settle(least.join(groups, "root").select("print", "component_id"), "print-groups")
    return prints.join(groups, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of near copies, that with the smallest ``doc_id``; all columns stay.

    Rows that repeat a ``doc_id`` are documents of their own.
    """
    rows = settle_numbered(documents, "numbered-documents")
    named = rows.select(F.struct("row.doc_id", "row_id").alias("doc_id"), "row.text")
    gone = settle(near_copies(named).where("doc_id != component_id").select("doc_id.row_id"), "near-copies")
    return rows.join(gone, "row_id", "left_anti").select("row.*")
