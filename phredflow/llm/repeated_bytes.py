"""Removal of long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phredflow.llm.store import settle
from phredflow.llm.suffixes import common_prefixes, eight_bytes, suffix_array
from phredflow.llm.text import slices, utf8

#: Bytes that must occur elsewhere as they are.
LENGTH = 200

#: Bytes by whose hash equal strings find each other.
GRAM = 64

#: Passages with the same gram that one suffix array holds, and bytes that it is filled up to.
SHARD_PASSAGES = 4096
SHARD_BYTES = 1 << 20

#: Starts that are hashed at a time.
PIECE_BYTES = 1 << 20

_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    mixed = (a ^ a >> np.uint64(31)) * _MULTIPLIERS[0] + (b ^ b >> np.uint64(29)) * _MULTIPLIERS[1]
    return mixed ^ mixed >> np.uint64(32)


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the GRAM bytes from each place on, as far as there are so many."""
    hashes, width = eight_bytes(data)[: len(data) - 7], 8
    while width < GRAM:
        hashes, width = _mix(hashes[:-width], hashes[width:]), 2 * width
    return hashes


def passages(data: np.ndarray, inside: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut the starts of ``length``-byte strings that are ``inside`` into runs that share an anchor.

    A string's anchor is its gram with the smallest hash, the first of them if several; equal
    strings thus have equal anchors at the same distance. Gives each run's first and last start,
    the anchor's hash, and a hash of the whole passage that the run's strings cover. ``data`` goes
    on for ``length - 1`` bytes after the last start.
    """
    grams = _grams(data)
    # The high half of a hash decides, then the place.
    least = grams & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    moved = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(inside & np.append(True, ~inside[:-1] | moved))
    last = np.flatnonzero(inside & np.append(~inside[1:] | moved, True))
    digest = _mix((anchor[first] - first).astype(np.uint64), (last - first).astype(np.uint64))
    for step in range(0, 2 * length - GRAM + 1, GRAM):
        # Places past the passage fall back on its last gram, so that each byte of it counts.
        digest = _mix(digest, grams[np.minimum(first + step, last + length - GRAM)])
    return first, last, grams[anchor[first]], digest


def _cut(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Passages of all texts. Of equal ones in a piece, only one (``open``) has to look for others."""
    for batch in slices(batches):
        data, bounds = utf8(batch["text"])
        for offset in range(0, len(data) - length + 1, PIECE_BYTES):
            piece = data[offset : offset + PIECE_BYTES + length - 1]
            starts = np.arange(offset, offset + len(piece) - length + 1)
            inside = starts + length <= bounds[np.searchsorted(bounds, starts, "right")]
            first, last, gram, digest = passages(piece, inside, length)
            order = np.lexsort((digest, gram))
            first, last, gram, digest = first[order] + offset, last[order] + offset, gram[order], digest[order]
            same = np.append(False, (gram[1:] == gram[:-1]) & (digest[1:] == digest[:-1]))[: len(order)]
            row = np.searchsorted(bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), *map(pa.array, (first - bounds[row], last - bounds[row], gram.view(np.int64), digest.view(np.int64), ~same, same | np.append(same[1:], False)[: len(order)]))],
                ["doc_id", "first", "last", "gram", "digest", "open", "copied"],
            )


def _fetch(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text of the wanted passages."""
    for batch in slices(batches):
        wanted = batch["wanted"]
        row = np.repeat(np.arange(len(batch)), np.diff(wanted.offsets.to_numpy()))
        fields = dict(zip([field.name for field in wanted.type.value_type], wanted.flatten().flatten()))
        texts = [text or b"" for text in batch["text"].cast(pa.binary()).to_pylist()]
        cut = [texts[r][a : b + length] for r, a, b in zip(row, fields["first"].to_pylist(), fields["last"].to_pylist())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *fields.values(), pa.array(cut, pa.binary())], ["doc_id", *fields, "passage"])


def repeated_starts(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all ``length``-byte strings in ``texts``: text, start, and the place of the first equal one.

    Sorted by suffix, equal strings are neighbours that share ``length`` bytes or more.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order) < length)
    text = np.searchsorted(bounds, order, "right") - 1
    start = order - bounds[text]
    valid = start + length <= sizes[text]
    return text[valid], start[valid], group[valid]


def _match(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Starts of repeated strings among passages with the same gram, in suffix arrays.

    Where a gram's passages fill several arrays, each array gives one start of every string that it
    has not found twice, with the string's hash, for a comparison across arrays.
    """
    held: list[pa.RecordBatch] = []

    def matched() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        texts, ids, offset = rows["passage"].to_pylist(), rows["doc_id"], rows["first"].to_numpy()
        text, start, group = repeated_starts(texts, length)
        _, place, counts = np.unique(group, return_inverse=True, return_counts=True)
        again = counts[place] > 1
        # One start of a string stands for all in this array when arrays are compared.
        stands = np.flatnonzero((rows["parts"].to_numpy()[text] > 1) & np.append(True, group[1:] != group[:-1])[: len(group)])
        digests = [xxhash.xxh3_128_digest(texts[t][s : s + length]) for t, s in zip(text[stands], start[stands])]
        runs = np.flatnonzero(again)
        runs = runs[np.lexsort((start[runs], text[runs]))]
        t, s = text[runs], start[runs]
        new = np.flatnonzero(np.append(True, (t[1:] != t[:-1]) | (s[1:] != s[:-1] + 1))[: len(runs)])
        end = np.append(new[1:], len(runs))[: len(new)] - 1
        text = np.concatenate([t[new], text[stands]])
        first, last = np.concatenate([s[new], start[stands]]) + offset[text], np.concatenate([s[end], start[stands]]) + offset[text]
        return pa.RecordBatch.from_arrays([ids.take(pa.array(text)), pa.array(first), pa.array(last), pa.array([None] * len(new) + digests, pa.binary())], ["doc_id", "first", "last", "digest"])

    size, current = 0, None
    for batch in batches:
        gram, part = batch["gram"].to_numpy(), batch["part"].to_numpy()
        edges = [0, *(np.flatnonzero((gram[1:] != gram[:-1]) | (part[1:] != part[:-1])) + 1).tolist(), len(batch)] if len(batch) else []
        for a, b in zip(edges, edges[1:]):
            if size >= SHARD_BYTES and (gram[a], part[a]) != current:
                yield matched()
                held, size = [], 0
            current = gram[a], part[a]
            held.append(batch.slice(a, b - a))
            size += held[-1]["passage"].nbytes
    if held:
        yield matched()


def _remove(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, bounds = utf8(batch["text"])
        runs = batch["runs"]
        n_runs = pc.fill_null(pc.list_value_length(runs), 0).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(batch)), n_runs)
        first, last = (side.to_numpy() for side in runs.flatten().flatten())
        change = np.zeros(len(data) + 1, np.int64)
        np.add.at(change, bounds[row] + first, 1)
        np.add.at(change, bounds[row] + last + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        starts = gone & np.append(True, ~gone[:-1])[: len(gone)]
        starts[bounds[:-1][bounds[:-1] < len(data)]] |= gone[bounds[:-1][bounds[:-1] < len(data)]]
        ends = gone & np.append(~gone[1:], True)[: len(gone)]
        inner = bounds[1:-1][bounds[1:-1] > 0] - 1
        ends[inner] |= gone[inner]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        places = np.searchsorted(starts, bounds)
        base = bounds[np.searchsorted(bounds, starts, "right") - 1]
        spans = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"]))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(bounds)), spans, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_bytes(documents: DataFrame, length: int = LENGTH, shard_passages: int = SHARD_PASSAGES) -> DataFrame:
    """Every document without the bytes of strings of ``length`` bytes that also start elsewhere.

    Gives ``doc_id, n_bytes, removed, kept``: the removed runs as byte offsets in the UTF-8 text, and
    the bytes left, which may begin or end within a character. All copies of a string go, the first
    too, in the same document or another; strings are judged on the whole input. Null text counts
    as empty. ``doc_id`` identifies a document: rows that repeat it are copies of each other.
    ``length`` is at least twice 64. Columns besides ``doc_id`` and ``text`` are not read.

    Texts are cut into passages by anchors that equal strings share. A passage that occurs twice as
    a whole is repeated, and one whose anchor occurs nowhere else is not. The others, where copied
    text meets text of its own, are gathered by anchor into shards; each builds a suffix array and
    finds the strings that neighbours share. A very common anchor fills several shards, whose
    distinct strings are then compared with each other.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be {2 * GRAM} at least")
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    cut = settle(texts.mapInArrow(partial(_cut, length=length), f"doc_id {kind}, first bigint, last bigint, gram bigint, digest bigint, open boolean, copied boolean"), "passages")
    order = Window.partitionBy("gram").orderBy("digest")
    before, after = F.lag("digest").over(order), F.lead("digest").over(order)
    met = cut.where("open").withColumns({"before": before, "after": after}).where("copied or before is not null or after is not null")
    same = lambda side: F.coalesce(F.col(side) == F.col("digest"), F.lit(False))
    met = settle(met.select("doc_id", "first", "last", "gram", "digest", (F.col("copied") | same("before") | same("after")).alias("copied"), (~same("before")).alias("leads")), "met-passages")

    mixed = met.where("leads").groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / shard_passages).cast("int")
    wanted = met.where("leads").join(settle(mixed, "mixed-grams"), "gram").withColumns({"parts": parts, "part": F.pmod("digest", parts).cast("int")})
    wanted = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "gram", "part", "parts", "copied")).alias("wanted"))
    fetched = texts.join(wanted, "doc_id").mapInArrow(partial(_fetch, length=length), f"doc_id {kind}, first bigint, last bigint, gram bigint, part int, parts int, copied boolean, passage binary")
    found = settle(fetched.repartition("gram", "part").sortWithinPartitions("gram", "part").mapInArrow(partial(_match, length=length), f"doc_id {kind}, first bigint, last bigint, digest binary"), "matched-strings")
    across = found.where("digest is not null")
    twice = settle(across.groupBy("digest").count().where("count > 1").select("digest"), "strings-across-arrays")

    run = F.struct("first", "last")
    runs = cut.where("not open").select("doc_id", run.alias("run")).unionAll(met.where("copied").select("doc_id", run))
    runs = runs.unionAll(found.where("digest is null").select("doc_id", run)).unionAll(across.join(twice, "digest").select("doc_id", run))
    runs = settle(runs.groupBy("doc_id").agg(F.collect_list("run").alias("runs")), "repeated-runs")
    removed = "array<struct<start: bigint, end: bigint>>"
    return texts.join(runs, "doc_id", "left").mapInArrow(partial(_remove, length=length), f"doc_id {kind}, n_bytes bigint, removed {removed}, kept binary")
