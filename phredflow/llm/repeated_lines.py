"""Removal of lines and sentences that documents repeat."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phredflow.llm.store import settle
from phredflow.llm.text import slices

#: Characters of a sentence in a longer line; a shorter one ("Dr.", "Yes!") is joined to its neighbour.
LEAST_CHARS = 20

#: Where a sentence ends: scripts without spaces have their own full stops.
_STOP = re.compile(r"(?:(?<=[.!?…])|(?<=[.!?…][\"'”’»)\]]))\s+|[。！？｡]+[”’」』）]*\s*")


def sentences(line: str) -> list[int]:
    """Bounds of the line's sentences, each with the white space after it; a line without stops is one."""
    bounds = [0]
    for stop in _STOP.finditer(line):
        if stop.end() - bounds[-1] >= LEAST_CHARS and len(line) - stop.end() >= LEAST_CHARS:
            bounds.append(stop.end())
    return [*bounds, len(line)]


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, places, digests = [], [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            place = 0
            for line in (text or "").split("\n"):
                bounds = sentences(line)
                for place, (start, end) in enumerate(zip(bounds, bounds[1:]), place):
                    words = line[start:end].lower().split()
                    if words:
                        rows.append(row)
                        places.append(place)
                        digests.append(xxhash.xxh3_128_digest(" ".join(words)))
                place += 1
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(digests, pa.binary())], ["doc_id", "place", "digest"])


def cut(text: str, gone: set[int]) -> tuple[str, list[dict[str, int]]]:
    """``text`` without the sentences numbered in ``gone``, and the places cut out; a line that loses all goes with its line feed."""
    spans, place, at = [], 0, 0
    for line in text.split("\n"):
        bounds = sentences(line)
        cuts = [(at + start, at + end) for i, (start, end) in enumerate(zip(bounds, bounds[1:]), place) if i in gone]
        if len(cuts) == len(bounds) - 1:
            cuts = [(at, at + len(line) + 1)]
        for start, end in cuts:
            if spans and spans[-1][1] == start:
                spans[-1][1] = end
            else:
                spans.append([start, end])
        place += len(bounds) - 1
        at += len(line) + 1
    if spans and spans[-1][1] > len(text):
        # The last line has no line feed of its own, so the one before it goes.
        start = max(0, spans.pop()[0] - 1)
        if spans and spans[-1][1] == start:
            start = spans.pop()[0]
        spans.append([start, len(text)])
    kept = [text[end:start] for (_, end), (start, _) in zip([(0, 0), *spans], [*spans, (len(text), 0)])]
    return "".join(kept), [{"start": start, "end": end} for start, end in spans]


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch["text"].to_pylist()
        cuts = [cut(text, set(gone)) if gone else (text, []) for text, gone in zip(texts, batch["places"].to_pylist())]
        sizes = [len(text or "") for text in texts]
        removed = [sum(span["end"] - span["start"] for span in spans) for _, spans in cuts]
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = [batch["doc_id"], pa.array([text for text, _ in cuts], pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array([spans for _, spans in cuts], span)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_chars", "n_removed", "removed"])


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document without the sentences that occur earlier: ``doc_id, text, n_chars, n_removed, removed``.

    Lines are cut into sentences, so a copied passage is found inside a longer line too. Sentences
    are equal if they have the same words, whatever their case and spacing. The first in order of
    ``doc_id`` and place stays, in the same document too. ``removed`` has the places of the others in
    the original text, in code points, with the line feeds of whole lines: what lies between them
    is ``text``. Lines count however short they are; only blank ones stay. Null text stays null.
    ``doc_id`` identifies a document: rows that repeat it lose the same sentences. Columns besides
    ``doc_id`` and ``text`` are not read.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text")
    found = settle(texts.mapInArrow(_digests, f"doc_id {kind}, place int, digest binary"), "sentences")
    place = F.struct("doc_id", "place")
    repeated = found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("digest", "first")
    # Both joins merge sorted sides at every size; from written files, Spark can split the rows of a very common sentence over several tasks.
    later = found.join(settle(repeated, "repeated-sentences").hint("merge"), "digest").where(place != F.col("first"))
    gone = settle(later.groupBy("doc_id").agg(F.collect_set("place").alias("places")), "removed-sentences")
    span = "array<struct<start: bigint, end: bigint>>"
    return texts.join(gone.hint("merge"), "doc_id", "left").mapInArrow(_without, f"doc_id {kind}, text string, n_chars bigint, n_removed bigint, removed {span}")
