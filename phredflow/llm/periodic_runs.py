"""Stretches of text in which the same words come again and again, as generated text does when it gets stuck."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from phredflow.llm.text import gather, slices, utf8, word_bounds

#: Words of the shortest run, and the times its period fits into it at least.
LEAST_WORDS = 24
LEAST_PERIODS = 3

#: Words that a run of any period under this number shares with itself one period later.
SEED_WORDS = 16


def _names(keys: np.ndarray) -> np.ndarray:
    """A small integer for each key that occurs more than once, -1 for the others."""
    _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.where(count[name] > 1, name, -1)


def _matched(words: np.ndarray, start: int, lag: int, end: int) -> int:
    """End of the stretch from ``start`` on in which each word comes again ``lag`` words later, before ``end``."""
    step = 64
    while start + lag < end:
        stop = min(start + step, end - lag)
        differ = words[start:stop] != words[start + lag : stop + lag]
        if differ.any():
            return start + int(differ.argmax())
        start, step = stop, 2 * step
    return start


def _seeds(words: np.ndarray, ends: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``k, places, lags`` where the same k words start at a place and next at the lag after it.

    A run with a period of k/2 to k words has at least k words in common with itself one period
    later, and as k is no less than the period, those k words do not come again any earlier. So
    the next occurrence is the only one to look at, and pairs do not grow with the square of a
    run. k-grams are named exactly, from the names of their halves.
    """
    names, k = _names(words), 1
    at = np.flatnonzero(names >= 0)
    while len(at):
        if k >= SEED_WORDS:
            order = at[np.argsort(names[at], kind="stable")]
            lags = np.diff(order)
            near = (names[order[1:]] == names[order[:-1]]) & (lags < k) & (lags >= (k // 2 if k > SEED_WORDS else 1))
            yield k, order[:-1][near], lags[near]
        at = at[at + 2 * k <= ends[at]]
        at = at[names[at + k] >= 0]
        longer = np.full(len(names), -1)
        longer[at] = _names(names[at] * len(names) + names[at + k])
        names, at, k = longer, at[longer[at] >= 0], 2 * k


def periodic_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``start, length, period`` of all runs in the documents that ``bounds`` cuts the word codes into, by start.

    A run is a stretch with a smallest period of q words that is at least ``LEAST_WORDS`` and
    ``LEAST_PERIODS`` periods long and that no neighbouring word continues.
    """
    if not len(codes):
        return np.zeros((0, 3), np.int64)
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # Words of different documents differ, so no match leaves its document.
    words, ends = document * (int(codes.max()) + 1) + codes, bounds[1:][document]
    found = []
    for k, places, lags in _seeds(words, ends):
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        covered: dict[int, int] = {}
        # A seed right after one with the same lag is covered by it.
        first = np.diff(places, prepend=-2) != 1
        first[1:] |= np.diff(lags) != 0
        for start, lag in zip(places[first].tolist(), lags[first].tolist()):
            if start < covered.get(lag, 0):
                continue
            covered[lag] = end = _matched(words, start + k, lag, int(ends[start]))
            if end + lag - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                found.append((start, end + lag - start, lag))
    return np.array(sorted(found, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)


def _collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in slices(batches):
        data, rows = utf8(batch["text"])
        starts, ends, bounds = word_bounds(data, rows)
        sizes = ends - starts
        flat = gather(data, starts, sizes)
        cuts = pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)]))
        codes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, cuts, pa.py_buffer(flat)]).dictionary_encode().indices
        runs = periodic_runs(codes.to_numpy(zero_copy_only=False).astype(np.int64), bounds)
        step = np.zeros(len(sizes) + 1, np.int64)
        np.add.at(step, runs[:, 0] + runs[:, 2], 1)
        np.add.at(step, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(step[:-1]) == 0
        # Each kept word with one more byte, which becomes the space after it.
        after = np.cumsum(sizes[kept] + 1)
        text = gather(np.append(data, np.uint8(32)), starts[kept], sizes[kept] + 1)
        text[after - 1] = 32
        of = np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(kept)])[bounds]].tolist()
        raw = text.tobytes()
        texts = [raw[start : max(start, end - 1)] for start, end in zip(of, of[1:])]
        owner = np.searchsorted(bounds, runs[:, 0], side="right") - 1
        counts = np.bincount(owner, minlength=len(batch))
        places = pa.StructArray.from_arrays([runs[:, 0] - bounds[owner], runs[:, 1], runs[:, 2]], fields=list(span))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), places)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(bounds)), lists, pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Each document's periodic runs, and its text with one period left of each: ``doc_id, n_words, runs, text``.

    Words stand between white space and are numbered from 0; ``runs`` has ``start, length, period``
    in words, by start, then period. In ``text``, the words that stay are joined by one space.
    Null or blank text has no words: its runs and text are empty. Rows are independent, so
    repeated rows and ids give as many results, and a null ``doc_id`` stays null. Columns besides
    ``doc_id`` and ``text`` are not read. Each document is searched as a whole by one task, in
    time that grows little faster than its length.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    return documents.select("doc_id", "text").mapInArrow(_collapsed, schema)
