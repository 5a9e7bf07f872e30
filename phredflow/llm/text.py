"""Arrow and numpy views of text columns, shared by the tasks that read whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that a task works on at a time, in bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows end to end, and len + 1 bounds of the rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold about ``limit`` bytes, so memory does not follow text length."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [len(part)]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of each word between white space, and the rows' bounds among the words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    # A row ends its last word, even if the next row goes on without a space.
    firsts = rows[:-1][(rows[:-1] < len(data)) & (rows[:-1] > 0)]
    starts[firsts] = inside[firsts + 1]
    ends[firsts - 1] = inside[firsts]
    at = np.flatnonzero(starts)
    return at, np.flatnonzero(ends) + 1, np.searchsorted(at, rows)


def coded_words(column: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Words between white space: a code for each, the distinct words' UTF-8 by code, and the rows' bounds among them."""
    data, rows = utf8(column)
    starts, ends, bounds = word_bounds(data, rows)
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    flat = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(data[~_IS_SPACE[data]])])
    coded = flat.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist(), bounds


def words(column: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """As ``coded_words``, with the distinct words as text."""
    codes, known, bounds = coded_words(column)
    return codes, [word.decode("utf-8", "replace") for word in known], bounds


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + size]`` end to end."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]
