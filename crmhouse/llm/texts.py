"""Hashes of the words of many texts at once, read from the UTF-8 bytes of an Arrow column.

Numpy works on the bytes of a slice of rows end to end, so no Python string is made for a text
or a word. Slices hold a few megabytes of text (or one longer text), which bounds the memory of
a task whatever the number and length of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SPACE, WORD, MARK = 0, 1, 2
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def byte_kinds(marks: bool) -> np.ndarray:
    """What each byte is: white space (space and \\t to \\r), part of a word, or a mark of its own.

    With ``marks``, ASCII punctuation stands alone; otherwise everything but space is a word.
    """
    kinds = np.full(256, WORD, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    if marks:
        kinds[[b for b in range(33, 127) if not chr(b).isalnum()]] = MARK
    return kinds


def byte_values(lower: bool) -> np.ndarray:
    """A random odd number for each byte; with ``lower``, A-Z count as a-z."""
    values = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    return values


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (with the end as last entry).

    Null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows with about SLICE_BYTES of text each; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), np.int64)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        past = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, past + SLICE_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def number_lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Each row of a column of number lists, as a view of the column's memory."""
    rows = []
    for chunk in column.chunks:
        numbers, ends = chunk.values.to_numpy(), chunk.offsets.to_numpy()
        rows += [numbers[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]
    return rows


def hashed_words(
    data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the number of the first word of each text (and the end)."""
    kind = kinds[data]
    starts = kind != SPACE
    starts[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == MARK)
    begins = bounds[:-1][bounds[:-1] < len(data)]
    starts[begins] = kind[begins] != SPACE
    at = np.flatnonzero(starts)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    data, kind = data[at[0] :], kind[at[0] :]
    place = np.arange(len(data)) - np.repeat(at - at[0], np.diff(at, append=at[0] + len(data)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _MULTIPLIER))
    worth = np.where(kind == SPACE, np.uint64(0), values[data] * powers[place])
    return mix(np.add.reduceat(worth, at - at[0])), np.searchsorted(at, bounds)


def grams(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by the number of its first word."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = mix(total * _MULTIPLIER + words[k : k + count])
    return total
