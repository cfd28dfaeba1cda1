"""Words and word shingles of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A word is a run of letters, digits and non-ASCII bytes; ASCII case is ignored. Everything else
separates words. A shingle is five successive words; a text of one to four words is one shingle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: spreads every input bit over the whole 64-bit result."""
    x = np.asarray(x, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_bytes() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint8)
    for code in range(256):
        if code >= 128 or chr(code).isalnum():
            table[code] = ord(chr(code).lower()) if code < 128 else code
    return table


_NORMAL = _word_bytes()
_BYTE_HASH = mix(np.arange(256, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)
_IN_SHINGLE = mix(np.arange(2000, 2000 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


def text_slices(column: pa.Array, most: int = SLICE_BYTES):
    """Cut a text column into runs (first row, end row) of about ``most`` bytes; one long text is one run."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0)).cumsum()
    first = 0
    while first < len(column):
        before = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield first, end
        first = end


def word_hashes(column: pa.Array, stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """(row of each word, hash of each word), in text order. Null texts have no words.

    For each length in ``stems``, hashes of the words' first so many bytes follow, as words of their own.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    raw = _NORMAL[np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]]
    at = np.flatnonzero(raw)
    if not len(at):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    first = np.ones(len(at), dtype=bool)
    first[1:] = np.diff(at) != 1
    edges = np.searchsorted(at, offsets[1:-1] - offsets[0])
    first[edges[edges < len(at)]] = True
    starts = np.flatnonzero(first)
    place = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    parts = _BYTE_HASH[raw[at]] * _PLACE[place & 63]
    hashes = [mix(np.add.reduceat(parts, starts))]
    for length in stems:
        hashes.append(mix(np.add.reduceat(np.where(place < length, parts, np.uint64(0)), starts) + np.uint64(length)))
    rows = np.searchsorted(offsets[1:] - offsets[0], at[starts], side="right")
    return np.tile(rows, len(hashes)), np.concatenate(hashes)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row of each shingle, hash of each shingle), in text order, repeats included."""
    rows, words = word_hashes(column)
    if not len(rows):
        return rows, words
    counts = np.bincount(rows, minlength=len(column))
    begin = np.cumsum(counts) - counts
    room = np.maximum(counts - SHINGLE_WORDS + 1, counts > 0)
    out_rows = np.repeat(np.arange(len(column)), room)
    at = np.arange(len(out_rows)) - np.repeat(np.cumsum(room) - room - begin, room)
    left = (begin + counts)[out_rows] - at
    total = np.zeros(len(at), dtype=np.uint64)
    last = len(words) - 1
    for k in range(SHINGLE_WORDS):
        part = words[np.minimum(at + k, last)] * _IN_SHINGLE[k]
        total += np.where(left > k, part, np.uint64(0))
    return out_rows, mix(total)
