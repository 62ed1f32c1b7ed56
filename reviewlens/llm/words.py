"""Vectorised words over Arrow text columns.

Texts stay in Arrow's flat UTF-8 buffer.  Words are found with byte masks and
named by 64-bit hashes, so a task handles millions of words without making a
Python object for any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; bounds the working memory of very long texts.
SEGMENT = 1 << 16
# Text of a batch handled at a time.
PIECE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)


def byte_table(rule) -> np.ndarray:
    """A 256-entry mask of the byte values for which ``rule`` holds."""
    return np.array([bool(rule(b)) for b in range(256)])


# Words as runs of anything but space and the controls 0x09 to 0x0D.
NOT_BLANK = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
# Words as runs of ASCII letters and digits and any non-ASCII character.
ALPHANUMERIC = byte_table(lambda b: b >= 0x80 or chr(b).isalnum())
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts in ``column`` add up to some megabytes each."""
    _, offsets = flat(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_BLANK):
    """Start and end byte of every word, and the number of the first word of each text (plus the total)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    word = inside[data]
    joins = np.zeros(len(data) + 1, bool)  # position i continues the word at i - 1
    np.logical_and(word[1:], word[:-1], out=joins[1:-1])
    joins[offsets] = False
    starts = np.flatnonzero(word & ~joins[:-1])
    ends = np.flatnonzero(word & ~joins[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from prefix sums of a polynomial."""
    out = np.empty(len(starts), np.uint64)
    power = inverse = np.zeros(0, np.uint64)
    i = 0
    while i < len(starts):
        a = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, a + SEGMENT, "right")))
        n = int(ends[j - 1]) - a
        if n > len(power):
            power, inverse = _powers(BASE, n), _powers(_INVERSE, n)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum((data[a:a + n].astype(np.uint64) + np.uint64(1)) * power[:n], out=total[1:])
        s, e = starts[i:j] - a, ends[i:j] - a
        out[i:j] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return out


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` neighbouring words, by its first word."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out *= np.uint64(BASE)
        out += words[k:k + n]
    return mix(out)


def fits(first: np.ndarray, length: int) -> np.ndarray:
    """Mask over ``runs``: the run lies within one text."""
    total = int(first[-1])
    n = max(0, total - length + 1)
    ok = np.ones(n, bool)
    for back in range(1, length):
        at = first[1:-1] - back
        ok[at[(at >= 0) & (at < n)]] = False
    return ok
