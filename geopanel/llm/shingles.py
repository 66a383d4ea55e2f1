"""Hashed words and word shingles of whole Arrow batches of text.

Words are the maximal runs of bytes other than ASCII white space, with A-Z
lower-cased.  All words of a batch are hashed together: a running sum of
``code[byte] * BASE**position`` over the batch gives every word's 64-bit hash
from the sums at its two ends, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5  # words in a shingle
CHUNK = 1 << 20  # bytes of text hashed at a time; a longer text is one chunk

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_ODD = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
        0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93]

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALNUM = np.array([k < 128 and not chr(k).isalnum() for k in range(256)])  # separates words without punctuation


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODE = mix(np.arange(1, 257, dtype=np.uint64))
_CODE[65:91] = _CODE[97:123]  # A-Z as a-z

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept for the next batch."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:n]


def chunks(texts: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, offsets from 0, UTF-8 bytes) of consecutive rows holding
    about ``limit`` bytes; null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def word_spans(offsets: np.ndarray, data: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, ...]:
    """Hashes of all words in order, the places of their first and last bytes,
    and each row's first word (one more at the end).

    ``gap`` says for each of the 256 bytes whether it separates words.
    """
    word = ~gap[data]
    starts = word.copy()
    starts[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    starts[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    last = inner[inner > 0] - 1
    ends[last] = word[last]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODE[data] * _power(_BASE, len(data)), out=total[1:])
    hashes = (total[last + 1] - total[first]) * _power(_INVERSE, len(data) + 1)[first]
    return mix(hashes), first, last, np.searchsorted(first, offsets)


def word_hashes(offsets: np.ndarray, data: np.ndarray, gap: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each row's first word (one more at the end)."""
    hashes, _, _, rows = word_spans(offsets, data, gap)
    return hashes, rows


def combine(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words."""
    total = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        total += hashes[k:k + len(total)] * np.uint64(_ODD[k])
    return mix(total)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> Iterator[np.ndarray]:
    """For each row its sorted distinct shingle hashes.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; a text without words, and a null, has none.
    """
    for _, offsets, data in chunks(texts):
        hashes, rows = word_hashes(offsets, data)
        runs = combine(hashes, width)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if b - a >= width:
                found = np.sort(runs[a:b - width + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield combine(hashes[a:b], b - a)
            else:
                yield runs[:0]
