"""Hashes of words and word shingles, computed over whole Arrow batches.

Texts stay UTF-8 bytes: words are found with byte masks, and a word's hash is
a difference of running sums, so a batch costs a few array operations however
many texts it holds.  Memory grows with a batch's text, in pieces of
``PIECE`` bytes for the wide intermediate arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20
BATCH_BYTES = 4 << 20

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Also everything in ASCII that is neither letter nor digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20240501)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER] | np.uint64(1)
_EXACT = _random.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, PIECE), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps)
    return known[:n]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the rolling hash's base and of its inverse."""
    return _power(_BASE, n), _power(_INVERSE, n)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def running_hash(raw: np.ndarray) -> np.ndarray:
    """Running sums from which ``hash_between`` takes the hash of any span.
    Letters A-Z keep their case."""
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_EXACT[raw] * _power(_BASE, len(raw)), out=sums[1:])
    return sums


def hash_between(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (sums[end] - sums[start]) * _power(_INVERSE, len(sums))[start]


def binary_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls and the n + 1 offsets."""
    return text_bytes(values.cast(pa.large_binary()).view(pa.large_string()))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts;
    nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def hash_words(
    raw: np.ndarray, at: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, start and end bytes of all words, and the n + 1 offsets of each
    text's words.  Letters A-Z count as a-z."""
    inside = ~separators[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate([inside[1:], [False]]) if len(raw) else inside
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE, "right")))
        a, b = start[i], end[j - 1]
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_BYTE[raw[a:b]] * _power(_BASE, b - a), out=sums[1:])
        s, e = start[i:j] - a, end[i:j] - a
        hashes[i:j] = mix((sums[e] - sums[s]) * _power(_INVERSE, b - a)[s] + (e - s).astype(np.uint64))
        i = j
    return hashes, start, end, np.searchsorted(start, at)


def shingles(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the n + 1 offsets of each
    text's shingles.  A text with fewer words, but some, has one: all of them."""
    counts = np.diff(first)
    many = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(many)])
    place = np.repeat(first[:-1] - offsets[:-1], many) + np.arange(offsets[-1])
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(place), np.uint64)
    left = np.repeat(first[1:], many) - place
    for k in range(size):
        out += np.where(left > k, padded[place + k], np.uint64(0)) * _PLACE[k]
    return mix(out), offsets


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text; one longer
    text is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(batch.schema.get_field_index(text)))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(at, at[i] + BATCH_BYTES, "right")) - 1)
            yield batch.slice(i, j - i)
            i = j
