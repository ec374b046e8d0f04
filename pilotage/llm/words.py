"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# White space as the word rules here know it: space and the bytes 9 to 13.
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True
# ASCII other than letters and digits.
PUNCTUATED = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
# A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

PART_BYTES = 1_000_000
# Words are hashed in runs of at most RUN bytes; a longer word than LONG is hashed by itself.
RUN, LONG = 1 << 19, 4096
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
POWERS, INVERSE = (
    np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(RUN + LONG, factor, np.uint64)]))
    for factor in (BASE, np.uint64(pow(int(BASE), -1, 1 << 64)))
)


class Texts(NamedTuple):
    """Texts i with their UTF-8 bytes at data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words and the text that each belongs to, in order."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def as_texts(array: pa.Array) -> Texts:
    """View an Arrow string or binary array; nulls are empty."""
    array = array.cast(pa.large_binary())
    if array.null_count:
        array = array.fill_null(b"")
    if not len(array):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def parts(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """A batch cut between rows into parts of about PART_BYTES of text, so that arrays over bytes stay small."""
    ends = as_texts(batch.column(column)).offsets[1:]
    cuts = [0, *(np.flatnonzero(np.diff(ends // PART_BYTES)) + 1).tolist(), len(ends)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            part = batch.slice(a, b - a)
            yield part, as_texts(part.column(column))


def find_words(texts: Texts, breaks: np.ndarray = SPACES) -> Words:
    """The longest runs of bytes not in `breaks`; a word never spans two texts."""
    data, offsets = texts
    if not len(data):
        return Words(*[np.zeros(0, np.int64)] * 3)
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    last[tails] = inside[tails]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes, wherever they stand."""
    hashes = np.zeros(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        if ends[at] - starts[at] > LONG:
            hashes[at] = xxhash.xxh64_intdigest(data[starts[at] : ends[at]].tobytes())
            at += 1
            continue
        base = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, base + RUN, "right")))
        long = np.flatnonzero(ends[at:stop] - starts[at:stop] > LONG)
        stop = at + int(long[0]) if len(long) else stop
        values = data[base : ends[stop - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * POWERS[: len(values)], dtype=np.uint64)])
        a, b = starts[at:stop] - base, ends[at:stop] - base
        hashes[at:stop] = (sums[b] - sums[a]) * INVERSE[a]
        at = stop
    return mix(hashes)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of `length` consecutive word hashes, by the place of its first word."""
    runs = np.zeros(max(0, len(hashes) - length + 1), np.uint64)
    for k in range(length):
        runs = runs * BASE + hashes[k : k + len(runs)]
    return mix(runs)
