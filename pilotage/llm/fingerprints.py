"""Short fingerprints of texts whose agreement estimates how much of their wording is shared.

One-permutation MinHash: every shingle is hashed once and falls into one of BINS bins, each bin keeps its lowest hash,
and an empty bin borrows from a full one that it finds by probing in an order of its own. Of each kept hash only the
low BITS bits are stored, and the likeness corrects for bits that agree by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from pilotage.llm.jaccard import shingle_sets
from pilotage.llm.words import mix, parts

# Both are powers of two, and BITS divides 64. A likeness is off by about 0.02 (one standard deviation at 0.6).
BINS, BITS = 512, 4
PER_LONG = 64 // BITS
# Words in a shingle; a shorter text is one shingle.
WORDS = 5
EMPTY = np.uint64(2**64 - 1)

# Bin b probes FIRST[b], FIRST[b] + STEP[b], ... (modulo BINS); an odd step reaches every bin.
FIRST = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(np.int64)
STEP = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(BINS + 1)) % np.uint64(BINS)).astype(np.int64) | 1


def lowest_per_bin(shingles: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """The lowest hash in each bin of each of `count` texts, EMPTY where a bin has none."""
    bins = (shingles % np.uint64(BINS)).astype(np.int64)
    lowest = np.full(count * BINS, EMPTY)
    np.minimum.at(lowest, text * BINS + bins, shingles // np.uint64(BINS))
    return lowest.reshape(count, BINS)


def filled(lowest: np.ndarray) -> np.ndarray:
    """Give each empty bin the hash of the first full bin that it probes; rows without any full bin stay empty."""
    full = lowest != EMPTY
    row, bin = np.nonzero(~full & full.any(axis=1)[:, None])
    out, donor = lowest.copy(), FIRST[bin]
    while len(row):
        found = full[row, donor]
        out[row[found], bin[found]] = lowest[row[found], donor[found]]
        row, bin, donor = row[~found], bin[~found], (donor[~found] + STEP[bin[~found]]) % BINS
    return out


def packed(hashes: np.ndarray) -> np.ndarray:
    """The low BITS bits of each hash, side by side in 64-bit integers."""
    low = (hashes & np.uint64(2**BITS - 1)).reshape(len(hashes), BINS // PER_LONG, PER_LONG)
    return np.bitwise_or.reduce(low << (np.arange(PER_LONG, dtype=np.uint64) * np.uint64(BITS)), axis=2).view(np.int64)


@F.arrow_udf(ArrayType(LongType()))
def fingerprint(text: pa.Array) -> pa.Array:
    """The fingerprint of a text as packed integers.

    Letters A-Z count as a-z and any white space as one space, so texts that differ in these alone have equal
    fingerprints. A text that is null, empty or blank has no shingles and an empty fingerprint.
    """
    values, sizes = [np.zeros(0, np.int64)], [np.zeros(1, np.int64)]
    for _, texts in parts(pa.RecordBatch.from_arrays([text], ["text"])):
        count = len(texts.offsets) - 1
        found = shingle_sets(texts, WORDS)
        worded = found.sizes > 0
        values.append(packed(filled(lowest_per_bin(found.shingles, found.text, count))[worded]).ravel())
        sizes.append(worded * (BINS // PER_LONG))
    offsets = np.cumsum(np.concatenate(sizes))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(values)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingle sets behind two fingerprints.

    Two texts without words are alike (1); one with and one without share nothing (0).
    """

    def agreeing(x: Column, y: Column) -> Column:
        # Fold each lane's differing bits onto its lowest one; lanes left at 0 agree.
        bits = x.bitwiseXOR(y)
        for shift in (1 << k for k in range(BITS.bit_length() - 1)):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        lanes = sum(1 << (BITS * k) for k in range(PER_LONG))
        return F.lit(PER_LONG) - F.bit_count(bits.bitwiseAND(F.lit(lanes)))

    agree = F.aggregate(F.zip_with(a, b, agreeing), F.lit(0), lambda total, x: total + x) / F.lit(float(BINS))
    chance = 2.0**-BITS
    estimate = F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(estimate)


def as_hex(print_: Column) -> Column:
    """A fingerprint as text: one hexadecimal digit for every four bits."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
