"""Remove passages that repeat across documents, by sorting suffixes.

Sorting the suffix at every byte would move each text fifty times over. Instead, suffixes are taken at anchors: the
bytes at which the smallest hash of a short gram stands within some window of the wanted length. Equal windows have
equal anchors, so every repeated passage shows at one of them.

1. Documents are dealt to blocks. Each block names the anchor grams it holds; those found in one document only drop.
2. The suffixes at the remaining anchors, with the bytes before them, are range-partitioned by their leading gram
   between splitters taken from a sample. Equal grams never lie on two sides of a splitter, so no match crosses a
   boundary. Each range is sorted by multikey quicksort, which tells, for every window around an anchor, the smallest
   document that has it.
3. Each block marks the windows that an earlier document has, and their bytes go.

A phrase that very many documents hold would put all its suffixes into one range. The windows around such a gram are
dealt by a hash of the whole window instead, so that only equal windows meet, one from each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from pilotage.llm.components import with_own_names
from pilotage.llm.words import BASE, Texts, as_texts, mix

SPANS = StructField("repeated", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())])))
# Text of a block, grams that meet in one task, and bytes of a gram.
BLOCK_BYTES, BUCKET_GRAMS, GRAM = 4_000_000, 500_000, 20
# Ranges between sampled splitters, at most (each is split further by a hash of the gram where more are needed), and
# the characters of a stretch of text that splitters are taken from.
RANGES, SAMPLED = 10_000, 1000
# A gram that stands at more anchors is common: its windows are dealt one by one.
COMMON = 50_000
LAST = np.iinfo(np.int64).max
# Bytes that are worked on at a time.
STRETCH = 1 << 18


def fold(values: np.ndarray, width: int, join) -> np.ndarray:
    """Join each `width` consecutive values, in about log(width) passes: join(left, right, values on the right)."""
    done, covered, power, size = None, 0, values, 1
    while True:
        if width & size:
            done = power if done is None else join(power[: len(power) - covered], done[size:], covered)
            covered += size
            done = done[: len(values) - covered + 1]
        if covered == width:
            return done
        power, size = join(power[:-size], power[size:], size), 2 * size


def gram_hashes(data: np.ndarray, width: int = GRAM) -> np.ndarray:
    """A hash, never 0, of the `width` bytes from each place on."""
    powers = {n: np.uint64(pow(int(BASE), n, 1 << 64)) for n in range(width + 1)}
    sums = fold(data.astype(np.uint64) + np.uint64(1), width, lambda a, b, n: a[: len(b)] * powers[n] + b[: len(a)])
    return mix(sums) | np.uint64(1)


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the anchors of all windows of `length` bytes within a text, and the hashes of their grams."""
    data, offsets = texts
    reach = length - GRAM + 1
    # Windows must not begin in the last length - 1 bytes of a text.
    edge = np.zeros(len(data) + 1, np.int32)
    np.add.at(edge, np.maximum(offsets[:-1], offsets[1:] - length + 1), 1)
    np.add.at(edge, offsets[1:], -1)
    whole = np.cumsum(edge[:-1]) == 0
    places, hashes = [], []
    for start in range(0, len(data) - GRAM + 1, STRETCH):
        low = max(0, start - reach + 1)
        grams = gram_hashes(data[low : start + STRETCH + length])
        least = fold(grams, reach, lambda a, b, _: np.minimum(a[: len(b)], b[: len(a)]))
        least = np.where(whole[low : low + len(least)], least, np.uint64(0))
        padded = np.concatenate([np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)])
        most = fold(padded, reach, lambda a, b, _: np.maximum(a[: len(b)], b[: len(a)]))[: len(grams)]
        found = np.flatnonzero(most == grams[: len(most)]) + low
        found = found[(found >= start) & (found < start + STRETCH)]
        places.append(found)
        hashes.append(grams[found - low])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return np.concatenate(places), np.concatenate(hashes)


class Contexts(NamedTuple):
    """Per anchor: the bytes around it, the first and last window around it that lie in its text, and a hash of all.

    Window j begins length - GRAM - j bytes before the anchor.
    """

    around: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray


def contexts(texts: Texts, places: np.ndarray, length: int) -> Contexts:
    before = length - GRAM
    text = np.searchsorted(texts.offsets, places, "right") - 1
    first = np.maximum(0, texts.offsets[text] - places + before)
    last = np.minimum(before, texts.offsets[text + 1] - length - places + before)
    padded = np.concatenate([np.zeros(before, np.uint8), texts.data, np.zeros(length, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, before + length)[places]
    # Bytes of neighbouring texts are blanked, so that only the text itself counts.
    column = np.arange(before + length)
    around = np.where((column >= first[:, None]) & (column < (last + length)[:, None]), around, np.uint8(0))
    return Contexts(around, first, last, context_keys(around, first, last))


def context_keys(around: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    key = first.astype(np.uint64) * np.uint64(1 << 20) + last.astype(np.uint64)
    for word in big_words(around).T:
        key = mix(key * BASE + word)
    return key


def window_hashes(found: Contexts, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For some contexts, a hash of each window (columns), and whether the window lies in its text.

    Equal windows around different anchors have different hashes: only one of these is an anchor wherever they stand.
    """
    column = np.arange(length - GRAM + 1)
    hashes = np.zeros((len(rows), len(column)), np.uint64)
    for start in range(0, len(rows), 4096):
        around = found.around[rows[start : start + 4096]]
        flat = np.concatenate([gram_hashes(around.ravel(), length), np.zeros(length - 1, np.uint64)])
        hashes[start : start + 4096] = flat.reshape(around.shape)[:, : len(column)]
    return mix(hashes + column.astype(np.uint64)), (column >= found.first[rows, None]) & (column <= found.last[rows, None])


def leading_grams(around: np.ndarray, before: int) -> np.ndarray:
    """The gram at each anchor as a fixed-width string, which sorts by its bytes."""
    return np.ascontiguousarray(around[:, before : before + GRAM]).view(f"S{GRAM}").ravel()


def sample_grams(docs: DataFrame, length: int, size: int, stretches: int) -> np.ndarray:
    """Sorted grams at the anchors of about so many short stretches, which lie evenly over all `size` bytes of text."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = as_texts(batch.column("stretch"))
            grams = leading_grams(contexts(texts, anchors(texts, length)[0], length).around, length - GRAM)
            yield pa.RecordBatch.from_arrays([pa.array([grams.tobytes()], pa.binary())], ["grams"])

    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    count = F.floor(F.octet_length("text") * F.lit(stretches / max(1, size)) + chance).cast("int")
    places = F.greatest(F.length("text") - SAMPLED, F.lit(0)) + 1

    def stretch(k: Column) -> Column:
        return F.substring("text", F.pmod(F.xxhash64("doc_id", k), places).cast("int") + 1, F.lit(SAMPLED))

    picked = docs.where(count > 0).select(F.explode(F.transform(F.sequence(F.lit(1), count), stretch)).alias("stretch"))
    found = picked.mapInArrow(take, "grams binary").toArrow()
    return np.sort(unpack(found["grams"], f"S{GRAM}"))


def big_words(rows: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 8-byte numbers that sort alike."""
    padded = np.zeros((len(rows), -(-rows.shape[1] // 8) * 8), np.uint8)
    padded[:, : rows.shape[1]] = rows
    return padded.view(">u8").astype(np.uint64)


def multikey_order(rows: np.ndarray) -> np.ndarray:
    """The order of rows of bytes: by their first eight, then only what ties by the next eight, and so on."""
    words = big_words(rows)
    order = np.argsort(words[:, 0], kind="stable")
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for column in range(1, words.shape[1]):
        before = words[order, column - 1]
        new[1:] |= before[1:] != before[:-1]
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        if not len(tied):
            break
        group = np.cumsum(new)[tied]
        order[tied] = order[tied][np.lexsort((words[order[tied], column], group))]
    return order


def classes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows of bytes, and how many leading bytes each shares with the one before it."""
    order = multikey_order(rows)
    ranked = rows[order]
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = ranked[1:] != ranked[:-1]
    shared = differs.argmax(axis=1)
    shared[:1] = -1
    return order, shared


def earlier_windows(around: np.ndarray, first: np.ndarray, last: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each context, which of its windows (columns) also stand in a context of a smaller document."""
    before = length - GRAM
    found = np.zeros((len(docs), before + 1), bool)
    after, shared_after = classes(around[:, before:])
    back, shared_back = classes(around[:, :before][:, ::-1])
    right, left = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    for j in range(before + 1):
        # Window j has GRAM + j bytes from the anchor on and before - j bytes in front of it.
        right[after] = np.cumsum(shared_after < GRAM + j)
        left[back] = np.cumsum(shared_back < before - j)
        key = right * (len(docs) + 1) + left
        inside = (first <= j) & (j <= last)
        order = np.argsort(key, kind="stable")
        new = np.ones(len(key), bool)
        new[1:] = key[order][1:] != key[order][:-1]
        starts = np.flatnonzero(new)
        smallest = np.minimum.reduceat(np.where(inside, docs, LAST)[order], starts)
        found[order, j] = np.repeat(smallest, np.diff(np.append(starts, len(key))))< docs[order]
        found[:, j] &= inside
    return found


def block_texts(group: pa.Table) -> tuple[pa.Table, Texts, np.ndarray]:
    """A block's rows in a fixed order, their texts, and their ids; a null id counts as the largest."""
    group = group.combine_chunks().sort_by([("doc_id", "ascending")])
    column = group["text"].combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return group, as_texts(column), group["doc_id"].fill_null(LAST).to_numpy()


def by_range(ranges: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The bytes of each column's rows, range by range."""
    order = np.argsort(ranges, kind="stable")
    found, starts = np.unique(ranges[order], return_index=True)
    for at, a, b in zip(found.tolist(), starts, np.append(starts[1:], len(order))):
        yield at, [column[order[a:b]].tobytes() for column in columns]


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([[row[k] for row in rows] for k in range(len(schema))], schema=schema)


def unpack(column: pa.ChunkedArray, kind: type | str, width: int = 1) -> np.ndarray:
    values = np.frombuffer(b"".join(column.to_pylist()), kind)
    return values.reshape(-1, width) if width > 1 else values


def mark_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """All columns of `docs` with `repeated`: the byte ranges (start, end) of its text that repeat earlier documents.

    A byte is in a range if some `length` bytes around it also stand in the text of a document with a smaller
    doc_id. Documents with a null id come last and never count as earlier; those with one id don't count for each
    other. Null texts are empty. A column named `repeated` is replaced. With `whole_characters`, a character of
    which only some bytes repeat is left out of the ranges, so that what remains is text.
    """
    if length < GRAM + 2:
        raise ValueError(f"repeats of fewer than {GRAM + 2} bytes can't be found")
    before = length - GRAM
    docs = docs.drop("repeated")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    plain = docs.select("doc_id", "text")
    size = plain.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = 1 + size // BLOCK_BYTES, 1 + size // (BUCKET_GRAMS * before // 2)
    ranges = min(buckets, RANGES)
    split = -(-buckets // ranges)
    sample = sample_grams(plain, length, size, 500 + ranges)
    splitters = np.unique(sample[np.arange(1, ranges) * len(sample) // ranges]) if len(sample) else sample

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).alias("block")
    # The one shuffle of texts; all three steps read it.
    columns = docs.columns
    dealt = docs.select(block, "doc_id", "text", F.struct(F.lit(0).alias("-"), *others).alias("row")).repartition(blocks, "block")

    grams_kind = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
    grams_type = "bucket long, block long, grams binary, counts binary"

    def name_grams(group: pa.Table) -> pa.Table:
        at = group["block"][0].as_py()
        _, texts, ids = block_texts(group)
        places, hashes = anchors(texts, length)
        owner = ids[np.searchsorted(texts.offsets, places, "right") - 1]
        order = np.argsort(hashes, kind="stable")
        hashes, owner = hashes[order], owner[order]
        starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])) if len(hashes) else np.zeros(0, int)
        several = np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts) if len(starts) else starts
        bucket, short = short_grams(hashes[starts])
        # Counts are rounded up to powers of two.
        counts = np.ceil(np.log2(np.diff(np.append(starts, len(hashes))))).astype(np.uint8) if len(starts) else np.zeros(0, np.uint8)
        # The lowest bit tells that the block alone has the gram in several documents.
        return table_of([(b, at, *x) for b, x in by_range(bucket, short | several.astype(np.uint32), counts)], grams_kind)

    def short_grams(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = (hashes >> np.uint64(1)) // np.uint64(buckets)
        return ((hashes >> np.uint64(1)) % np.uint64(buckets)).astype(np.int64), (rest << np.uint64(1)).astype(np.uint32)

    def keep_shared(group: pa.Table) -> pa.Table:
        named = [np.frombuffer(x, np.uint32) for x in group["grams"].to_pylist()]
        grams = np.concatenate(named)
        names, inverse = np.unique(grams >> 1, return_inverse=True)
        counts = np.bincount(inverse, weights=2.0 ** unpack(group["counts"], np.uint8))
        common = names[counts > COMMON] << 1
        grams = np.sort(grams)
        shared = np.concatenate([grams[grams & 1 == 1] & ~np.uint32(1), grams[1:][grams[1:] >> 1 == grams[:-1] >> 1] & ~np.uint32(1)])
        shared = np.unique(shared)
        bucket, rows = group["bucket"][0].as_py(), []
        for at, own in zip(group["block"].to_pylist(), named):
            own = own & ~np.uint32(1)
            found = own[np.isin(own, shared, assume_unique=True)]
            if len(found):
                # On the way back the lowest bit tells that a gram is common.
                rows.append((bucket, at, (found | np.isin(found, common)).astype(np.uint32).tobytes(), b""))
        return table_of(rows, grams_kind)

    suffix_kind = pa.schema(
        [("range", pa.int64()), ("block", pa.int64()), ("around", pa.binary()), ("edges", pa.binary()), ("docs", pa.binary())]
    )

    def take_suffixes(group: pa.Table, shared: pa.Table) -> pa.Table:
        if not group.num_rows or not shared.num_rows:
            return suffix_kind.empty_table()
        at = group["block"][0].as_py()
        _, texts, ids = block_texts(group)
        places, hashes = anchors(texts, length)
        bucket, short = short_grams(hashes)
        wanted = {b: np.frombuffer(x, np.uint32) for b, x in zip(shared["bucket"].to_pylist(), shared["grams"].to_pylist())}
        known = np.concatenate([x.astype(np.uint64) | np.uint64(b) << np.uint64(32) for b, x in wanted.items()])
        own = short.astype(np.uint64) | bucket.astype(np.uint64) << np.uint64(32)
        is_common = known & np.uint64(1) == 1
        rows = []
        for deal, grams in ((deal_contexts, known[~is_common]), (deal_windows, known[is_common] & ~np.uint64(1))):
            chosen = np.isin(own, grams)
            if chosen.any():
                owner = ids[np.searchsorted(texts.offsets, places[chosen], "right") - 1]
                rows += [(r, at, *x) for r, x in deal(contexts(texts, places[chosen], length), hashes[chosen], owner)]
        return table_of(rows, suffix_kind)

    def deal_contexts(found: Contexts, grams: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
        smallest, largest, one, _ = extremes(found.key, owner, owner)
        ranges = np.searchsorted(splitters, leading_grams(found.around[one], before), "right") * split
        ranges += (mix(grams[one]) % np.uint64(split)).astype(np.int64)
        edges = np.stack([found.first[one], found.last[one], smallest < largest], axis=1).astype(np.int32)
        return by_range(ranges, found.around[one], edges, smallest)

    def deal_windows(found: Contexts, grams: np.ndarray, owner: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
        """The same for common grams: hashes of windows, in ranges below 0."""
        smallest, largest, one, _ = extremes(found.key, owner, owner)
        windows, inside = window_hashes(found, one, length)
        row = np.nonzero(inside)[0]
        windows, grams = windows[inside], grams[one][row]
        smallest, largest, one, _ = extremes(windows, smallest[row], largest[row])
        windows = windows[one]
        # The lowest bit of a gram tells that the block alone has the window in several documents.
        grams = grams[one] & ~np.uint64(1) | (smallest < largest).astype(np.uint64)
        return by_range(-1 - (windows % np.uint64(buckets)).astype(np.int64), windows, grams, smallest)

    # For common grams, `keys` are hashes of windows, and `earliest` has the smallest document of each.
    repeats_kind = pa.schema(
        [("block", pa.int64()), ("grams", pa.binary()), ("keys", pa.binary()), ("windows", pa.binary()), ("earliest", pa.binary())]
    )

    def compare_windows(group: pa.Table) -> pa.Table:
        windows, grams, ids = unpack(group["around"], np.uint64), unpack(group["edges"], np.uint64), unpack(group["docs"], np.int64)
        owner = np.repeat(group["block"].to_numpy(), [len(x) // 8 for x in group["docs"].to_pylist()])
        smallest, _, _, inverse = extremes(windows, ids, ids)
        smallest = smallest[inverse]
        told = (smallest < ids) | (grams & np.uint64(1) == 1)
        found = by_range(owner[told], grams[told] | np.uint64(1), windows[told], smallest[told])
        return table_of([(b, g, w, b"", x) for b, (g, w, x) in found], repeats_kind)

    def sort_suffixes(group: pa.Table) -> pa.Table:
        if group["range"][0].as_py() < 0:
            return compare_windows(group)
        around = unpack(group["around"], np.uint8, before + length)
        first, last, several = unpack(group["edges"], np.int32, 3).T
        ids = unpack(group["docs"], np.int64)
        owner = np.repeat(group["block"].to_numpy(), [len(x) // 8 for x in group["docs"].to_pylist()])
        # Equal contexts are sorted once, with their smallest document.
        keys = context_keys(around, first, last)
        distinct, one, inverse = np.unique(keys, return_index=True, return_inverse=True)
        smallest = np.full(len(distinct), LAST)
        np.minimum.at(smallest, inverse, ids)
        windows = earlier_windows(around[one], first[one], last[one], smallest, length)[inverse]
        inside = (np.arange(before + 1) >= first[:, None]) & (np.arange(before + 1) <= last[:, None])
        windows |= (smallest[inverse] < ids)[:, None] & inside
        told = np.flatnonzero(windows.any(axis=1) | (several > 0))
        grams = gram_hashes(around[told, before : before + GRAM].ravel())[::GRAM] if len(told) else keys[told]
        packed = np.packbits(windows[told], axis=1)
        return table_of([(b, *x, b"") for b, x in by_range(owner[told], grams, keys[told], packed)], repeats_kind)

    kept_kind = StructType([field for field in dealt.schema if field.name != "block"] + [SPANS])

    def mark(group: pa.Table, repeats: pa.Table) -> pa.Table:
        group, texts, ids = block_texts(group)
        covered = np.zeros(len(texts.data) + 1, np.int32)
        places, hashes = anchors(texts, length) if repeats.num_rows else (None, None)
        common = pc.greater(pc.binary_length(repeats["earliest"]), 0)
        for told, repeated in ((repeats.filter(pc.invert(common)), repeated_contexts), (repeats.filter(common), repeated_windows)):
            if told.num_rows:
                at = places[np.isin(hashes, unpack(told["grams"], np.uint64))]
                owner = ids[np.searchsorted(texts.offsets, at, "right") - 1]
                anchor, j = np.nonzero(repeated(contexts(texts, at, length), owner, told, length))
                starts = at[anchor] - before + j
                np.add.at(covered, starts, 1)
                np.add.at(covered, starts + length, -1)
        removed = np.cumsum(covered[:-1]) > 0
        if whole_characters and len(removed):
            starts = np.flatnonzero(texts.data & 0xC0 != 0x80)
            removed = np.repeat(np.logical_and.reduceat(removed, starts), np.diff(np.append(starts, len(removed))))
        return group.drop_columns(["block"]).append_column("repeated", removed_spans(texts, removed))

    shared = dealt.groupBy("block").applyInArrow(name_grams, grams_type)
    shared = shared.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(keep_shared, grams_type)
    suffixes = (
        dealt.groupBy("block")
        .cogroup(shared.repartition(blocks, "block").groupBy("block"))
        .applyInArrow(take_suffixes, "range long, block long, around binary, edges binary, docs binary")
    )
    repeats = (
        suffixes.repartition(buckets, "range")
        .groupBy("range")
        .applyInArrow(sort_suffixes, "block long, grams binary, keys binary, windows binary, earliest binary")
    )
    marked = (
        dealt.groupBy("block")
        .cogroup(repeats.repartition(blocks, "block").groupBy("block"))
        .applyInArrow(mark, kept_kind)
    )
    return marked.select(*[F.col(c) if c in ("doc_id", "text") else F.col("row")[c].alias(c) for c in columns], "repeated")


def extremes(keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per distinct key: the smallest `low`, the largest `high` and one of its rows; and the key's number for every row."""
    distinct, one, inverse = np.unique(keys, return_index=True, return_inverse=True)
    smallest, largest = np.full(len(distinct), LAST), np.full(len(distinct), np.iinfo(np.int64).min)
    np.minimum.at(smallest, inverse, low)
    np.maximum.at(largest, inverse, high)
    return smallest, largest, one, inverse


def looked_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted key a row of `keys` that has it, and whether there is one."""
    order = np.argsort(keys)
    row = order[np.minimum(np.searchsorted(keys[order], wanted), len(keys) - 1)]
    return row, keys[row] == wanted


def repeated_contexts(found: Contexts, owner: np.ndarray, told: pa.Table, length: int) -> np.ndarray:
    """Which windows (columns) of a block's contexts stand in earlier documents, by what the ranges told it."""
    column = np.arange(length - GRAM + 1)
    smallest, _, _, inverse = extremes(found.key, owner, owner)
    row, known = looked_up(unpack(told["keys"], np.uint64), found.key)
    bits = unpack(told["windows"], np.uint8, -(-len(column) // 8))
    windows = np.unpackbits(bits[row], axis=1)[:, : len(column)].astype(bool) & known[:, None]
    later = owner > smallest[inverse]
    return windows | later[:, None] & (column >= found.first[:, None]) & (column <= found.last[:, None])


def repeated_windows(found: Contexts, owner: np.ndarray, told: pa.Table, length: int) -> np.ndarray:
    """The same for contexts of common grams, whose windows were compared one by one."""
    _, _, one, inverse = extremes(found.key, owner, owner)
    windows, inside = window_hashes(found, one, length)
    row, known = looked_up(unpack(told["keys"], np.uint64), windows.ravel())
    earliest = np.where(known, unpack(told["earliest"], np.int64)[row], LAST).reshape(windows.shape)
    return np.where(inside, earliest, LAST)[inverse] < owner[:, None]


def removed_spans(texts: Texts, removed: np.ndarray) -> pa.Array:
    """The runs of marked bytes of each text, counted from its start."""
    edge = np.zeros(len(removed) + 1, bool)
    edge[1:-1] = removed[1:] != removed[:-1]
    edge[texts.offsets] = True
    cuts = np.flatnonzero(edge)
    runs = np.flatnonzero(removed[cuts[:-1]]) if len(removed) else np.zeros(0, int)
    text = np.searchsorted(texts.offsets, cuts[runs], "right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array(cuts[runs] - texts.offsets[text]), pa.array(cuts[runs + 1] - texts.offsets[text] if len(runs) else runs)],
        ["start", "end"],
    )
    ends = np.searchsorted(text, np.arange(len(texts.offsets))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), spans)


def cut_spans(text: Column, spans: Column) -> Column:
    """The bytes of `text` outside the spans, concatenated."""
    whole = F.coalesce(text, F.lit("")).cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.octet_length(whole).cast("long")))
    kept = F.transform(
        F.arrays_zip(starts.alias("a"), ends.alias("b")),
        lambda s: F.substring(whole, (s["a"] + 1).cast("int"), (s["b"] - s["a"]).cast("int")),
    )
    return F.aggregate(kept, F.lit(b""), lambda all_, one: F.concat(all_, one))


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """The documents without passages of `length` bytes or more that an earlier one has.

    Documents of which nothing is left go. Those that were empty before stay; null texts become empty. `n_chars`,
    where there is one, follows the text.
    """

    def cut(docs: DataFrame) -> DataFrame:
        marked = mark_repeats(docs, length, whole_characters=True)
        rest = marked.withColumn("text", F.decode(cut_spans(F.col("text"), F.col("repeated")), "UTF-8"))
        if "n_chars" in docs.columns:
            rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        return rest.where("text != '' or size(repeated) = 0")

    return with_own_names(docs, ["doc_id", "text", "n_chars"], cut)


def digest_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once the fifty-byte strings of earlier documents are gone."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    span = F.col("repeated")
    return mark_repeats(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(span, F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]).alias("n_removed"),
        F.size(span).cast("long").alias("n_spans"),
        F.sha2(cut_spans(F.col("text"), span), 256).alias("kept_sha256"),
    )
