"""An exact similarity join on word shingles, with PartEnum signatures, and the groups that its links form.

Two sets can only be similar if they differ in few elements. So the domain of shingles is cut into partitions, some
more than half of those differences, and each partition into three parts. In one partition at least, two similar
sets differ in one element or none, and so agree on two of its parts. Each set therefore signs every pair of parts;
sets that share no signature are not similar. Sizes are cut into bands, because the number of differences depends
on them, and a set signs for its own band and the next.

Strangers share a signature now and then, and the more documents there are, the more such chances join up into huge
clusters. So sets that meet in twos and threes are first checked by their sketches: counts of their shingles in a few
slots, which differ by no more than the sets do. What is left forms clusters. Inside these, sets are compared exactly,
in tiles of bounded size, and only as many links leave a tile as connect its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.llm.components import checkpointed, connected_components, small_side
from pilotage.llm.words import LOWER, Texts, find_words, hash_runs, hash_words, mix, parts

# Shingles whose signatures meet in one task, and sets that are compared in one tile.
BUCKET_SHINGLES, TILE = 1_000_000, 512
# Sets with one signature that are checked pair by pair; where more meet, all go into one cluster.
PAIRED = 4
# Parts of a partition.
PARTS = 3
# Slots in which shingles are counted, and the strips that are summed apart: a fixed size, whatever the input.
SLOTS, STRIPS = 1 << 18, 16


class Sets(NamedTuple):
    """Sorted distinct shingle hashes, the text each belongs to, and the size and fingerprint of each text's set."""

    shingles: np.ndarray
    text: np.ndarray
    sizes: np.ndarray
    prints: np.ndarray


def shingle_sets(texts: Texts, length: int) -> Sets:
    """The set of `length`-word shingles of each text, A-Z in lower case.

    A text with fewer words has its whole word sequence as one shingle; without words its set is empty.
    """
    data = LOWER[texts.data]
    words = find_words(Texts(data, texts.offsets))
    hashes = hash_words(data, words.starts, words.ends)
    count = len(texts.offsets) - 1
    runs = hash_runs(hashes, length)
    within = words.text[: len(runs)] == words.text[length - 1 :][: len(runs)]
    shingles, owner = [runs[within]], [words.text[: len(runs)][within]]
    held = np.bincount(words.text, minlength=count)
    first = np.cumsum(held) - held
    for short in range(1, length):
        few = np.flatnonzero(held == short)
        shingles.append(mix(hash_runs(hashes, short)[first[few]] + np.uint64(short)))
        owner.append(few)
    shingles, owner = np.concatenate(shingles), np.concatenate(owner)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    shingles, owner = shingles[new], owner[new]
    sizes = np.bincount(owner, minlength=count)
    prints = mix(sizes.astype(np.uint64))
    np.add.at(prints, owner, mix(shingles + np.uint64(1)))
    return Sets(shingles, owner, sizes, prints.view(np.int64))


def size_bands(percent: int) -> np.ndarray:
    """The smallest size of each band. Sets of similar size are in one band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


def shingle_slots(shingles: np.ndarray) -> np.ndarray:
    return (mix(shingles + np.uint64(3)) % np.uint64(SLOTS)).astype(np.int64)


def common_slots(docs: DataFrame, length: int) -> np.ndarray:
    """Which of SLOTS hash slots hold shingles that far more documents have than usual, counted over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, texts in parts(batch):
                held += np.bincount(shingle_slots(shingle_sets(texts, length).shingles), minlength=SLOTS)
        strips = held.reshape(-1, SLOTS // STRIPS).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(STRIPS)), pa.array([strip.tobytes() for strip in strips], pa.binary())], ["strip", "held"]
        )

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(held, np.int64) for held in group["held"].to_pylist())
        return pa.table({"strip": group["strip"][:1], "held": pa.array([total.tobytes()], pa.binary())})

    counted = docs.select("text").mapInArrow(count, "strip long, held binary").groupBy("strip").applyInArrow(add, "strip long, held binary")
    strips = {row["strip"]: np.frombuffer(row["held"], np.int64) for row in counted.collect()}
    held = np.concatenate([strips.get(k, np.zeros(SLOTS // STRIPS, np.int64)) for k in range(STRIPS)])
    return held > 2 * held.mean() + 30


def signatures(sets: Sets, chosen: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signature hashes of the chosen texts' sets, and the text of each.

    Shingles in `common` slots are left out: similar sets differ in no more elements without them, and passages that
    many documents share then don't bring strangers together.
    """
    starts = size_bands(percent)
    own = np.searchsorted(starts, sets.sizes, "right") - 1
    often = common[shingle_slots(sets.shingles)]
    rare = sets._replace(shingles=sets.shingles[~often], text=sets.text[~often])
    first, first_text = leading_shingles(sets, often, percent)
    signs, owners = [], []
    for band in (own, own + 1):
        largest = starts[band + 1] - 1
        differences = 2 * largest * (100 - percent) // (100 + percent)
        # Half the differences may each spoil a partition; the spare ones make up for parts without elements.
        spare = 1 + differences // 16
        # Sets too small to differ at all are similar to equal ones only, and those have one fingerprint.
        partitions = np.where(chosen & (differences > 0), differences // 2 + spare, 0)
        found, text, empty = sign_parts(rare, partitions, band)
        signs.append(found[~empty])
        owners.append(text[~empty])
        # Nothing in common says nothing, so empty choices don't sign. Where a set has as many of them as spare
        # partitions, similar sets might agree on these alone: such sets also sign by their leading shingles.
        thin = (partitions > 0) & (np.bincount(text[empty], minlength=len(partitions)) >= spare)
        led = thin[first_text]
        signs.append(mix(first[led] ^ mix(band[first_text[led]].astype(np.uint64))))
        owners.append(first_text[led])
    return np.concatenate(signs), np.concatenate(owners)


def leading_shingles(sets: Sets, often: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """So many of each set's first shingles, in an order common to all sets, that similar sets share one of them."""
    order = np.lexsort((sets.shingles, often, sets.text))
    begin = np.cumsum(sets.sizes) - sets.sizes
    needed = sets.sizes - -(-percent * sets.sizes // 100) + 1
    rank = np.arange(len(order)) - begin[sets.text]
    led = order[rank < needed[sets.text]]
    return sets.shingles[led], sets.text[led]


def sign_parts(sets: Sets, partitions: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A signature for each choice of all but one part of each partition, its text, and whether it has no element."""
    begin = np.cumsum(partitions) - partitions
    kept = partitions[sets.text] > 0
    shingles, text = sets.shingles[kept], sets.text[kept]
    spread = mix(shingles ^ np.uint64(0xA5A5A5A5))
    cell = begin[text] + ((spread >> np.uint64(32)) % partitions[text].astype(np.uint64)).astype(np.int64)
    part = ((spread & np.uint64(0xFFFFFFFF)) % np.uint64(PARTS)).astype(np.int64)
    sums = np.zeros((int(partitions.sum()), PARTS), np.uint64)
    np.add.at(sums, (cell, part), mix(shingles + np.uint64(2)))
    owner = np.repeat(np.arange(len(partitions)), partitions)
    choice = (np.arange(len(owner)) - begin[owner])[:, None] * PARTS + np.arange(PARTS)
    rest = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums
    label = choice.astype(np.uint64) | (band[owner].astype(np.uint64) << np.uint64(48))[:, None]
    return mix(rest ^ mix(label)).ravel(), np.repeat(owner, PARTS), (rest == 0).ravel()


def sign(docs: DataFrame, length: int, percent: int, buckets: int) -> DataFrame:
    """Signatures and fingerprints of all sets, packed by signature bucket."""
    common = common_slots(docs, length)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in parts(batch):
                sets = shingle_sets(texts, length)
                # Copies sign once.
                chosen = np.zeros(len(sets.sizes), bool)
                chosen[np.unique(sets.prints, return_index=True)[1]] = True
                signs, owner = signatures(sets, chosen & (sets.sizes > 0), percent, common)
                bucket = (signs % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                ends = np.append(starts[1:], len(order))
                signs, prints = signs[order], sets.prints[owner[order]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, pa.int64()),
                        pa.array([signs[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                        pa.array([prints[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["bucket", "signs", "prints"],
                )

    return docs.select("text").mapInArrow(pack, "bucket long, signs binary, prints binary")


def shared_signatures(group: pa.Table) -> pa.Table:
    """Edges between the fingerprints of sets that share a signature: all pairs of a few, or each to the smallest one."""
    signs = np.frombuffer(b"".join(group["signs"].to_pylist()), np.uint64)
    prints = np.frombuffer(b"".join(group["prints"].to_pylist()), np.int64)
    order = np.argsort(signs, kind="stable")
    signs, prints = signs[order], prints[order]
    # Most signatures are held by one set only.
    shared = np.zeros(len(signs), bool)
    shared[1:] = signs[1:] == signs[:-1]
    shared[:-1] |= shared[1:]
    signs, prints = signs[shared], prints[shared]
    order = np.lexsort((prints, signs))
    signs, prints = signs[order], prints[order]
    new = np.ones(len(signs), bool)
    new[1:] = (signs[1:] != signs[:-1]) | (prints[1:] != prints[:-1])
    signs, prints = signs[new], prints[new]
    first = np.ones(len(signs), bool)
    first[1:] = signs[1:] != signs[:-1]
    starts = np.flatnonzero(first)
    widths = np.diff(np.append(starts, len(signs)))
    few = np.repeat(widths <= PAIRED, widths)
    smallest = np.repeat(prints[starts], widths)
    stars = np.stack([smallest, prints])[:, ~few & (smallest != prints)]
    pairs = [np.zeros((2, 0), np.int64)]
    for step in range(1, PAIRED):
        together = few[step:] & (signs[step:] == signs[:-step])
        pairs.append(np.stack([prints[:-step][together], prints[step:][together]]))
    stars, pairs = np.unique(stars, axis=1), np.unique(np.concatenate(pairs, axis=1), axis=1)
    edges = np.concatenate([stars, pairs], axis=1)
    return pa.table({"a": edges[0], "b": edges[1], "paired": np.arange(edges.shape[1]) >= stars.shape[1]})


def sketches(sets: Sets) -> pa.Array:
    """Per set the counts of its shingles in slots, a byte each: a power of two of them, for two to four shingles a slot."""
    slots = np.left_shift(1, np.ceil(np.log2(np.maximum(sets.sizes / 4, 16))).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(slots)])
    slot = (mix(sets.shingles + np.uint64(5)) & (slots[sets.text] - 1).astype(np.uint64)).astype(np.int64)
    counts = np.minimum(np.bincount(ends[sets.text] + slot, minlength=ends[-1]), 255).astype(np.uint8)
    return pa.Array.from_buffers(
        pa.binary(), len(slots), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(counts.tobytes())]
    )


def sketch_distance(a: bytes, b: bytes) -> int:
    """At most the number of shingles that one of two sets has and the other has not."""
    x, y = np.frombuffer(a, np.uint8).astype(np.int64), np.frombuffer(b, np.uint8).astype(np.int64)
    slots = min(len(x), len(y))
    return int(np.abs(x.reshape(-1, slots).sum(axis=0) - y.reshape(-1, slots).sum(axis=0)).sum())


def near_pairs(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches don't rule out a similarity of `percent`; sketched: print, n_shingles, sketch."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = [sketch_distance(x, y) for x, y in zip(batch["sketch_a"].to_pylist(), batch["sketch_b"].to_pylist())]
            near = np.array(distances, np.int64) * (100 + percent) <= batch["sizes"].to_numpy() * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    a = sketched.select(F.col("print").alias("a"), F.col("n_shingles").alias("size_a"), F.col("sketch").alias("sketch_a"))
    b = sketched.select(F.col("print").alias("b"), F.col("n_shingles").alias("size_b"), F.col("sketch").alias("sketch_b"))
    met = pairs.select("a", "b").join(a, "a").join(b, "b")
    return met.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "sketch_a", "sketch_b").mapInArrow(
        keep, "a long, b long"
    )


def similar(group: pa.Table, percent: int) -> pa.Table:
    """Links between the sets of a tile, as many as connect what is similar."""
    prints = group["print"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    # A shingle of one set only adds to its size.
    shared = np.zeros(len(shingles), bool)
    shared[1:] = shingles[1:] == shingles[:-1]
    shared[:-1] |= shared[1:]
    shingles, owner = shingles[shared], owner[shared]
    starts = np.flatnonzero(np.concatenate([[True], shingles[1:] != shingles[:-1]])) if len(shingles) else np.zeros(0, int)
    ends = np.append(starts[1:], len(shingles))
    run = np.repeat(np.arange(len(starts)), ends - starts)
    by_set = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_set], np.arange(len(sets) + 1))
    group_of, links = np.arange(len(sets)), []
    for i in range(len(sets)):
        runs = run[by_set[bounds[i] : bounds[i + 1]]]
        widths = ends[runs] - starts[runs]
        places = np.repeat(starts[runs] - np.cumsum(widths) + widths, widths) + np.arange(widths.sum())
        common = np.bincount(owner[places], minlength=len(sets))
        linked = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (group_of != group_of[i]))
        for j in linked.tolist():
            if group_of[j] != group_of[i]:
                group_of[group_of == group_of[j]] = group_of[i]
                links.append((prints[i], prints[j]))
    links = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def chunked(clusters: DataFrame) -> DataFrame:
    """Give each clustered set the number of chunks that its cluster is cut into: print, doc_id, component, chunks."""
    large = clusters.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") > TILE // 2)
    chunks = F.ceil(F.coalesce("members", F.lit(1)) / F.lit(TILE // 2)).cast("int").alias("chunks")
    # Only large clusters are looked up, and these are few.
    return clusters.join(small_side(checkpointed(large)), "component", "left").select("print", "doc_id", "component", chunks)


def tiles(shared: int) -> Column:
    """The tiles that a set with print, component and chunks is compared in.

    Small clusters go to `shared` tiles together. A large one is cut into chunks, and each two chunks meet in a tile.
    """
    chunks = F.col("chunks")
    own = F.pmod(F.xxhash64("print"), chunks).cast("int")
    met = F.transform(
        F.sequence(F.lit(0), chunks - 1),
        lambda other: F.struct(F.col("component").alias("of"), F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    small = F.struct(
        F.pmod(F.xxhash64("component"), F.lit(shared)).alias("of"), F.lit(-1).alias("i"), F.lit(-1).alias("j")
    )
    return F.when(chunks == 1, F.array(small)).otherwise(met)


def similar_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Two documents are linked if their sets of `length`-word shingles have a Jaccard similarity of `percent` or more.
    Documents without words (null texts too) are linked with nothing, and a null doc_id has a null component.
    Repeated rows are kept and linked. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch):
                sets = shingle_sets(texts, length)
                prints = pa.array(sets.prints, mask=sets.sizes == 0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets.sizes, pa.int64()), prints, sketches(sets)],
                    ["doc_id", "n_shingles", "print", "sketch"],
                )

    sized = checkpointed(docs.mapInArrow(measure, "doc_id long, n_shingles long, print long, sketch binary"))
    first = sized.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    buckets = 1 + (sized.agg(F.sum("n_shingles")).first()[0] or 0) // BUCKET_SHINGLES
    named = docs.where("doc_id is not null")
    # Explicit numbers of partitions: these groups are small in bytes but long in work, and should not be merged.
    signed = sign(named, length, percent, buckets).repartition(buckets, "bucket")
    met = checkpointed(signed.groupBy("bucket").applyInArrow(shared_signatures, "a long, b long, paired boolean").distinct())
    sketched = sized.where("print is not null").select("print", "n_shingles", "sketch").dropDuplicates(["print"])
    candidates = met.where("not paired").select("a", "b").unionAll(near_pairs(met.where("paired"), sketched, percent))
    clusters = checkpointed(connected_components(candidates).withColumnRenamed("node", "print").join(first, "print"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch):
                sets = shingle_sets(texts, length)
                bounds = np.searchsorted(sets.text, np.arange(part.num_rows + 1))
                shingles = [sets.shingles[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                # Another row of the same doc_id may hold another text.
                right = pa.array(part.column("print").to_numpy() == sets.prints)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(name) for name in ("print", "component", "chunks")], pa.array(shingles, pa.binary())],
                    ["print", "component", "chunks", "shingles"],
                ).filter(right)

    shared = 1 + clusters.count() // TILE
    wanted = named.join(small_side(checkpointed(chunked(clusters))), "doc_id").select("text", "print", "component", "chunks")
    compared = wanted.mapInArrow(fetch, "print long, component long, chunks int, shingles binary")
    links = (
        compared.select(F.explode(tiles(shared)).alias("tile"), "print", "shingles")
        .repartition(2 * shared, "tile")
        .groupBy("tile")
        .applyInArrow(lambda group: similar(group, percent), "a long, b long")
    )
    groups = connected_components(links).withColumnRenamed("node", "print")
    labelled = first.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_print = labelled.join(smallest, "component").select("print", "component_id")
    return sized.join(by_print, "print", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones (see `similar_groups`): the one with the smallest doc_id, an integer.

    All rows of a doc_id stay or go together; rows with a null doc_id stay.
    """
    groups = similar_groups(docs, length, percent)
    others = checkpointed(groups.where("doc_id != component_id").select("doc_id").distinct())
    return docs.join(small_side(others), "doc_id", "left_anti")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"), length=4, percent=85)
