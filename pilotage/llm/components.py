"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checkpointed(frame: DataFrame) -> DataFrame:
    """Write a frame to the cluster's shared checkpoint folder and read it from there.

    The files stay, like those of Spark's own checkpoints. Unlike these, a written table carries no constraints of
    the plan behind it, which multiply with every round of a loop. A local session without `spark.checkpoint.dir`
    gets a temporary folder; on a cluster the setting is needed.
    """
    spark = frame.sparkSession
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="checkpoint-")
        spark.sparkContext.setCheckpointDir(folder)
    path = f"{folder}/{uuid.uuid4()}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def with_own_names(docs: DataFrame, used: Sequence[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `change` while all columns but `used` have names that clash with none of its own; give the same columns back."""
    plain = [name if name in used else f"other {k}" for k, name in enumerate(docs.columns)]
    return change(docs.toDF(*plain)).select(*plain).toDF(*docs.columns)


# Rows of a few numbers each that may be sent to every executor.
SMALL_ROWS = 200_000


def small_side(frame: DataFrame) -> DataFrame:
    """A written frame as the side of a join: sent to every executor if it is small, else shuffled."""
    return F.broadcast(frame) if frame.count() <= SMALL_ROWS else frame


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by edges from each node to the smallest one that it is connected with there."""
    batches = list(batches)
    if not batches:
        return
    ends = [np.concatenate([batch.column(k).to_numpy() for batch in batches]) for k in (0, 1)]
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = places[: len(ends[0])], places[len(ends[0]) :]
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        # Both ends and what they pointed to follow the smaller root.
        for place in (a, b, root[a], root[b]):
            np.minimum.at(root, place, least)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(nodes))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[root[moved]]), pa.array(nodes[moved])], ["a", "b"])


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component` (one of its nodes) for every node of the edges (a, b: long).

    Each round connects the edges within partitions, lets every node follow the smallest one found, and keeps only
    edges between nodes that were followed. Node ids should be hashes, so that each round leaves a fraction of the
    nodes, whatever the shape of the graph.
    """

    def shrunk(a: str, b: str, edges: DataFrame) -> DataFrame:
        ordered = edges.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        return checkpointed(ordered.distinct().mapInArrow(stars, "a long, b long"))

    edges = shrunk("a", "b", edges)
    rounds = []
    while not edges.isEmpty():
        both = edges.unionAll(edges.select("b", "a"))
        follows = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("next")))
        rounds.append(follows)
        ends = edges.join(follows.select(F.col("node").alias("a"), F.col("next").alias("x")), "a").join(
            follows.select(F.col("node").alias("b"), F.col("next").alias("y")), "b"
        )
        edges = shrunk("x", "y", ends)
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # A node's component is where it ends up after all rounds; a node that left the graph has arrived.
    found = rounds[-1].select("node", F.col("next").alias("component"))
    for follows in reversed(rounds[:-1]):
        later = found.select(F.col("node").alias("next"), "component")
        found = follows.join(later, "next", "left").select("node", F.coalesce("component", "next").alias("component"))
    return checkpointed(found)
