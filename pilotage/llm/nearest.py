"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample and small enough to send to every task. Every vector is filed under a leaf.
A query visits leaves in the order of a priority queue over the tree; how many is calibrated against exact results
of a sample of queries, widening the search until the wanted recall is reached. A query whose leaves hold too few
vectors goes on to further ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.llm.components import checkpointed

# Vectors that the tree is fitted on, at most; children of a node; vectors of the sample in a leaf, at most.
SAMPLE, CHILDREN, LEAF = 20_000, 8, 128
# Queries whose exact neighbours set the number of leaves to visit, and the share of neighbours to reach.
PROBES, RECALL = 200, 0.97
# Queries that are sent to all tasks at a time.
QUERIES = 20_000


class Tree(NamedTuple):
    """Node i has the centre centres[i] and the children from first[i] to last[i]; leaves have none."""

    centres: np.ndarray
    first: np.ndarray
    last: np.ndarray


def fit_tree(sample: np.ndarray, seed: int = 7) -> Tree:
    """Split unit vectors by k-means again and again, until at most LEAF are left or they can't be told apart."""
    rng = np.random.default_rng(seed)
    centres, first, last = [sample.mean(axis=0)], [0], [0]
    queue = [(0, sample)]
    for node, rows in queue:
        if len(rows) <= LEAF:
            continue
        means = rows[rng.choice(len(rows), min(CHILDREN, len(rows)), replace=False)]
        for _ in range(8):
            nearest = (rows @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)
            kept = np.unique(nearest)
            means = np.stack([rows[nearest == k].mean(axis=0) for k in kept])
        nearest = (rows @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)
        if len(np.unique(nearest)) < 2:
            continue
        first[node], last[node] = len(centres), len(centres) + len(means)
        for k, mean in enumerate(means):
            queue.append((len(centres), rows[nearest == k]))
            centres.append(mean)
            first.append(0)
            last.append(0)
    return Tree(np.array(centres), np.array(first), np.array(last))


def file_vectors(vectors: np.ndarray, tree: Tree) -> np.ndarray:
    """The leaf of each unit vector: from the root, always the nearest child."""
    node = np.zeros(len(vectors), np.int64)
    while True:
        inner = np.flatnonzero(tree.last[node] > 0)
        if not len(inner):
            return node
        for parent in np.unique(node[inner]):
            rows = inner[node[inner] == parent]
            means = tree.centres[tree.first[parent] : tree.last[parent]]
            node[rows] = tree.first[parent] + (vectors[rows] @ means.T - (means**2).sum(axis=1) / 2).argmax(axis=1)


def visit_leaves(query: np.ndarray, tree: Tree, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
    """The first `visits` leaves for a query, from a queue that always opens the nearest node met so far.

    With `held`, the vectors under each node, more leaves follow until they hold `least` vectors or all are open.
    """
    distance = (tree.centres**2).sum(axis=1) - 2 * tree.centres @ query
    queue, leaves = [(0.0, 0)], []
    while queue and (len(leaves) < visits or least > 0):
        _, node = heapq.heappop(queue)
        if tree.last[node]:
            for child in range(tree.first[node], tree.last[node]):
                heapq.heappush(queue, (distance[child], child))
        else:
            leaves.append(node)
            least -= held[node] if held is not None else 0
    return leaves


def unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that can be compared.

    Left out are null ids, and vectors that are null, empty, zero, or hold null or non-finite components.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))


def compare(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of `vectors` to each query other than itself, ties to the smaller id: query_id, vec_id, score."""
    vectors = vectors.sort_values("vec_id")
    ids, units, found = vectors["vec_id"].to_numpy(), unit(vectors["embedding"]), []
    for at in range(0, len(queries), 256):
        block = queries.iloc[at : at + 256]
        own, units_of = block["query_id"].to_numpy(), unit(block["embedding"])
        # Rounded, so that copies of one vector tie wherever they stand; the kept scores are computed anew below.
        near = np.round(units_of @ units.T, 12)
        near[own[:, None] == ids] = -np.inf
        least = np.partition(near, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
        row, vector = np.nonzero((near >= least) & (near > -np.inf))
        # By query, then the nearest first; vectors stand in the order of their ids.
        order = np.lexsort((vector, -near[row, vector], row))
        row, vector = row[order], vector[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row, vector = row[kept], vector[kept]
        score = np.einsum("ij,ij->i", units[vector], units_of[row])
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[vector], "score": score}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def best(pairs: DataFrame, k: int, *more: str) -> DataFrame:
    """The k nearest per query with their rank, ties to the smaller id."""
    # Tasks have cut their lists to k each, so what meets per query is k rows per part that it visited.
    found = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", *more)))
    return (
        pairs.groupBy("query_id")
        .agg(F.slice(found, 1, k).alias("found"))
        .select("query_id", F.posexplode("found").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score"), *[f"hit.{c}" for c in more])
    )


def leaves_to_visit(vectors: DataFrame, queries: DataFrame, tree: Tree, k: int) -> int:
    """How many leaves reach RECALL of the exact neighbours of PROBES queries, compared with every vector."""
    probes = queries.orderBy(F.xxhash64("query_id", F.lit("probe")), "query_id").limit(PROBES).toPandas()

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame) and len(probes):
                hits = compare(probes, frame, k)
                rows = frame.drop_duplicates("vec_id").set_index("vec_id").loc[hits["vec_id"]]
                yield hits.assign(leaf=file_vectors(unit(rows["embedding"]), tree) if len(rows) else [])

    exact = best(vectors.mapInPandas(search, "query_id long, vec_id long, score double, leaf long"), k, "leaf").toPandas()
    if not len(exact):
        return 1
    places = []
    for query, leaves in exact.groupby("query_id")["leaf"]:
        order = visit_leaves(unit(probes.loc[probes["query_id"] == query, "embedding"])[0], tree, len(tree.first))
        places += [order.index(leaf) for leaf in leaves]
    return 1 + int(np.quantile(places, RECALL, method="higher"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k nearest vectors found for each query: query_id, rank (from 1), vec_id and score (cosine).

    Both frames have vec_id and embedding. Ties go to the smaller id; a vector with the query's own id is not its
    neighbour. Vectors that can't be compared take no part (see `usable`). Vectors of each length have a tree of their
    own, so a table should hold few lengths.
    """
    vectors, queries = usable(vectors), usable(queries)
    length = F.size("embedding")
    lengths = [row[0] for row in queries.groupBy(length).count().collect()] or [0]
    return reduce(DataFrame.unionAll, [neighbours_of_length(vectors.where(length == n), queries.where(length == n), k) for n in sorted(lengths)])


def neighbours_of_length(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors of each query, all of one length."""
    queries = queries.withColumnRenamed("vec_id", "query_id")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    tree = fit_tree(unit(sample["embedding"]) if len(sample) else np.zeros((1, 1)))
    visits = leaves_to_visit(vectors, queries, tree, k)

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=file_vectors(unit(frame["embedding"]), tree))

    # Neighbouring leaves lie together, and a large one is spread over several tasks.
    filed = vectors.mapInPandas(file, "vec_id long, embedding array<double>, leaf long")
    filed = checkpointed(filed.repartitionByRange("leaf", "vec_id").sortWithinPartitions("leaf"))
    sizes = filed.groupBy("leaf").count().toPandas().set_index("leaf")["count"]
    held = sizes.reindex(range(len(tree.first)), fill_value=0).to_numpy()

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            leaves = [
                visit_leaves(unit(pd.Series([embedding]))[0], tree, visits, held, k + own)
                for embedding, own in zip(frame["embedding"], frame["own"])
            ]
            yield frame[["query_id", "embedding"]].assign(leaves=leaves)

    # Vectors with the query's own id are not its neighbours, so they don't count among those it has to meet.
    own = filed.groupBy(F.col("vec_id").alias("query_id")).agg(F.count("*").alias("own"))
    asked = queries.join(own, "query_id", "left").fillna(0, "own")
    asked = checkpointed(asked.mapInPandas(visit, "query_id long, embedding array<double>, leaves array<long>"))
    blocks = 1 + asked.count() // QUERIES
    found = [search_leaves(filed, asked.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block), k) for block in range(blocks)]
    return best(reduce(DataFrame.unionAll, found), k)


def search_leaves(filed: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The k nearest vectors that each task holds in the leaves that a block of queries visits.

    The queries go to the tasks; the vectors stay where they are.
    """
    asked = asked.toPandas()
    visited = asked.drop(columns="leaves").join(asked["leaves"].explode().rename("leaf")).groupby("leaf")

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        for frame in frames:
            hits = [compare(visited.get_group(leaf), rows, k) for leaf, rows in frame.groupby("leaf") if leaf in visited.groups]
            found = pd.concat([found, *hits]).sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)
        yield found

    return filed.mapInPandas(search, "query_id long, vec_id long, score double")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
