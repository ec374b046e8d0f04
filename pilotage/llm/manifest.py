"""A Merkle manifest of a dataset: one digest for all of it, and for every row a proof that it belongs there.

Rows of a group (a language, say) are the leaves of a tree in which up to BRANCH neighbours share a parent, and the
groups' roots are the leaves of one more tree. Digests are hexadecimal SHA-256, a parent's taken over its children's.

Trees are worked through forward in time. Each node's digest is a message to its parent, and a queue ordered by the
receiver's label hands a node all its messages when its turn comes. A task does so for a block of neighbouring leaves;
what leaves the block waits in a table that Spark shuffles to the task of the block above. A sweep back from the root
then passes each node's proof on to its children, down to the leaves.
"""

from __future__ import annotations

import hashlib
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotage.llm.components import checkpointed, small_side
from pilotage.operators.ordering import running_totals

BRANCH = 8
# Levels that one task climbs, and the leaves below them.
LEVELS = 3
BLOCK = BRANCH**LEVELS

PROOF = "array<struct<before: string, after: string>>"


def digest(*fields: Column) -> Column:
    """SHA-256 of fields, each as `-` if it is null, else as its UTF-8 length, a colon and its text."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


Node = tuple[tuple[int, int], list[str]]


def climb(leaves: list[str], levels: int) -> tuple[str, list[Node]]:
    """The digest `levels` above some neighbouring leaves, and all inner nodes with their children, lowest first."""
    top, nodes = leaves[0], []
    queue = [((1, place // BRANCH), place, leaf) for place, leaf in enumerate(leaves)] if levels else []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        nodes.append((label, children))
        top = hashlib.sha256("".join(children).encode()).hexdigest()
        level, place = label
        if level < levels:
            heappush(queue, ((level + 1, place // BRANCH), place, top))
    return top, nodes


def prove(count: int, nodes: list[Node], above: list[dict]) -> list[list[dict]]:
    """The proofs of `count` leaves, from that of the node above them all: siblings before and after, lowest first."""
    if not nodes:
        return [above]
    proofs = {nodes[-1][0]: above}
    for label, children in reversed(nodes):
        level, place = label
        rest = proofs.pop(label)
        for k, _ in enumerate(children):
            step = {"before": "".join(children[:k]), "after": "".join(children[k + 1 :])}
            proofs[level - 1, place * BRANCH + k] = [step, *rest]
    return [proofs[0, place] for place in range(count)]


def height(size: int) -> int:
    """Levels that a block climbs in a tree with `size` nodes on the block's lowest level."""
    levels = 0
    while levels < LEVELS and size > 1:
        size, levels = -(-size // BRANCH), levels + 1
    return levels


def numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """Add place (from 0) and size to the leaves of each tree."""
    rows = leaves.withColumn("one", F.lit(1).cast("long")).withColumn("key", F.struct(*order))
    rows = running_totals(checkpointed(rows), ["tree"], "key", ["one"])
    sizes = checkpointed(leaves.groupBy("tree").agg(F.count("*").alias("size")))
    return checkpointed(rows.join(small_side(sizes), "tree").select(*leaves.columns, (F.col("cum_one") - 1).alias("place"), "size"))


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK).cast("long"))


def rise(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, and what is left of the trees after each climb, up to one node (tree, place 0, digest) a tree."""

    def top(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size = group["size"][0].as_py()
        found, _ = climb(group["digest"].to_pylist(), height(size))
        return pa.table({"tree": group["tree"][:1], "place": group["block"][:1], "size": [-(-size // BLOCK)], "digest": [found]})

    rounds = [leaves]
    while (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
        nodes = in_blocks(rounds[-1]).select("tree", "block", "place", "size", "digest")
        rounds.append(checkpointed(nodes.groupBy("tree", "block").applyInArrow(top, "tree string, place long, size long, digest string")))
    return rounds


def descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with a proof each, and all columns of `above`, which has a row with a proof for every tree."""
    carried = [c for c in above.columns if c not in ("tree", "proof")]

    def down(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        _, nodes = climb(group["digest"].to_pylist(), height(group["size"][0].as_py()))
        proofs = prove(len(group), nodes, above["proof"][0].as_py())
        kept = group.drop_columns(["block", "size"])
        for name in carried:
            kept = kept.append_column(name, pa.array([above[name][0].as_py()] * len(group), above.schema.field(name).type))
        return kept.append_column("proof", pa.array(proofs, above.schema.field("proof").type))

    above = above.withColumn("block", F.lit(0).cast("long"))
    for nodes in reversed(rounds[:-1] or rounds):
        schema = ", ".join(f"`{c}` {t}" for c, t in nodes.drop("size").dtypes + above.select(*carried, "proof").dtypes)
        held = in_blocks(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(down, schema)
        above = held.select("tree", F.col("place").alias("block"), *carried, "proof")
    return held


def manifest(rows: DataFrame, group: str, key: str) -> DataFrame:
    """The rows (with a column digest) with subroot, root and proof.

    Leaves of a group ascend by `key`, equal keys by digest; groups ascend by their UTF-8 bytes, the null group first.
    Other columns are kept; each must be unlike the ones added. No rows give no manifest.
    """
    others = [c for c in rows.columns if c != "digest"]
    leaves = rows.select(
        # A mark before each name keeps the null group apart from an empty name, and ahead of it.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        "digest", F.col(key).alias("rank"), F.struct(*others).alias("row"),
    )
    rounds = rise(numbered(leaves, "rank", "digest"))
    subroots = rounds[-1].select(F.lit("").alias("tree"), F.col("tree").alias("rank"), "digest")
    over = rise(numbered(subroots, "rank"))
    top = over[-1].select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    groups = descend(over, top).select(F.col("rank").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return descend(rounds, checkpointed(groups)).select("row.*", "digest", "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof: the manifest's root, unless the leaf was changed."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
