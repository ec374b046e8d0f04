"""The manifest against trees built level by level in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pilotage.llm.manifest import digest, fold, manifest, siblings


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root and each leaf's siblings, level by level."""
    level, at, beside = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for leaf, place in enumerate(at):
            run = level[place // 8 * 8 : place // 8 * 8 + 8]
            beside[leaf] += run[: place % 8] + run[place % 8 + 1 :]
            at[leaf] = place // 8
        level = [sha(*level[k : k + 8]) for k in range(0, len(level), 8)]
    return level[0], beside


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1, 513], [1200, 2, 0, 64]])
def test_roots_and_proofs_equal_those_of_plain_trees(spark, sizes):
    names = [None, "", "b", "é"]
    rows = [(k, names[g], f"{g}:{k}") for g, size in enumerate(sizes) for k in range(size)]
    frame = spark.createDataFrame(rows, "id long, `group` string, place string").withColumn("digest", digest(F.col("place")))
    proved = manifest(frame.repartition(3), "group", "id")
    got = {
        row.place: row
        for row in proved.select("*", siblings(F.col("proof")).alias("beside"), fold(F.col("digest"), F.col("proof")).alias("folded")).collect()
    }
    trees = [tree([sha(f"{len(f'{g}:{k}')}:{g}:{k}") for k in range(size)]) for g, size in enumerate(sizes) if size]
    root, above = tree([subroot for subroot, _ in trees])
    held = [g for g, size in enumerate(sizes) if size]
    assert len(got) == len(rows)
    for g, (subroot, beside), over in zip(held, trees, above):
        for k, own in enumerate(beside):
            row = got[f"{g}:{k}"]
            assert (row.subroot, row.root, row.folded, row.beside) == (subroot, root, root, "".join(own + over))


def test_a_changed_row_and_repeated_rows(spark):
    frame = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", None), (None, "a", "y")], "id long, `group` string, text string")
    proved = manifest(frame.withColumn("digest", digest(F.col("id"), F.col("text"))), "group", "id")
    assert proved.count() == 4
    changed = proved.select("root", fold(digest(F.col("id"), F.lit("changed")), F.col("proof")).alias("folded")).collect()
    assert all(row.folded != row.root for row in changed)
    assert manifest(frame.withColumn("digest", F.lit("")).limit(0), "group", "id").count() == 0


def test_fields_are_framed_so_that_they_cannot_run_together(spark):
    row = spark.range(1).select(digest(F.lit("é"), F.lit(None), F.lit(12), F.lit("")).alias("digest")).first()
    assert row.digest == sha("2:é-2:120:")
