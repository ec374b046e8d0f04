"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pilotage.llm import negatives


def brute_force(rows, step, positives, per_positive):
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows]
    found = set()
    for anchor, own, vector in (row for row in rows if row[0] % step == 0):
        scored = sorted((-int(vector @ v), i, label) for i, label, v in rows if i != anchor and len(v) == len(vector))
        for above, positive, _ in [hit for hit in scored if hit[2] == own][:positives]:
            close = [(i, -s) for s, i, label in scored if label != own and 30 * -above <= 100 * -s <= 90 * -above]
            found |= {(anchor, positive, k + 1, i, -above, s) for k, (i, s) in enumerate(close[:per_positive])}
    return found


@pytest.mark.parametrize("size, spread", [(5, 0.3), (64, 0.05), (64, 1.0), (130, 0.5)])
def test_results_equal_brute_force(spark, monkeypatch, size, spread):
    # Several blocks of anchors, and many rounds within a task.
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(size)
    centres = rng.normal(size=(4, size))
    vectors = np.round(centres[rng.integers(0, 4, 600)] + spread * rng.normal(size=(600, size)), 2)
    vectors[100:140] = vectors[7]
    rows = [(i, int(rng.integers(0, 3)), v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert {tuple(row) for row in got} == brute_force(rows, 10, 3, 4) and len(got) == len({tuple(row) for row in got})


def test_rows_that_cannot_be_compared_take_no_part(spark):
    odd = [(10, 1, None), (11, None, [1.0, 0.5]), (12, 1, [float("nan"), 1.0]), (13, 1, [None, 1.0]), (14, 1, [])]
    odd += [(None, 1, [1.0, 0.5]), (15, 1, [1e300, 0.0]), (16, 1, [1.0])]
    good = [(0, 1, [1.0, 0.5]), (1, 1, [1.0, 0.5]), (2, 2, [0.5, 0.5])]
    frame = spark.createDataFrame(odd + good, "vec_id long, label int, embedding array<double>").withColumn("codes", F.lit("x"))
    got = negatives.hard_negatives(frame, F.col("vec_id") == 0)
    assert [tuple(row) for row in got.collect()] == [(0, 1, 1, 2, 81920, 49152)]
    assert negatives.hard_negatives(frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_intervals_hold_the_product_and_exclude_most_pairs():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(300, 64)) / 8).astype(np.int64)
    rows = negatives.Rows(np.arange(300), np.zeros(300), vectors, *negatives.encode(vectors))
    lower, upper = negatives.intervals(rows, rows)
    product = vectors @ vectors.T
    assert (lower <= product).all() and (product <= upper).all()
    assert (upper - lower).mean() < 0.7 * np.linalg.norm(vectors, axis=1).mean() ** 2
