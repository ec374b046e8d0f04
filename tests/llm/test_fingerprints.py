"""Fingerprints against the similarity of the shingle sets themselves."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from pilotage.llm.fingerprints import BINS, as_hex, fingerprint, likeness


def shingles(text):
    found = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def compared(spark, pairs):
    frame = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "id int, a string, b string")
    prints = frame.select("id", fingerprint("a").alias("x"), fingerprint("b").alias("y"))
    rows = prints.select("id", as_hex(F.col("x")).alias("x"), as_hex(F.col("y")).alias("y"), likeness(F.col("x"), F.col("y")).alias("near"))
    return sorted(rows.collect())


def test_likeness_estimates_the_jaccard_similarity_whatever_the_length(spark):
    rng = random.Random(5)
    pairs = []
    for length in (8, 20, 60, 300, 3000):
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(12):
                a = [str(rng.randrange(10**6)) for _ in range(length)]
                kept = int(share * length)
                pairs.append((" ".join(a), " ".join(a[:kept] + [str(rng.randrange(10**6)) for _ in range(length - kept)])))
    near = np.array([row.near for row in compared(spark, pairs)])
    true = np.array([len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b)) for a, b in pairs])
    assert np.abs(near - true).max() < 0.35 and abs((near - true).mean()) < 0.01
    long = np.array([len(a.split()) >= 300 for a, _ in pairs])
    assert np.abs(near - true)[long].max() < 0.1


def test_odd_texts_have_a_defined_fingerprint(spark):
    rows = compared(spark, [(None, ""), (" \n", None), ("", "a"), ("a", "a"), ("One two", "one\ttwo "), ("a b", "b a"), ("x " * 200_000, "x x x x x")])
    assert [row.near for row in rows[:5]] == [1.0, 1.0, 0.0, 1.0, 1.0]
    assert rows[5].near < 0.2 and rows[6].near == 1.0
    assert rows[0].x == "" and len(rows[3].x) == BINS and rows[4].x == rows[4].y
    assert compared(spark, []) == []
