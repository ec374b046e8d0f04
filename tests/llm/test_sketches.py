"""Sketches rule out pairs of sets that only share a signature, and never a similar pair."""

import numpy as np
import pyarrow as pa

from pilotage.llm import jaccard
from pilotage.llm.words import Texts


def shingle_sets(texts):
    data = [text.encode() for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(text) for text in data])])
    return jaccard.shingle_sets(Texts(np.frombuffer(b"".join(data), np.uint8), offsets), 5)


def test_sketches_differ_by_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    # Texts made up for the test: random words, with more and more of them replaced.
    words = [f"w{n}" for n in rng.integers(0, 9999, 400)]
    texts = [" ".join([*words[: 400 - cut], *(f"x{cut}y{n}" for n in range(cut // 2))]) for cut in (0, 1, 9, 60, 200, 395, 400)]
    sets = shingle_sets(texts)
    sketches = jaccard.sketches(sets).to_pylist()
    own = [set(sets.shingles[sets.text == k].tolist()) for k in range(len(texts))]
    for i, a in enumerate(own):
        for j, b in enumerate(own):
            assert jaccard.sketch_distance(sketches[i], sketches[j]) <= len(a ^ b)


def test_strangers_with_one_signature_form_no_cluster(spark):
    # Texts made up for the test.
    texts = [" ".join(f"{name}{n}" for n in range(300)) for name in "ab"] + [" ".join(f"a{n}" for n in range(2, 300))]
    sets = shingle_sets(texts)
    group = pa.table({"signs": [np.full(3, 7, np.uint64).tobytes()], "prints": [sets.prints.tobytes()]})
    met = jaccard.shared_signatures(group).to_pylist()
    assert len(met) == 3 and all(row["paired"] for row in met)
    rows = list(zip(sets.prints.tolist(), sets.sizes.tolist(), jaccard.sketches(sets).to_pylist()))
    sketched = spark.createDataFrame([(p, n, bytearray(s)) for p, n, s in rows], "print long, n_shingles long, sketch binary")
    pairs = spark.createDataFrame([(row["a"], row["b"]) for row in met], "a long, b long")
    assert [{r.a, r.b} for r in jaccard.near_pairs(pairs, sketched, 80).collect()] == [{rows[0][0], rows[2][0]}]
