"""Hard negatives: rows of another label that score almost as high with an anchor as its own neighbours do.

Scores are exact integer products, but few pairs are scored. Each vector is rotated and stored as one-bit codes: the
signs of its components, then the signs of what that code leaves of it, and so on, each with its alignment (how far
the vector reaches along the code). Counting bits gives an estimate of a product, and by Cauchy and Schwarz the part
that the codes leave can't move it by more than its length. So every pair gets an interval that certainly holds its
score, and only pairs whose interval reaches into the wanted range are scored.

Anchors are taken in blocks of bounded size, each sent to all tasks, and compared with the vectors where these lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pilotage.llm.components import checkpointed

# Codes of a vector, and bits of a component of an anchor.
CODES, PLANES = 3, 6
# Anchors in a block, and anchors and vectors that are estimated at once.
ANCHORS, ANCHOR_ROWS, VECTOR_ROWS = 20_000, 1024, 2048
# Products of such integers add up without overflow in vectors of up to 1024 components.
LARGEST = 2**26
CODED = "vec_id long, label int, vector array<long>, codes array<long>, reach array<double>"


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(11).normal(size=(size, size)))[0]


def as_words(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes (rows, CODES, words), and per row its reach along each code, the length that is left, and its own length."""
    rest = vectors @ rotation(vectors.shape[1])
    codes, reach = [], []
    for _ in range(CODES):
        signs = rest >= 0
        codes.append(as_words(signs))
        reach.append(np.abs(rest).mean(axis=1))
        rest = rest - np.where(signs, 1, -1) * reach[-1][:, None]
    lengths = [np.linalg.norm(rest, axis=1), np.linalg.norm(vectors.astype(float), axis=1)]
    return np.stack(codes, axis=1), np.stack(reach + lengths, axis=1)


class Rows(NamedTuple):
    """Vectors of one length with their codes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    reach: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Rows:
        return Rows(*[column[rows] for column in self])


def by_length(batch: pa.RecordBatch | pa.Table) -> Iterator[Rows]:
    """The rows of a batch, vectors of each length apart."""
    lengths = batch["vector"].to_numpy(zero_copy_only=False) if not batch.num_rows else np.array([len(v) for v in batch["vector"].to_pylist()])
    for length in np.unique(lengths):
        part = batch.filter(pa.array(lengths == length))

        def matrix(name: str, part=part) -> np.ndarray:
            return np.stack(part[name].to_numpy(zero_copy_only=False))

        codes = matrix("codes").view(np.uint64).reshape(part.num_rows, CODES, -1)
        yield Rows(part["vec_id"].to_numpy(), part["label"].to_numpy(), matrix("vector"), codes, matrix("reach"))


def intervals(anchors: Rows, vectors: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that certainly hold the product of each anchor with each vector."""
    turned = anchors.vectors @ rotation(anchors.vectors.shape[1])
    least = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - least) / (2**PLANES - 1), 1e-9)
    levels = np.rint((turned - least) / step).astype(np.int64)
    rounded = least + step * levels
    planes = [as_words((levels >> k) & 1 == 1) for k in range(PLANES)]
    middle = np.zeros((len(turned), len(vectors.ids)))
    for c in range(CODES):
        code = vectors.codes[:, c]
        on = sum(
            np.bitwise_count(plane[:, None, w] & code[None, :, w]).astype(np.int32) << k
            for k, plane in enumerate(planes)
            for w in range(code.shape[1])
        )
        positive = least * np.bitwise_count(code).sum(axis=1) + step * on
        middle += vectors.reach[:, c] * (2 * positive - rounded.sum(axis=1, keepdims=True))
    left, length = vectors.reach[:, CODES], vectors.reach[:, CODES + 1]
    rounding = np.linalg.norm(turned - rounded, axis=1, keepdims=True)
    size = np.linalg.norm(rounded, axis=1, keepdims=True)
    # What the codes leave, what rounding the anchor loses, and a little for floating point.
    reach = left * size + length * rounding + 1e-9 * (1 + length * size)
    return middle - reach, middle + reach


class Best:
    """The k best (score, then smaller id) of each question met so far."""

    def __init__(self, questions: int, k: int):
        self.k, self.question, self.ids, self.scores = k, *[np.zeros(0, np.int64)] * 3
        # What a row has to score to get onto the list.
        self.bar = np.full(questions, -np.inf)

    def add(self, question: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        question, ids, scores = (np.concatenate(x) for x in ((self.question, question), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, question))
        question = question[order]
        place = np.arange(len(order)) - np.searchsorted(question, question)
        order, question = order[place < self.k], question[place < self.k]
        self.question, self.ids, self.scores = question, ids[order], scores[order]
        last = place[place < self.k] == self.k - 1
        self.bar[question[last]] = self.scores[last]


def search(coded: DataFrame, anchors: pa.Table, questions: pa.Table, k: int, same_label: bool) -> DataFrame:
    """The k best rows for each question (number, anchor_id, low, high): question, vec_id, score, best first.

    An answer scores from `low` to `high` with the anchor and has its label, or another one.
    """
    numbers = questions["number"].to_numpy()
    low, high = questions["low"].to_numpy(), questions["high"].to_numpy()
    asking = questions["anchor_id"].to_numpy()
    order = np.argsort(asking, kind="stable")

    def scored(anchors: Rows, vectors: Rows, first: np.ndarray, count: np.ndarray, found: Best) -> None:
        """Add the answers among some vectors to what was found; the questions of anchor a start at first[a]."""
        bar = np.maximum(low[order], found.bar)
        asked = np.repeat(np.arange(len(count)), count)
        own = np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)])
        least, most = np.full(len(count), np.inf), np.full(len(count), -np.inf)
        np.minimum.at(least, asked, bar[own])
        np.maximum.at(most, asked, high[order][own])
        lower, upper = intervals(anchors, vectors)
        alike = anchors.labels[:, None] == vectors.labels
        wanted = (alike == same_label) & (anchors.ids[:, None] != vectors.ids) & (upper >= least[:, None]) & (lower <= most[:, None])
        a, v = np.nonzero(wanted)
        score = np.einsum("ij,ij->i", anchors.vectors[a], vectors.vectors[v])
        for k in range(count.max()):
            question = first[a] + k
            fits = k < count[a]
            question = np.where(fits, question, 0)
            fits &= (score >= bar[question]) & (score <= high[order][question])
            found.add(question[fits], vectors.ids[v[fits]], score[fits])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_size = {rows.vectors.shape[1]: rows for rows in by_length(anchors)}
        found = Best(len(numbers), k)
        for batch in batches:
            for vectors in by_length(batch):
                asked = by_size.get(vectors.vectors.shape[1])
                if asked is None:
                    continue
                first = np.searchsorted(asking[order], asked.ids)
                count = np.searchsorted(asking[order], asked.ids, "right") - first
                for a in range(0, len(asked.ids), ANCHOR_ROWS):
                    some = a + np.flatnonzero(count[a : a + ANCHOR_ROWS])
                    for v in range(0, len(vectors.ids) if len(some) else 0, VECTOR_ROWS):
                        scored(asked.take(some), vectors.take(slice(v, v + VECTOR_ROWS)), first[some], count[some], found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers[order][found.question]), pa.array(found.ids), pa.array(found.scores)], ["question", "vec_id", "score"]
        )

    hits = coded.mapInArrow(answer, "question long, vec_id long, score long")
    # Each task returns k rows a question at most, so that a list holds k rows a task.
    ranked = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("behind"), "vec_id"))), 1, k)
    return (
        hits.groupBy("question")
        .agg(ranked.alias("found"))
        .select("question", F.posexplode("found").alias("place", "hit"))
        .select("question", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.behind")).alias("score"))
    )


def encoded(vectors: DataFrame, scale: int) -> DataFrame:
    """The vectors that take part, as integers floor(scale * x), with their codes."""

    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch["vector"].to_pylist()])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                codes, reach = encode(np.stack(part["vector"].to_numpy(zero_copy_only=False)))
                codes = codes.reshape(part.num_rows, -1).view(np.int64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes)), pa.array(list(reach))], ["vec_id", "label", "vector", "codes", "reach"])

    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fits)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return rows.select(F.col("vec_id").cast("long"), F.col("label").cast("int"), whole.alias("vector")).mapInArrow(add_codes, CODED)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best rows of the same label, the best rows of other labels just below that one.

    `vectors` has vec_id, label and embedding; `is_anchor` is a condition on vec_id. Scores are products of the vectors
    with components floor(scale * x). A negative scores from `low` to `high` percent of the positive; rank counts from
    1, and ties go to the smaller id. Left out are rows whose id, label or vector is null, and vectors that are empty or
    hold null, non-finite or huge components (LARGEST after scaling). Vectors of different lengths have no score. A row
    with the anchor's own id is no answer; of rows that repeat an id only one is an anchor.
    """
    coded = checkpointed(encoded(vectors, scale))
    anchors = coded.where(is_anchor)
    blocks = 1 + anchors.count() // ANCHORS
    found = []
    for block in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).orderBy("vec_id").toArrow()
        ids = some["vec_id"].to_numpy()
        any_score = np.full(len(ids), np.inf)
        questions = pa.table({"number": np.arange(len(ids)), "anchor_id": ids, "low": -any_score, "high": any_score})
        near = search(coded, some, questions, positives, same_label=True).orderBy("question", "rank").toArrow()
        score = near["score"].to_numpy()
        asked = {"number": np.arange(len(score)), "anchor_id": ids[near["question"].to_numpy()]}
        # The same bounds as low * positive <= 100 * negative <= high * positive, in whole numbers.
        questions = pa.table(asked | {"low": -(-low * score // 100), "high": high * score // 100})
        below = search(coded, some, questions, negatives, same_label=False)
        pairs = coded.sparkSession.createDataFrame(
            pa.table({"question": asked["number"], "anchor_id": asked["anchor_id"], "positive_id": near["vec_id"], "positive_score": score}),
            "question long, anchor_id long, positive_id long, positive_score long",
        )
        joined = below.join(pairs, "question")
        found.append(
            checkpointed(joined.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
        )
    return reduce(DataFrame.unionAll, found)
