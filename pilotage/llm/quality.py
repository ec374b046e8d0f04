"""A text quality classifier: hashed word and character n-gram vectors, averaged per document, softmax output.

The vectors are learned from labels by stochastic gradient descent in numpy. Because the output layer is linear
in the averaged vectors, a trained model folds into one number per hash bucket, and a document's score is the
sigmoid of the average over its features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pilotage.llm.components import with_own_names
from pilotage.llm.words import LOWER, Texts, as_texts, find_words, hash_words, mix, parts

BUCKETS = 1 << 18
GRAMS = (3, 5)
WIDTH = 8
# Labelled documents that a model is fitted on, at most, with their whole texts.
SAMPLE = 2500
REPEATED = np.uint64(0x5EED)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of each feature and the text that it belongs to.

    Features are the words, a mark for a word that repeats the one before it, and the character n-grams.
    """
    data = LOWER[texts.data]
    words = find_words(Texts(data, texts.offsets))
    hashes = hash_words(data, words.starts, words.ends)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])) + 1
    found = [hashes, np.full(len(again), REPEATED, np.uint64)]
    owner = [words.text, words.text[again]]
    text_of = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
    for length in GRAMS:
        grams = np.zeros(max(0, len(data) - length + 1), np.uint64)
        for k in range(length):
            grams = (grams << np.uint64(8)) | data[k : k + len(grams)]
        within = text_of[: len(grams)] == text_of[length - 1 :][: len(grams)]
        found.append(mix(grams[within] + np.uint64(length)))
        owner.append(text_of[: len(grams)][within])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owner)


def fit(texts: Texts, labels: np.ndarray, epochs: int = 5, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Learn the vectors and the output layer; return the score of each bucket, and the prior as the last entry."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, 2), np.float32)
    prior = np.zeros(2, np.float32)
    bags = []
    for i, (start, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
        buckets, _ = features(Texts(texts.data[start:end], np.array([0, end - start])))
        ids, counts = np.unique(buckets, return_counts=True)
        bags.append((ids, (counts / max(1, len(buckets))).astype(np.float32)))
    steps, done = epochs * len(labels), 0
    for _ in range(epochs):
        for i in rng.permutation(len(labels)):
            ids, shares = bags[i]
            pace = np.float32(rate * (1 - done / steps))
            mean = shares @ vectors[ids]
            scores = mean @ output + prior
            chance = np.exp(scores - scores.max())
            error = chance / chance.sum()
            error[labels[i]] -= 1
            back = output @ error
            output -= pace * np.outer(mean, error)
            prior -= pace * np.float32(0.1) * error
            # Shares are small for long texts; scaling the step by their length keeps every document's pull alike.
            vectors[ids] -= (pace / np.float32((shares**2).sum() + 1e-6) ** np.float32(0.5)) * np.outer(shares, back)
            done += 1
    return np.append(vectors @ (output[:, 1] - output[:, 0]), prior[1] - prior[0]).astype(np.float32)


def rate_texts(texts: Texts, model: np.ndarray) -> np.ndarray:
    """The chance of label 1 for each text; a text without features gets the prior."""
    buckets, owner = features(texts)
    counts = np.bincount(owner, minlength=len(texts.offsets) - 1)
    total = np.bincount(owner, weights=model[buckets], minlength=len(counts))
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(counts, 1) + float(model[-1]), -500, 500)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, size: int) -> pa.Table:
    """At most `size` labelled documents with whole texts, chosen by a hash of their id.

    Documents with null or contradicting labels are left out, as are null ids. Only this bounded sample leaves
    the executors.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & usable)
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
        .select("doc_id", "label")
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
    # Repeated rows of one id would go beyond the bound, so an id counts once.
    chosen = texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label"))
    return chosen.orderBy("doc_id").toArrow()


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None, size: int = SAMPLE) -> np.ndarray:
    """Fit a model on `labels.quality` of the rows that `usable` keeps. Without any labels all scores are a half."""
    sample = labelled_sample(docs, labels, "quality", F.lit(True) if usable is None else usable, size)
    if not sample.num_rows:
        return np.zeros(BUCKETS + 1, np.float32)
    return fit(as_texts(sample["text"].combine_chunks()), sample["label"].to_numpy().astype(np.int64))


def quality_scores(docs: DataFrame, model: np.ndarray) -> DataFrame:
    """All columns of `docs` with `quality_score`, the chance that a text is good; null texts count as empty."""
    return score_texts(docs, lambda texts: rate_texts(texts, model), "quality_score")


def score_texts(docs: DataFrame, rate: Callable[[Texts], np.ndarray], name: str) -> DataFrame:
    """All columns of `docs`, with the score that `rate` gives each whole text in the column `name`.

    A column of that name is replaced.
    """
    kept = [c for c in docs.columns if c != name]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch):
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rate(texts), pa.float64())], [*kept, name])

    rows = docs.select(*kept)
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(name, DoubleType())]))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that a model fitted on the labels scores `least` or more."""
    model = fit_quality(docs, labels)
    return with_own_names(docs, ["doc_id", "text"], lambda rows: quality_scores(rows, model).where(F.col("quality_score") >= least))


def fold(modulus: int) -> Column:
    """A fixed part of the documents by their id, from 0 to modulus - 1; null ids are in none."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the labels of one third of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = fold(3) == 1
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return quality_scores(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
