"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if at least one of its sentences is: its score is the noisy-or of its sentences' scores. The
word weights behind the sentence scores are learned from document labels alone, so the model also says where the
offending sentences stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.llm.quality import fold, labelled_sample
from pilotage.llm.words import LOWER, PUNCTUATED, Texts, Words, as_texts, find_words, hash_words, parts

BUCKETS = 1 << 20
# Labelled documents that a model is fitted on, at most, with their whole texts.
SAMPLE = 6000
# A word counts as itself and as its beginnings of so many bytes, which inflected forms share.
STEMS = (4, 5, 6)
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentences(texts: Texts) -> tuple[np.ndarray, np.ndarray, Words]:
    """The hash buckets of each word (one row: itself and its stems), the place of each sentence's first word, and
    the words.

    Sentences end at `.`, `!`, `?`, a line end or the end of the text.
    """
    data = LOWER[texts.data]
    words = find_words(Texts(data, texts.offsets), PUNCTUATED)
    buckets = np.zeros((len(words.starts), 1 + len(STEMS)), np.int64)
    for k, length in enumerate((len(data), *STEMS)):
        ends = np.minimum(words.starts + length, words.ends)
        salted = hash_words(data, words.starts, ends) + np.uint64(k)
        # A word no longer than a stem has none: its bucket is the spare last one, which keeps no weight.
        buckets[:, k] = np.where((ends < words.ends) | (k == 0), salted % np.uint64(BUCKETS - 1), BUCKETS - 1)
    ended = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[data])])[words.starts]
    new = np.ones(len(buckets), bool)
    new[1:] = (np.diff(ended) > 0) | (np.diff(words.text) > 0)
    return buckets, np.flatnonzero(new), words


def telling(buckets: np.ndarray, document: np.ndarray, labels: np.ndarray, least: float = 2.5) -> np.ndarray:
    """The buckets found in toxic documents more often than chance explains, by `least` standard deviations."""
    seen, hits = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for column in buckets.T:
        pairs = np.unique(document * BUCKETS + column)
        seen += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
        hits += np.bincount(pairs % BUCKETS, weights=labels[pairs // BUCKETS], minlength=BUCKETS)
    rate = labels.mean()
    surplus = (hits - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate), 1e-9))
    surplus[BUCKETS - 1] = 0
    return np.flatnonzero((surplus >= least) & (hits >= 3))


def fit(texts: Texts, labels: np.ndarray, rounds: int = 150, rate: float = 0.5, penalty: float = 0.5) -> np.ndarray:
    """Learn word weights and a bias (the last entry) from document labels, as the most likely noisy-or.

    Only telling words get a weight. Each round moves every weight along the gradient over all documents, at a pace
    of its own, and then shrinks it by a penalty.
    """
    buckets, heads, words = sentences(texts)
    model = np.zeros(BUCKETS + 1)
    model[-1] = -5.0
    if not len(heads):
        return model
    known = telling(buckets, words.text, labels)
    place = np.full(BUCKETS, -1)
    place[known] = np.arange(len(known))
    sentence = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(buckets))))
    ids, sentence = place[buckets].ravel(), np.repeat(sentence, buckets.shape[1])
    ids, sentence = ids[ids >= 0], sentence[ids >= 0]
    owner = words.text[heads]
    weights, pace, bias, bias_pace = np.zeros(len(known)), np.full(len(known), 1e-6), -5.0, 1e-6
    for _ in range(rounds):
        odds = np.bincount(sentence, weights=weights[ids], minlength=len(heads)) + bias
        odds = np.clip(odds, -30, 30)
        clean = np.exp(-np.bincount(owner, weights=np.logaddexp(0, odds), minlength=len(labels)))
        # Each sentence's share of the error: all of it for a clean document, by its chance for a toxic one.
        share = np.where(labels == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)
        pull = share[owner] / (1 + np.exp(-odds))
        slope = np.bincount(ids, weights=pull[sentence], minlength=len(known))
        pace += slope**2
        step = rate / np.sqrt(pace)
        weights += step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias_pace += pull.sum() ** 2
        bias += rate * pull.sum() / np.sqrt(bias_pace)
    model[known] = weights
    model[-1] = bias
    return model


def sentence_scores(texts: Texts, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, Words]:
    """The log-odds of each sentence, the place of its first word, and the words."""
    buckets, heads, words = sentences(texts)
    odds = np.add.reduceat(model[buckets].sum(axis=1), heads) + model[-1] if len(heads) else np.zeros(0)
    return odds, heads, words


def toxicity(docs: DataFrame, model: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """Per document: doc_id, `score` and the `offending` sentences (byte ranges with their scores).

    A sentence is listed from `threshold` on. Null and empty texts have no sentence and score 0. Repeated rows and
    null ids are kept; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in parts(batch):
                odds, heads, words = sentence_scores(texts, model)
                owner = words.text[heads]
                # The log of the chance that a sentence is clean, summed per document.
                clean = np.bincount(owner, weights=-np.logaddexp(0, odds), minlength=part.num_rows)
                chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
                hit = np.flatnonzero(chance >= threshold)
                last = np.append(heads[1:], len(words.ends)) - 1
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array(words.starts[heads[hit]] - texts.offsets[owner[hit]]),
                        pa.array(words.ends[last[hit]] - texts.offsets[owner[hit]]),
                        pa.array(chance[hit]),
                    ],
                    ["start", "end", "score"],
                )
                ends = np.searchsorted(owner[hit], np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(-np.expm1(clean)), pa.ListArray.from_arrays(pa.array(ends), spans)],
                    ["doc_id", "score", "offending"],
                )

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        score, f"doc_id {kind}, score double, offending array<struct<start: bigint, end: bigint, score: double>>"
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, size: int = SAMPLE) -> np.ndarray:
    """Fit a model on `labels.toxic` of the rows that `usable` keeps. Without any labels no text is toxic."""
    sample = labelled_sample(docs, labels, "toxic", F.lit(True) if usable is None else usable, size)
    if not sample.num_rows:
        return np.append(np.zeros(BUCKETS), -50.0)
    return fit(as_texts(sample["text"].combine_chunks()), sample["label"].to_numpy().astype(np.int64))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the labels of one quarter of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = fold(4) == 2
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "offending",
    )
