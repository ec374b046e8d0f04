"""Count the tokens of whole texts, huge ones in overlapping chunks that are spliced where both sides agree."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.llm.pieces import MARK, check_marks, read_model
from pilotage.llm.words import parts


SPACE = 0x20


def token_starts(text: bytes, model: sentencepiece.SentencePieceProcessor) -> np.ndarray:
    """The byte at which each token of a text starts."""
    pieces = model.encode(text.decode(), return_type="proto").pieces
    return np.fromiter((piece.begin for piece in pieces), np.int64, len(pieces))


def splice_point(text: bytes, left: np.ndarray, right: np.ndarray, start: int) -> int | None:
    """The first stable boundary after `start` that both token sequences have, or none.

    A boundary is stable where a space follows another character: no piece reaches across it, so what stands
    before can't change the tokens after it, nor the other way round.
    """
    for at in np.intersect1d(left[np.searchsorted(left, start, "right") :], right).tolist():
        if text[at] == SPACE and text[at - 1] != SPACE:
            return at
    return None


def character_start(text: bytes, at: int) -> int:
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at -= 1
    return at


def count_tokens(text: bytes, model: sentencepiece.SentencePieceProcessor, chunk: int, overlap: int) -> int:
    """The number of tokens of a UTF-8 text, encoding a chunk and its overlap at a time where words allow it."""
    text = text.replace(MARK.encode(), b" ")  # the model reads both alike
    total, start = 0, 0
    while len(text) - start > chunk + overlap:
        cut, width = character_start(text, start + chunk), overlap
        while cut + width < len(text):
            end = character_start(text, cut + width)
            left = token_starts(text[start:end], model) + start
            at = splice_point(text, left, token_starts(text[cut:end], model) + cut, cut)
            if at is not None:
                break
            width *= 4
        else:
            break
        # The next chunk starts after the space at the boundary: the model puts its own mark there.
        total += int(np.searchsorted(left, at))
        start = at + 1
    return total + len(model.encode(text[start:].decode()))


def token_counts(
    docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text", chunk: int = 32_768, overlap: int = 256
) -> DataFrame:
    """Per document: its key, `n_bytes` (UTF-8) and `n_tokens`, as the model counts the whole text.

    Texts beyond `chunk` bytes are encoded in overlapping chunks. A null or empty text has no tokens.
    Repeated rows and null keys are kept; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        check_marks(processor)
        for batch in batches:
            for part, (_, offsets) in parts(batch):
                sizes = np.diff(offsets)
                counts = np.zeros(len(sizes), np.int64)
                small = sizes <= chunk
                whole = part.column("text").filter(pa.array(small)).to_pylist()
                counts[small] = [len(ids) for ids in processor.encode(whole, num_threads=1)]
                for i in np.flatnonzero(~small).tolist():
                    counts[i] = count_tokens(part.column("text")[i].as_py().encode(), processor, chunk, overlap)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(sizes), pa.array(counts)],
                    ["key", "n_bytes", "n_tokens"],
                )

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)


def count_document_tokens(spark: SparkSession, folder: str, model: str | None = None, limit: int = 4096) -> DataFrame:
    """Token counts of all documents, and which exceed a context of `limit` tokens."""
    counts = token_counts(spark.read.parquet(f"{folder}/documents.parquet"), read_model(model))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
