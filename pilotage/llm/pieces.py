"""Encode texts to piece ids and back, segmenting each distinct marked word once.

The model's pieces never run from a word into the white-space mark of the next one, so a text is the sequence
of its marked words. Each task keeps a table of the words it has met with their ids, and reads the ids of a
document from the table by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.llm.words import parts

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
# The table of a task starts anew beyond so many words.
TABLE_WORDS = 150_000


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, which travel to the executors with the code. Default: the 32k piece model."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def check_marks(model: sentencepiece.SentencePieceProcessor) -> None:
    """Raise if some piece holds a mark after another character, for then words can't be segmented apart."""
    for i in range(model.vocab_size()):
        if MARK in model.id_to_piece(i).lstrip(MARK):
            raise ValueError(f"piece {i} of this model crosses a white-space mark")


class WordTable:
    """Ids and decoded text of each distinct marked word."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.model = model
        self.clear()

    def clear(self) -> None:
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.decoded: list[str] = []

    def look_up(self, words: list[str]) -> np.ndarray:
        """The place of each word in the table; words not met before are segmented together."""
        codes, known = self.codes, len(self.codes)
        found = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
        if len(codes) > known:
            new = words_after(codes, known)
            ids = self.model.encode(new, num_threads=1)
            if "" in new:  # a mark with no word after it
                ids[new.index("")] = [self.model.piece_to_id(MARK)]
            self.decoded += self.model.decode(ids, num_threads=1)
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            self.ids = np.concatenate([self.ids, *[np.asarray(x, np.int32) for x in ids]])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
        return found


def words_after(codes: dict[str, int], known: int) -> list[str]:
    """The words added since the table held `known`, in order."""
    new = []
    for word in reversed(codes):
        if codes[word] < known:
            break
        new.append(word)
    return new[::-1]


def split_words(text: str) -> list[str]:
    """The marked words of a text, each without its first mark; an empty text has none."""
    if not text:
        return []
    text = text.replace(MARK, " ")
    words = text.split(" ")
    return words if "" not in words else [w[1:] for w in MARKED_WORD.findall(" " + text)]


def encode_pieces(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its key, `piece_ids` with the end id last, and the text `decoded` from them.

    The ids are those that the model gives the whole text. A null or empty text has the end id only. Repeated
    rows and null keys are kept; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        check_marks(processor)
        table = WordTable(processor)
        for batch in batches:
            for part, _ in parts(batch):
                if len(table.codes) > TABLE_WORDS:
                    table.clear()
                yield encode_batch(part.column("key"), part.column("text").to_pylist(), table, processor.eos_id())

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    coded = rows.mapInArrow(encode, f"key {kind}, piece_ids array<int>, decoded string")
    return coded.withColumnRenamed("key", key)


def encode_batch(keys: pa.Array, texts: list[str], table: WordTable, end: int) -> pa.RecordBatch:
    split = [split_words(text) for text in texts]
    found = table.look_up([word for words in split for word in words])
    word_ends = np.cumsum([len(words) for words in split])
    sizes = np.diff(table.starts)[found]
    id_ends = np.concatenate([[0], np.cumsum(sizes)])
    # Position i of the output reads the table at the start of its word plus its distance from there.
    flat = table.ids[np.repeat(table.starts[found] - id_ends[:-1], sizes) + np.arange(id_ends[-1])]
    doc_ends = id_ends[word_ends]
    ids = np.insert(flat, doc_ends, end)
    offsets = np.concatenate([[0], doc_ends + np.arange(1, len(texts) + 1)]).astype(np.int32)
    pieces, decoded = iter(found.tolist()), table.decoded
    back = [" ".join([decoded[next(pieces)] for _ in words]) for words in split]
    return pa.RecordBatch.from_arrays(
        [keys, pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids, pa.int32())), pa.array(back, pa.string())],
        ["key", "piece_ids", "decoded"],
    )


def digest_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document; return the number of ids and digests of both directions."""
    coded = encode_pieces(spark.read.parquet(f"{folder}/documents.parquet"), read_model(model))
    return coded.select(
        "doc_id",
        F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
