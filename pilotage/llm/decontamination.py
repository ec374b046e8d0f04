"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Windows of words are joined with those of the benchmark by hash, in three forms. The first is literal, without
differences of case. The second is a template: numbers, names and units become typed placeholders, and a match counts
when they are filled consistently: within a document, one benchmark value always stands for the same value. The
third is a template too, in which capitalised words at the start of a sentence are placeholders as well, for they may
be names. An item shorter than a window is found where all its words stand in a row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.llm.words import LOWER, PUNCTUATED, Texts, as_texts, find_words, hash_runs, hash_words, parts

# Words of a window, and how many of them must be literal words for the window to say anything.
WINDOW, LITERALS = 10, 6
# Words of an item that say enough, as a sentence or line of their own, to give up a document for them.
TELLING = 4
# Benchmark windows that tasks hold at a time; a larger benchmark takes several passes over the documents.
TABLE_WINDOWS = 1_000_000
UNITS = (
    "mm cm m km g kg mg t l ml cl s h min hours minutes seconds days weeks months years miles feet inches pounds "
    "ounces gallons euros dollars cents percent degrees eur usd gbp metres meters litres liters grams kilograms"
).split()
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))
DIGITS = np.isin(np.arange(256), np.arange(48, 58))
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?:\n"])
UNIT_BYTES = np.frombuffer("".join(UNITS).encode(), np.uint8)
UNIT_ENDS = np.cumsum([len(u) for u in UNITS])
UNIT_HASHES = hash_words(UNIT_BYTES, UNIT_ENDS - [len(u) for u in UNITS], UNIT_ENDS)


class Template(NamedTuple):
    """Per word: the text it stands in, whether it starts a sentence or line, and its forms: its hash without case,
    and the same or a placeholder."""

    text: np.ndarray
    begins: np.ndarray
    forms: tuple[np.ndarray, ...]


def fold_case(texts: Texts) -> Texts:
    """Texts without differences of case, in all of Unicode; the words stay the same in number and order."""
    whole = texts.data.tobytes()
    if whole.isascii():
        return Texts(LOWER[texts.data], texts.offsets)
    ends = texts.offsets.tolist()
    # Bytes that are not UTF-8 stay as they are.
    folded = [
        whole[a:b].decode("utf-8", "surrogateescape").casefold().encode("utf-8", "surrogateescape")
        for a, b in zip(ends, ends[1:])
    ]
    offsets = np.cumsum([0, *map(len, folded)], dtype=np.int64)
    return Texts(np.frombuffer(b"".join(folded), np.uint8), offsets)


def template(texts: Texts) -> Template:
    """The words of texts in their forms."""
    data = texts.data
    words = find_words(texts, PUNCTUATED)
    folded = fold_case(texts)
    places = find_words(folded, PUNCTUATED)
    literal = hash_words(folded.data, places.starts, places.ends)
    shape = literal.copy()
    has_digit = np.concatenate([[0], np.cumsum(DIGITS[data])])
    number = has_digit[words.ends] > has_digit[words.starts]
    # Capitals A-Z, and the two-byte capitals of Latin letters with accents, other than at the start of a sentence.
    lead = data[words.starts]
    second = data[np.minimum(words.starts + 1, len(data) - 1)] if len(data) else lead
    capital = ((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    ended = np.concatenate([[0], np.cumsum(SENTENCE_ENDS[data])])
    starts_sentence = np.ones(len(literal), bool)
    starts_sentence[1:] = (words.text[1:] > words.text[:-1]) | (ended[words.starts[1:]] > ended[words.ends[:-1]])
    unit = np.isin(literal, UNIT_HASHES)
    unit[1:] &= number[:-1]
    unit[:1] = False
    shape[unit] = UNIT
    shape[capital & ~starts_sentence] = NAME
    shape[number] = NUMBER
    named = shape.copy()
    named[capital & (shape > UNIT)] = NAME
    return Template(words.text, starts_sentence, (literal, shape, named))


def within(marks: np.ndarray, length: int) -> np.ndarray:
    """How many of the marked words each run of `length` words holds."""
    count = np.concatenate([[0], np.cumsum(marks)])
    return count[length:] - count[:-length]


def windows(found: Template, form: int, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window in a form, and its hash. Windows that look the same in the form before are left out."""
    if len(found.text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    used = found.text[: len(found.text) - length + 1] == found.text[length - 1 :]
    if form:
        used &= within(found.forms[form] != found.forms[form - 1], length) > 0
    starts = np.flatnonzero(used)
    return starts, hash_runs(found.forms[form], length)[starts]


class Questions(NamedTuple):
    """Benchmark windows in hash order: hash, item, and first word; the literal hashes of all words; and the lengths
    of items that are shorter than a window.
    """

    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    short: list[int]


def question_table(items: np.ndarray, texts: Texts) -> Questions:
    found = template(texts)
    starts, hashes = windows(found, 0)
    starts, hashes = [starts], [hashes]
    # With placeholders, a window needs enough literal words; one of them may be the first of a sentence.
    for form, least in ((1, LITERALS), (2, LITERALS - 1)):
        shaped, shapes = windows(found, form)
        told = within(found.forms[form] > UNIT, WINDOW)[shaped] >= least if len(shaped) else np.zeros(0, bool)
        starts.append(shaped[told])
        hashes.append(shapes[told])
    sizes = np.bincount(found.text, minlength=len(items))
    short = np.unique(sizes[(sizes > 0) & (sizes < WINDOW)]).tolist()
    for length in short:
        whole, runs = windows(found, 0, length)
        own = sizes[found.text[whole]] == length
        starts.append(whole[own])
        hashes.append(runs[own])
    starts, hashes = np.concatenate(starts), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    return Questions(hashes[order], items[found.text[starts[order]]], starts[order], found.forms[0], short)


def matches(texts: Texts, table: Questions, filter_bits: np.ndarray, telling: bool = False) -> dict[tuple[int, int], dict[int, bool]]:
    """Per (text, item): the first word of each window found in any form, and whether it is literally the same.

    With `telling`, an item shorter than a window has to have TELLING words and to stand as a sentence or line of its own.
    """
    found = template(texts)
    begins = np.append(found.begins, True)
    literal = found.forms[0]
    bindings: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    hits: dict[tuple[int, int], dict[int, bool]] = defaultdict(dict)
    short = [length for length in table.short if length >= TELLING or not telling]
    for form, length in [*((form, WINDOW) for form in range(len(found.forms))), *((0, length) for length in short)]:
        words = found.forms[form]
        starts, hashes = windows(found, form, length)
        likely = np.flatnonzero(filter_bits[(hashes & np.uint64(len(filter_bits) - 1)).astype(np.int64)])
        first = np.searchsorted(table.hashes, hashes[likely], "left")
        last = np.searchsorted(table.hashes, hashes[likely], "right")
        for k in np.flatnonzero(last > first).tolist():
            at = int(starts[likely[k]])
            if telling and length < WINDOW and not (begins[at] and begins[at + length]):
                continue
            slots = np.flatnonzero(words[at : at + length] <= UNIT)
            here = literal[at : at + length]
            for row in range(first[k], last[k]):
                pair = (int(found.text[at]), int(table.items[row]))
                there = table.words[table.starts[row] : table.starts[row] + length]
                if (there == here).all():
                    hits[pair][at] = True
                    continue
                # Only a window that passes as a whole says what the values stand for.
                bound, new = bindings[pair], {}
                filled = zip(there[slots].tolist(), here[slots].tolist())
                if all(bound.get(old, new.setdefault(old, value)) == value for old, value in filled):
                    bound.update(new)
                    hits[pair].setdefault(at, False)
    return hits


class QuestionFilter(NamedTuple):
    """A part of the benchmark that fits a task, and the low bits of its window hashes."""

    table: Questions
    bits: np.ndarray


def question_filters(benchmark: DataFrame, slice_windows: int = TABLE_WINDOWS) -> list[QuestionFilter]:
    """The benchmark's windows in slices of about `slice_windows`, however large it is.

    Items that repeat count once; those with a null id or text, or without a word, match nothing.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    # There is about one window per six bytes, in three forms.
    slices = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (2 * slice_windows)
    filters = []
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == k).toArrow()
        table = question_table(part["item_id"].to_numpy(), as_texts(part["text"].combine_chunks()))
        bits = np.zeros(1 << max(10, len(table.hashes).bit_length() + 5), bool)
        bits[(table.hashes & np.uint64(len(bits) - 1)).astype(np.int64)] = True
        filters.append(QuestionFilter(table, bits))
    return filters


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, windows found, and literal windows.

    Item ids are integers. Documents without a match have no row. Null texts match nothing. Repeated document rows give repeated rows. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def search(questions: QuestionFilter) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in parts(batch):
                    hits = matches(texts, *questions)
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id").take(pa.array([text for text, _ in hits], pa.int64())),
                            pa.array([item for _, item in hits], pa.int64()),
                            pa.array([len(found) for found in hits.values()], pa.int64()),
                            pa.array([sum(found.values()) for found in hits.values()], pa.int64()),
                        ],
                        ["doc_id", "item_id", "windows", "literal_windows"],
                    )

        return rows.mapInArrow(find, f"doc_id {kind}, item_id long, windows long, literal_windows long")

    return reduce(DataFrame.unionAll, map(search, question_filters(benchmark)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns and without a shuffle.

    A few words are no proof of a leak: an item shorter than a window counts only from TELLING words on, and where it
    stands as a sentence or line of its own. `contaminated` reports the others too. Item ids are integers.
    """

    def keep(questions: QuestionFilter) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, texts in parts(batch):
                    leaky = [text for text, _ in matches(texts, *questions, telling=True)]
                    yield part.filter(pa.array(~np.isin(np.arange(part.num_rows), leaky)))

        return clean

    return reduce(lambda left, questions: left.mapInArrow(keep(questions), left.schema), question_filters(benchmark), docs)


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item, literally or with other numbers, names or units."""
    return contaminated(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
