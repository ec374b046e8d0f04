"""Name similarity from 0 to 100, evaluated JVM-side with built-in string functions.

score(a, b) = max(sim(a, b), sim(token_sort(a), token_sort(b))), where
sim(x, y) = 100 * (1 - levenshtein(x, y) / max(len x, len y)) and token_sort orders the
space-separated words. It is symmetric, 100 exactly for equal strings (and for permuted words),
and rounded to one decimal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def token_sort(name: Column) -> Column:
    """The words of a name in sorted order, joined by single spaces."""
    return F.array_join(F.array_sort(F.split(name, " ")), " ")


def edit_similarity(a: Column, b: Column) -> Column:
    """100 * (1 - edit distance / longer length); 100 for two empty strings."""
    longest = F.greatest(F.char_length(a), F.char_length(b))
    return F.when(longest == 0, F.lit(100.0)).otherwise(
        100.0 * (1.0 - F.levenshtein(a, b) / longest))


def name_similarity(a: Column, b: Column) -> Column:
    """Similarity score of two normalised names, one decimal."""
    score = F.greatest(edit_similarity(a, b), edit_similarity(token_sort(a), token_sort(b)))
    return F.round(score, 1)
