"""Customer-name normalisation, built from Spark string functions.

Order of steps: Unicode NFKD, drop non-ASCII, upper-case, delete '.', delete the legal forms
below (anywhere, even inside words, in this order), collapse whitespace and trim.
Spark has no Unicode normaliser, so the fold table is derived once from ``unicodedata``: each
character whose NFKD form keeps ASCII characters maps to them: one character via ``translate``,
several via a map, which only names holding such a character look up. Everything else non-ASCII is
then removed.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal-form suffixes removed from names, in the order they are removed.
LEGAL_FORMS = (" SARL", " SAS", " SA", " ET FILS", " EURL")

def _ascii_fold(ch: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFKD", ch) if ord(c) < 128)


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, dict[str, str]]:
    """(matching, replacement, expansions): characters folding to one ASCII character, and to several."""
    matching, replacement, expansions = [], [], {}
    for code in (*range(0x80, 0xD800), *range(0xE000, 0x110000)):
        folded = _ascii_fold(chr(code))
        if len(folded) == 1:
            matching.append(chr(code))
            replacement.append(folded)
        elif folded:
            expansions[chr(code)] = folded
    return "".join(matching), "".join(replacement), expansions


def ascii_fold(text: Column) -> Column:
    """NFKD decomposition followed by removal of every non-ASCII character."""
    matching, replacement, expansions = fold_tables()
    table = F.str_to_map(F.lit("\x02".join(f"{c}\x01{folded}" for c, folded in expansions.items())),
                         F.lit("\x02"), F.lit("\x01"))
    expanded = F.array_join(F.transform(F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0)),
                                        lambda c: F.coalesce(table[c], c)), "")
    text = F.when(text.rlike("[" + "".join(expansions) + "]"), expanded).otherwise(text)
    text = F.translate(text, matching, replacement)
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def normalize_name(name: Column, legal_forms: tuple[str, ...] = LEGAL_FORMS, whole_words: bool = False) -> Column:
    """Normalised company name; null stays null.

    ``whole_words=True`` removes legal forms only as whole words, instead of anywhere.
    """
    text = F.upper(ascii_fold(name))
    text = F.replace(text, F.lit("."), F.lit(""))
    for form in legal_forms:
        if whole_words:
            text = F.regexp_replace(text, r"(?<=\S)" + form.replace(" ", r"\s") + r"(?=\s|$)", "")
        else:
            text = F.replace(text, F.lit(form), F.lit(""))
    text = F.regexp_replace(text, r"[\s\x1c-\x1f]+", " ")
    return F.trim(text)
