"""Irreversible salted hashing of personal names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_PREFIX = "Salarie_"
HASH_DIGITS = 10


def anonymize(name: Column, salt: str = "") -> Column:
    """``Salarie_`` plus the first 10 hex digits of SHA-256 over the UTF-8 bytes of salt + name.

    Spaces, case and accents count; an empty name is hashed like any other and a null stays null.
    """
    digest = F.sha2(F.concat(F.lit(salt), name), 256)
    return F.when(name.isNotNull(), F.concat(F.lit(HASH_PREFIX), F.substring(digest, 1, HASH_DIGITS)))
