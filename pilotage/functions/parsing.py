"""Parsing of legacy export fields and date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY


def parse_amount(text: Column) -> Column:
    """``3265,50`` or ``-12,00`` to decimal(18,2); empty or unparsable gives null."""
    cleaned = F.trim(F.replace(text, F.lit(","), F.lit(".")))
    return F.when(cleaned == "", F.lit(None).cast(MONEY)).otherwise(cleaned.try_cast(MONEY))


def parse_legacy_date(text: Column) -> Column:
    """``dd/mm/yyyy`` to a date; empty, ``00/00/0000``, year 0 or an impossible day gives null."""
    shaped = text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    parsed = F.try_to_date(text, "dd/MM/yyyy")
    return F.when(shaped & (F.substring(text, 7, 4) != "0000"), parsed)


def parse_iso_date(text: Column) -> Column:
    """``YYYY-MM-DD`` to a date; a calendar-invalid text gives null."""
    shaped = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def month_start(d: Column) -> Column:
    """First day of the month, as a date (``trunc`` keeps the date type)."""
    return F.trunc(d, "MM")


def year_month(d: Column) -> Column:
    """Month of a date as ``YYYY-MM`` text."""
    return F.date_format(d, "yyyy-MM")


def iso_date(d: Column) -> Column:
    """Date as ``YYYY-MM-DD`` text."""
    return F.date_format(d, "yyyy-MM-dd")


# Text of a schema-change notification; a missing or empty field reads "unknown".
SCHEMA_CHANGE_TEMPLATE = "Schema of %s: column %s (snapshot of %s)"


def schema_change_message(model: Column, change_type: Column, at: Column) -> Column:
    """Notification text for a schema change of a model."""
    def known(c: Column) -> Column:
        return F.when(c.isNotNull() & (c != ""), c).otherwise(F.lit("unknown"))
    return F.format_string(SCHEMA_CHANGE_TEMPLATE, known(model), known(change_type),
                           F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
