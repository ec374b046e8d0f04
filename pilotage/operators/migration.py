"""Cleaning and profiling of the legacy ERP export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotage.functions.money import share_rounded
from pilotage.functions.parsing import parse_amount, parse_legacy_date

# Legacy cost-centre codes and the centre labels they stand for; an empty code is unassigned.
CENTRE_CODES = {
    "CC01": "Ventes", "CC1": "Ventes", "01": "Ventes",
    "CC02": "Marketing", "CC2": "Marketing",
    "CC03": "Production", "CC3": "Production", "03": "Production",
    "": "Non affecté",
}
UNKNOWN_CENTRE_REASON = "centre_cout_inconnu"


def strip_whitespace(text):
    """Text without surrounding whitespace (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def map_codes(code, mapping: dict[str, str] = CENTRE_CODES):
    """Label of a legacy code stripped of surrounding whitespace; unknown codes give null (case exact)."""
    trimmed = strip_whitespace(code)
    expr = F.lit(None).cast("string")
    for key, label in mapping.items():
        expr = F.when(trimmed == key, F.lit(label)).otherwise(expr)
    return expr


def clean_erp_lines(accepted_lines: DataFrame, mapping: dict[str, str] = CENTRE_CODES,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse dates, comma amounts and centre codes of accepted lines, flagging unknown centres.

    A null date does not invalidate a line; an unmapped centre code is the only reject reason.
    ``keep`` carries extra raw columns (such as the company code) through.
    """
    label = map_codes(F.col("cdcc"), mapping)
    return accepted_lines.select(
        *keep, "numpce", "cdcli", F.col("cdcpt").alias("compte_code"),
        parse_legacy_date(F.col("dtpce")).alias("date_piece"),
        parse_amount(F.col("mtht")).alias("montant_ht"),
        parse_amount(F.col("mttva")).alias("montant_tva"),
        parse_amount(F.col("mtttc")).alias("montant_ttc"),
        label.alias("centre_cout_libelle"),
        label.isNotNull().alias("ligne_valide"),
        F.when(label.isNull(), F.lit(UNKNOWN_CENTRE_REASON)).alias("motif_rejet"))


def apply_crosswalk(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Attach the proposed CRM customer of each line's legacy code; a miss gives null id and score 0."""
    xw = crosswalk.select("cdcli", "client_crm_id_propose", F.col("score").alias("_score"),
                          F.col("methode").alias("methode_matching"))
    return (lines.join(xw, "cdcli", "left")
                 .withColumn("score_matching", F.round(F.coalesce(F.col("_score"), F.lit(0.0)), 1))
                 .drop("_score"))


def validity_summary(cleaned: DataFrame) -> DataFrame:
    """Valid and invalid migrated lines per company, with the invalid share."""
    return (cleaned.groupBy("cdsoc").agg(
                F.count(F.lit(1)).alias("lignes"),
                F.count_if(F.col("ligne_valide")).alias("valides"),
                F.count_if(~F.col("ligne_valide")).alias("invalides"))
            .withColumn("part_invalide", share_rounded(F.col("invalides"), F.col("lignes"), 4)))


def legacy_profile(lines: DataFrame) -> DataFrame:
    """Shares of empty centres, zero dates, customer-code formats and each account, in one scan."""
    code_format = (F.when(F.col("cdcli").rlike(r"\A[0-9]{5}\z"), F.lit("digits"))
                    .when(F.col("cdcli").rlike(r"\ACLI[0-9]+\z"), F.lit("cli"))
                    .otherwise(F.lit("other")))
    measures = F.array(
        F.when(strip_whitespace(F.col("cdcc")) == "", F.struct(F.lit("cdcc_empty").alias("measure"), F.lit("empty").alias("value"))),
        F.when(F.col("dtpce") == "00/00/0000",
               F.struct(F.lit("dtpce_zero").alias("measure"), F.lit("00/00/0000").alias("value"))),
        F.struct(F.lit("cdcli_format").alias("measure"), code_format.alias("value")),
        F.struct(F.lit("cdcpt").alias("measure"), F.col("cdcpt").alias("value")))
    exploded = lines.select(F.explode(F.array_compact(measures)).alias("m")).select("m.measure", "m.value")
    counts = exploded.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("lignes"))
    total = lines.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
                  .withColumn("part", share_rounded(F.col("lignes"), F.col("_total"), 4))
                  .drop("_total"))


def lookup(df: DataFrame, key: str, values: Iterable | DataFrame) -> DataFrame:
    """Rows whose ``key`` is among ``values``, exact match.

    A short list becomes a filter pushed into the scan; a frame of keys (any number) becomes a
    left semi join, so the key list is never collected to the driver.
    """
    if isinstance(values, DataFrame):
        keys = values.select(F.col(values.columns[0]).alias(key)).distinct()
        return df.join(keys, key, "left_semi").select(*df.columns)
    return df.filter(F.col(key).isin(list(values)))


def record_lookup(lines: DataFrame, documents: Iterable[str] = (), customers: Iterable[str] = ()) -> DataFrame:
    """Raw lines whose document number or customer code is listed (exact match), repeats kept."""
    documents, customers = list(documents), list(customers)
    condition = F.lit(False)
    if documents:
        condition = condition | F.col("numpce").isin(documents)
    if customers:
        condition = condition | F.col("cdcli").isin(customers)
    return lines.filter(condition)
