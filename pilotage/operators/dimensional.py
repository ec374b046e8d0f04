"""Conformed dimensions and facts of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.functions.money import MONEY
from pilotage.functions.parsing import month_start
from pilotage.operators.ordering import global_row_number

DEFAULT_ACCOUNT_LABEL = "Ventes produits"
FACT_COLUMNS = ("id_ligne", "date_vente", "centre_cout_id", "compte_id", "produit_id", "client_id",
                "montant_reel", "source")
SURROGATE_OFFSET = 10000


def date_dimension(spark: SparkSession, start: dt.date = dt.date(2023, 1, 1),
                   end: dt.date = dt.date(2027, 12, 31)) -> DataFrame:
    """Daily calendar with year, month, quarter and month start."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    return days.select("date", F.year("date").alias("annee"), F.month("date").alias("mois"),
                       F.quarter("date").alias("trimestre"), month_start(F.col("date")).alias("premier_jour_mois"))


def default_account(accounts: DataFrame, label: str = DEFAULT_ACCOUNT_LABEL) -> DataFrame:
    """One-row frame with the id of the single account carrying ``label``.

    The job fails at run time unless exactly one account has the label (none would drop every
    ERP sale, two would double them).
    """
    found = accounts.filter(F.col("libelle") == label).agg(
        F.count(F.lit(1)).alias("_n"), F.max("compte_id").alias("_id"))
    checked = F.when(F.col("_n") == 1, F.col("_id")).otherwise(
        F.raise_error(F.concat(F.lit(f"expected exactly one account labelled '{label}', found "),
                               F.col("_n").cast("string"))).cast("long"))
    return found.select(checked.alias("compte_id"))


def resolve_centre_by_label(lines: DataFrame, centres: DataFrame, label_col: str = "centre_cout_libelle") -> DataFrame:
    """Centre id whose label equals the line's label exactly, else 0 (the unknown member).

    A label shared by several centres repeats the line once per centre.
    """
    dim = centres.select(F.col("libelle").alias("_label"), F.col("centre_cout_id").alias("_centre"))
    # Lines carry only a few distinct labels, so the dimension is first cut to those labels: the
    # join side stays tiny (and is broadcast) however large the dimension grows, and no task
    # receives all the lines of one hot label.
    labels = lines.select(F.col(label_col).alias("_label")).filter(F.col("_label").isNotNull()).distinct()
    dim = dim.join(labels, "_label", "left_semi")
    joined = lines.join(dim, lines[label_col] == dim["_label"], "left")
    return joined.withColumn("centre_cout_id", F.coalesce(F.col("_centre"), F.lit(0).cast("long"))).drop("_label", "_centre")


def crm_fact_rows(staged_sales: DataFrame) -> DataFrame:
    """CRM sales in fact form, the sale id as text."""
    return staged_sales.select(
        F.col("vente_id").cast("string").alias("id_ligne"), "date_vente", "centre_cout_id", "compte_id",
        "produit_id", "client_id", "montant_reel", "source")


def erp_fact_rows(valid_lines: DataFrame, centres: DataFrame, accounts: DataFrame,
                  client_col: str | None = None) -> DataFrame:
    """ERP lines in fact form: centre resolved by label, the default sales account, no product."""
    with_centre = resolve_centre_by_label(valid_lines, centres)
    account = default_account(accounts)
    client = F.col(client_col).cast("long") if client_col else F.lit(None).cast("long")
    return with_centre.crossJoin(F.broadcast(account)).select(
        F.col("numpce").alias("id_ligne"), F.col("date_piece").alias("date_vente"), "centre_cout_id",
        "compte_id", F.lit(None).cast("long").alias("produit_id"), client.alias("client_id"),
        F.col("montant_ht").cast(MONEY).alias("montant_reel"), F.lit("ERP_LEGACY").alias("source"))


def conformed_sales(staged_sales: DataFrame, clean_lines: DataFrame, centres: DataFrame,
                    accounts: DataFrame) -> DataFrame:
    """CRM sales plus every valid ERP line (repeats kept), whether or not its customer is matched."""
    erp = erp_fact_rows(clean_lines.filter(F.col("ligne_valide")), centres, accounts)
    return crm_fact_rows(staged_sales).unionByName(erp)


def unified_sales(staged_sales: DataFrame, migrated_lines: DataFrame, centres: DataFrame,
                  accounts: DataFrame) -> DataFrame:
    """Warehouse sales fact: CRM sales plus valid migrated ERP lines whose customer was matched,
    carrying the proposed CRM customer."""
    erp_lines = migrated_lines.filter(F.col("ligne_valide") & F.col("client_crm_id_propose").isNotNull())
    erp = erp_fact_rows(erp_lines, centres, accounts, client_col="client_crm_id_propose")
    return crm_fact_rows(staged_sales).unionByName(erp)


def golden_customers(crm_customers: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """CRM customers plus legacy-only customers, each new one keyed after the CRM ids.

    Unmatched legacy codes are reduced to the smallest code per name, then numbered in code
    order from ``max(10000, max CRM id)``; numbering is distributed over code ranges.
    """
    crm = crm_customers.select("client_id", "code", "libelle", "segment", "siret", F.lit("CRM").alias("source"))
    unmatched = (crosswalk.filter(F.col("client_crm_id_propose").isNull())
                          .groupBy("rscli").agg(F.min("cdcli").alias("cdcli")))
    base = crm_customers.agg(F.greatest(F.lit(SURROGATE_OFFSET).cast("long"),
                                        F.coalesce(F.max("client_id"), F.lit(0).cast("long"))).alias("_base"))
    numbered = global_row_number(unmatched, ["cdcli"], name="_n")
    legacy = numbered.crossJoin(F.broadcast(base)).select(
        (F.col("_base") + F.col("_n")).alias("client_id"), F.col("cdcli").alias("code"),
        F.col("rscli").alias("libelle"), F.lit(None).cast("string").alias("segment"),
        F.lit(None).cast("string").alias("siret"), F.lit("ERP_LEGACY_ONLY").alias("source"))
    return crm.unionByName(legacy)


def customer_revenue(sales: DataFrame, lines: DataFrame, crosswalk: DataFrame, customers: DataFrame) -> DataFrame:
    """Yearly revenue of each customer over the CRM and the legacy ERP, every sale counted once.

    An ERP line belongs to the CRM customer proposed for its code, else to the legacy-only customer of the
    code's name; a code unknown to both has no customer. Null customers and years are groups of their own.
    """
    def yearly(rows: DataFrame, key: str, date: str, amount: str) -> DataFrame:
        return rows.groupBy(F.col(key), F.year(date).alias("annee")).agg(
            F.count(F.lit(1)).alias("nb"), F.sum(amount).cast(MONEY).alias("ca"))

    legacy_only = customers.where(F.col("source") == "ERP_LEGACY_ONLY").select(
        F.col("libelle").alias("rscli"), F.col("client_id").alias("_own"))
    owners = crosswalk.join(legacy_only, "rscli", "left").groupBy("cdcli").agg(
        F.min(F.coalesce(F.col("client_crm_id_propose").cast("long"), F.col("_own"))).alias("client_id"))
    # Sales are summed per code and year before they meet their customers.
    erp = yearly(lines.where("ligne_valide"), "cdcli", "date_piece", "montant_ht").join(owners, "cdcli", "left")
    crm = yearly(sales, "client_id", "date_vente", "montant_reel")
    zero = F.lit(0).cast(MONEY)
    both = crm.select("client_id", "annee", "nb", F.col("ca").alias("ca_crm"), zero.alias("ca_erp")).unionByName(
        erp.select("client_id", "annee", "nb", zero.alias("ca_crm"), F.col("ca").alias("ca_erp")))
    totals = both.groupBy("client_id", "annee").agg(F.sum("nb").alias("nb_ventes"), *[
        F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(c) for c in ("ca_crm", "ca_erp")])
    names = customers.groupBy("client_id").agg(F.min("libelle").alias("libelle"))
    return totals.join(names, "client_id", "left").select(
        "client_id", "annee", "libelle", "nb_ventes", "ca_crm", "ca_erp", (F.col("ca_crm") + F.col("ca_erp")).cast(MONEY).alias("ca_total"))
