"""Typing of accepted feed rows into warehouse staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pilotage.functions.hashing import anonymize
from pilotage.functions.money import MONEY
from pilotage.functions.parsing import parse_iso_date
from pilotage.operators.contracts import parsed_object

UNKNOWN_CENTRE = (0, "CC000", "Non affecté")


def hash_managers(centres: DataFrame, salt: str = "") -> DataFrame:
    """Cost centres with ``responsable`` replaced by its salted hash; every other column unchanged."""
    return centres.withColumn("responsable", anonymize(F.col("responsable"), salt))


def stage_crm_sales(accepted_sales: DataFrame) -> DataFrame:
    """Accepted sales typed for the warehouse: date renamed, money widened, source tagged."""
    return accepted_sales.select(
        "vente_id", F.col("date").alias("date_vente"), "centre_cout_id", "compte_id", "produit_id",
        "client_id", F.col("montant_reel").cast(MONEY).alias("montant_reel"), "quantite",
        F.lit("CRM").alias("source"))


def stage_crm_dimensions(accepted_customers: DataFrame, accepted_products: DataFrame) -> DataFrame:
    """Accepted customers, then accepted products, as one dimension told apart by ``kind``."""
    customers = accepted_customers.select(
        F.lit("customer").alias("kind"), F.col("client_id").alias("id"), "code", "libelle",
        F.col("segment").alias("category"), "siret")
    products = accepted_products.select(
        F.lit("product").alias("kind"), F.col("produit_id").alias("id"), "code", "libelle",
        F.col("famille").alias("category"), F.lit(None).cast("string").alias("siret"))
    return customers.unionByName(products)


def stage_budget(accepted_budget: DataFrame) -> DataFrame:
    """Accepted budget lines, exact repeats counted once, all versions kept."""
    return accepted_budget.distinct().select(
        "budget_id", parse_iso_date(F.col("periode")).alias("periode"), "centre_cout_id", "compte_id",
        "version_id", F.col("montant_budget").cast(MONEY).alias("montant_budget"))


def stage_forecast(accepted_forecast: DataFrame) -> DataFrame:
    """Accepted forecast lines, exact repeats counted once, every revision kept."""
    return accepted_forecast.distinct().select(
        "forecast_id", parse_iso_date(F.col("periode_cible")).alias("periode_cible"),
        parse_iso_date(F.col("date_revision")).alias("date_revision"), "centre_cout_id", "compte_id",
        F.col("montant_forecast").cast(MONEY).alias("montant_forecast"))


def type_events(accepted_events: DataFrame) -> DataFrame:
    """Typed events from accepted documents; browser agent and free-text message are not carried."""
    parsed = accepted_events.select("log_id", parsed_object(F.col("doc")).alias("_obj"))
    obj = F.col("_obj")
    return parsed.select(
        "log_id",
        F.try_variant_get(obj["timestamp"], "$", "string").try_cast("timestamp_ntz").alias("event_ts"),
        F.try_variant_get(obj["event_type"], "$", "string").alias("event_type"),
        F.try_variant_get(obj["niveau"], "$", "string").alias("niveau"),
        F.try_variant_get(obj["client_id"], "$", "bigint").alias("client_id"),
        F.try_variant_get(obj["session_id"], "$", "string").alias("session_id"),
        F.try_variant_get(obj["produit_id"], "$", "bigint").alias("produit_id"))


def stage_events(accepted_events: DataFrame) -> DataFrame:
    """One typed row per distinct accepted ``log_id``.

    Rows sharing a log_id are copies, so they type to equal rows; deduplicating the typed rows
    shuffles only the typed columns (not the documents) and combines copies before the shuffle.
    """
    return type_events(accepted_events).distinct()


def add_unknown_member(centres: DataFrame) -> DataFrame:
    """Append the unknown centre (id 0, ``CC000``, ``Non affecté``) that receives unassigned sales."""
    spark = centres.sparkSession
    cid, code, label = UNKNOWN_CENTRE
    unknown = spark.range(1).select(
        F.lit(cid).cast("long").alias("centre_cout_id"), F.lit(code).alias("code"), F.lit(label).alias("libelle"),
        F.lit(None).cast("string").alias("responsable"), F.lit(None).cast("long").alias("centre_parent_id"))
    return centres.select(*unknown.columns).unionByName(unknown)
