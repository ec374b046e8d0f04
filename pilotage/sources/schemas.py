"""Declared schemas of the raw feeds. Feeds are never read with schema inference."""

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS = {
    "crm_customer": _struct(("client_id", LongType()), ("code", StringType()), ("libelle", StringType()),
                            ("segment", StringType()), ("siret", StringType())),
    "crm_product": _struct(("produit_id", LongType()), ("code", StringType()), ("libelle", StringType()),
                           ("famille", StringType())),
    "crm_sale": _struct(("vente_id", LongType()), ("date", DateType()), ("centre_cout_id", LongType()),
                        ("compte_id", LongType()), ("produit_id", LongType()), ("client_id", LongType()),
                        ("montant_reel", DecimalType(12, 2)), ("quantite", IntegerType())),
    "cost_centre": _struct(("centre_cout_id", LongType()), ("code", StringType()), ("libelle", StringType()),
                           ("responsable", StringType()), ("centre_parent_id", LongType())),
    "gl_account": _struct(("compte_id", LongType()), ("code_compte", StringType()), ("libelle", StringType()),
                          ("nature", StringType())),
    "budget_version": _struct(("version_id", LongType()), ("libelle", StringType()),
                              ("date_validation", StringType())),
    "budget_line": _struct(("budget_id", LongType()), ("periode", StringType()), ("centre_cout_id", LongType()),
                           ("compte_id", LongType()), ("version_id", LongType()),
                           ("montant_budget", DoubleType())),
    "forecast_line": _struct(("forecast_id", LongType()), ("periode_cible", StringType()),
                             ("date_revision", StringType()), ("centre_cout_id", LongType()),
                             ("compte_id", LongType()), ("montant_forecast", DoubleType())),
    "app_log": _struct(("log_id", StringType()), ("doc", StringType())),
    "erp_export_line": _struct(*[(name, StringType()) for name in (
        "cdsoc", "numpce", "cdcli", "rscli", "cdcc", "cdcpt", "dtpce", "qte", "mtht", "mttva", "mtttc",
        "flgano")]),
    "legacy_customer": _struct(("cdcli", StringType()), ("rscli", StringType()), ("siret", StringType()),
                               ("client_crm_id", LongType())),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
