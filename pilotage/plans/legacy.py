"""Legacy ERP migration jobs: customer reconciliation, line cleaning, quality figures and audit lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.operators import matching, migration
from pilotage.plans.context import Warehouse, with_warehouse
from pilotage.sources.publish import materialize

CLEAN_COLUMNS = ("numpce", "cdcli", "compte_code", "date_piece", "montant_ht", "montant_tva", "montant_ttc",
                 "centre_cout_libelle", "ligne_valide", "motif_rejet")


def clean_erp_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed accepted ERP lines; replaces the migrated-lines table."""
    wh = Warehouse(spark, data_dir)
    return materialize(wh.clean_erp, wh.mart_path("erp_lignes_nettoyees")).select(*CLEAN_COLUMNS)


def erp_line_validity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and invalid migrated lines per company, with the invalid share."""
    return migration.validity_summary(Warehouse(spark, data_dir).clean_erp)


def legacy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shares of empty centres, zero dates, code formats and accounts in the raw export."""
    return migration.legacy_profile(Warehouse(spark, data_dir).raw("erp_export_line"))


# Lines sorted by document, in small row groups with filters over both keys, so that a lookup reads few of them.
INDEXED_LINES = {"parquet.block.size": str(4 * 1024 * 1024), "parquet.bloom.filter.enabled#numpce": "true",
                 "parquet.bloom.filter.enabled#cdcli": "true"}


def store_erp_lines(wh: Warehouse, options: dict[str, str] | None = None) -> DataFrame:
    """Store the raw ERP lines for lookups by document number or customer code; read them with ``wh.mart``."""
    lines = wh.raw("erp_export_line")
    ordered = lines.repartitionByRange("numpce").sortWithinPartitions("numpce")
    return materialize(ordered, wh.mart_path("erp_lignes_brutes"), options=INDEXED_LINES | (options or {}))


def erp_record_lookup(spark: SparkSession, data_dir: str, documents: Sequence[str] | None = None,
                      customers: Sequence[str] | None = None) -> DataFrame:
    """Raw lines of the given documents or customer codes, exact match, repeats kept.

    Without lists, runs the standing audit request: every line whose customer code is missing
    from the legacy customer file, found by a semi join so the codes never reach the driver. For many
    lookups, run :func:`store_erp_lines` once and use :func:`pilotage.operators.migration.record_lookup` on it.
    """
    wh = Warehouse(spark, data_dir)
    lines = wh.raw("erp_export_line")
    if documents is None and customers is None:
        orphans = lines.select("cdcli").distinct().join(wh.raw("legacy_customer").select("cdcli"), "cdcli", "left_anti")
        return migration.lookup(lines, "cdcli", orphans)
    return migration.record_lookup(lines, documents or [], customers or [])


def normalize_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised names of legacy codes and CRM customers."""
    wh = Warehouse(spark, data_dir)
    return matching.normalized_names(wh.raw("legacy_customer"), wh.crm_master)


def match_customers_by_siret(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact SIRET pass of the customer reconciliation."""
    wh = Warehouse(spark, data_dir)
    return matching.match_by_siret(wh.raw("legacy_customer"), wh.crm_master)


def match_customers_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pass over legacy codes the SIRET pass left unmatched."""
    wh = Warehouse(spark, data_dir)
    legacy = wh.raw("legacy_customer")
    by_siret = matching.match_by_siret(legacy, wh.crm_master).filter(F.col("client_crm_id_propose").isNotNull())
    remaining = legacy.join(by_siret.select("cdcli"), "cdcli", "left_anti")
    return matching.match_by_name(remaining, wh.crm_master)


def reconcile_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk of legacy codes to CRM customers (SIRET, then names)."""
    return Warehouse(spark, data_dir).crosswalk


def siret_match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the SIRET pass against verified labels."""
    wh = Warehouse(spark, data_dir)
    legacy = wh.raw("legacy_customer")
    proposals = matching.match_by_siret(legacy, wh.crm_master).join(
        legacy.select("cdcli", F.col("client_crm_id").alias("client_crm_id_verite")), "cdcli")
    return matching.match_quality(proposals)


def match_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the whole reconciliation against verified labels."""
    return matching.match_quality(Warehouse(spark, data_dir).crosswalk)


def homonym_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names held by several CRM customers."""
    return matching.homonyms(Warehouse(spark, data_dir).raw("crm_customer"))


def migrate_erp_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crosswalk and the migrated lines, then report line counts and match quality."""
    wh = Warehouse(spark, data_dir)
    crosswalk = wh.crosswalk
    lines = materialize(wh.migrated_lines, wh.mart_path("fact_ventes_erp_migre"))
    quality = matching.match_quality(crosswalk)
    counts = lines.agg(F.count(F.lit(1)).alias("lignes"), F.count_if(F.col("ligne_valide")).alias("valides"),
                       F.count_if(~F.col("ligne_valide")).alias("invalides"),
                       F.count_if(F.col("client_crm_id_propose").isNotNull()).alias("lignes_client_trouve"))
    codes = crosswalk.agg(F.count(F.lit(1)).alias("codes_legacy"),
                          F.count_if(F.col("methode") == "siret").alias("codes_siret"),
                          F.count_if(F.col("methode") == "nom").alias("codes_nom"))
    return counts.crossJoin(codes).crossJoin(quality)


# Reference SQL (DuckDB) -------------------------------------------------------------------------

def _share_sql(n: str, d: str, places: int = 4) -> str:
    """n / d rounded half up to ``places`` decimals for non-negative counts, 0 when d is 0."""
    return (f"CASE WHEN ({d}) = 0 THEN 0.0 ELSE CAST((2 * {10 ** places} * CAST({n} AS HUGEINT) + ({d})) "
            f"// (2 * CAST({d} AS HUGEINT)) AS DOUBLE) / {10 ** places} END")


CLEAN_ERP_LINES_SQL = with_warehouse(f"SELECT {', '.join(CLEAN_COLUMNS)} FROM erp_lines")
ERP_LINE_VALIDITY_SUMMARY_SQL = with_warehouse(f"""
SELECT cdsoc, lignes, valides, invalides, {_share_sql("invalides", "lignes")} AS part_invalide
FROM (SELECT cdsoc, count(*) AS lignes, count(*) FILTER (WHERE ligne_valide) AS valides,
             count(*) FILTER (WHERE NOT ligne_valide) AS invalides FROM erp_lines GROUP BY cdsoc)""")
HOMONYM_CUSTOMERS_SQL = """
SELECT libelle, count(DISTINCT client_id) AS nb_clients, min(client_id) AS min_client_id,
       max(client_id) AS max_client_id
FROM crm_customer WHERE libelle IS NOT NULL GROUP BY libelle HAVING count(DISTINCT client_id) >= 2"""
LEGACY_PROFILE_SQL = f"""
WITH m AS (
    SELECT 'cdcc_empty' AS measure, 'empty' AS value FROM erp_export_line
                                        WHERE regexp_replace(cdcc, '^\\s+|\\s+$', '', 'g') = ''
    UNION ALL SELECT 'dtpce_zero', '00/00/0000' FROM erp_export_line WHERE dtpce = '00/00/0000'
    UNION ALL SELECT 'cdcli_format', CASE WHEN regexp_full_match(cdcli, '[0-9]{{5}}') THEN 'digits'
                                          WHEN regexp_full_match(cdcli, 'CLI[0-9]+') THEN 'cli'
                                          ELSE 'other' END FROM erp_export_line
    UNION ALL SELECT 'cdcpt', cdcpt FROM erp_export_line),
total AS (SELECT count(*) AS n FROM erp_export_line)
SELECT measure, value, lignes, {_share_sql("lignes", "n")} AS part
FROM (SELECT measure, value, count(*) AS lignes FROM m GROUP BY measure, value) CROSS JOIN total"""
ERP_RECORD_LOOKUP_SQL = """
SELECT * FROM erp_export_line WHERE cdcli NOT IN (SELECT cdcli FROM legacy_customer WHERE cdcli IS NOT NULL)"""
MATCH_CUSTOMERS_BY_SIRET_SQL = """
WITH master AS (SELECT siret, max(client_id) AS client_id FROM crm_customer
                WHERE siret IS NOT NULL AND siret <> '' GROUP BY siret)
SELECT l.cdcli, m.client_id AS client_crm_id_propose,
       CASE WHEN m.client_id IS NOT NULL THEN 100.0 END AS score,
       CASE WHEN m.client_id IS NOT NULL THEN 'siret' END AS methode
FROM legacy_customer l LEFT JOIN master m ON l.siret <> '' AND l.siret = m.siret"""
SIRET_MATCH_QUALITY_SQL = f"""
WITH p AS ({MATCH_CUSTOMERS_BY_SIRET_SQL}),
c AS (SELECT count(*) FILTER (WHERE l.client_crm_id IS NOT NULL AND l.client_crm_id = p.client_crm_id_propose) AS tp,
             count(*) FILTER (WHERE p.client_crm_id_propose IS NOT NULL
                                AND l.client_crm_id IS DISTINCT FROM p.client_crm_id_propose) AS fp,
             count(*) FILTER (WHERE l.client_crm_id IS NOT NULL AND p.client_crm_id_propose IS NULL) AS fn
      FROM legacy_customer l JOIN p USING (cdcli)),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS "precision",
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM c)
SELECT tp, fp, fn, "precision", recall,
       CASE WHEN "precision" + recall > 0 THEN 2 * "precision" * recall / ("precision" + recall) ELSE 0.0 END AS f1
FROM r"""
