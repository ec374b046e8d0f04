"""The warehouse over one folder of raw feeds: validated feeds, staging, conformed facts and marts.

Every frame is lazy and built once per ``Warehouse``; jobs compose them and Catalyst prunes,
pushes filters into the Parquet scans and reuses shared exchanges.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pilotage.functions.parsing import iso_date, parse_iso_date
from pilotage.operators import contracts as C
from pilotage.operators import controlling, dimensional, governance, matching, migration, staging
from pilotage.session import anonymisation_salt, output_root
from pilotage.sources.publish import materialize, read_table
from pilotage.sources.tables import read_raw

AS_OF = dt.date(2026, 8, 21)


@dataclass(frozen=True)
class Feed:
    flow: str
    table: str
    contract: C.Contract
    documents: bool = False

    def text_columns(self) -> dict[str, Column]:
        if self.table == "crm_sale":
            return {"date": iso_date(F.col("date"))}
        return {}


FEEDS = {
    "customer": Feed("crm/dim_client", "crm_customer", C.CUSTOMER),
    "product": Feed("crm/dim_produit", "crm_product", C.PRODUCT),
    "sale": Feed("crm/fact_ventes_reel", "crm_sale", C.SALE),
    "event": Feed("logs/app_events", "app_log", C.EVENT, documents=True),
    "centre": Feed("finance/dim_centre_cout", "cost_centre", C.CENTRE),
    "account": Feed("finance/dim_compte", "gl_account", C.ACCOUNT),
    "version": Feed("finance/dim_version_budget", "budget_version", C.VERSION),
    "budget": Feed("finance/fact_budget", "budget_line", C.BUDGET),
    "forecast": Feed("finance/fact_forecast", "forecast_line", C.FORECAST),
    "erp": Feed("erp_legacy/vente_ligne_brute", "erp_export_line", C.ERP_LINE),
}


class Warehouse:
    """Lazy frames of the warehouse built from the raw feeds in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, salt: str | None = None,
                 budget_version: int | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.salt = anonymisation_salt(spark) if salt is None else salt
        self.budget_version = budget_version
        self._cache: dict[str, DataFrame] = {}
        self._loaded: dict[str, DataFrame] = {}

    @property
    def root(self) -> str:
        """Output folder of this warehouse: one sub-folder of the output root per input folder."""
        source = self.data_dir.rstrip("/")
        key = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"
        return f"{output_root(self.spark)}/{key}"

    def raw(self, table: str) -> DataFrame:
        key = f"raw:{table}"
        if key not in self._cache:
            self._cache[key] = read_raw(self.spark, self.data_dir, table)
        return self._cache[key]

    def prepared(self, feed: str) -> DataFrame:
        """The feed as it enters validation (centre managers hashed first)."""
        df = self.raw(FEEDS[feed].table)
        if feed == "centre":
            df = staging.hash_managers(df, self.salt)
        return df

    def validated(self, feed: str) -> DataFrame:
        key = f"validated:{feed}"
        if key not in self._cache:  # plan building only; concurrent callers at worst build it twice
            spec = FEEDS[feed]
            df = self.prepared(feed)
            if spec.documents:
                out = C.validate_documents(df, spec.contract)
            else:
                out = C.validate(df, spec.contract, spec.text_columns())
            self._cache[key] = out
        return self._cache[key]

    def accepted(self, feed: str) -> DataFrame:
        """Rows that passed the feed's contract: of the feed itself or, once set, of its loaded raw table."""
        return self._loaded[feed] if feed in self._loaded else C.accepted(self.validated(feed))

    def use_verdicts(self, feed: str, rows: DataFrame) -> None:
        """Read a feed's rows with their verdicts from storage from now on."""
        self._cache[f"validated:{feed}"] = rows

    def use_loaded(self, feed: str, rows: DataFrame) -> None:
        """Build frames from already accepted rows of a feed from now on."""
        self._loaded[feed] = rows

    # staging ------------------------------------------------------------------------------
    @cached_property
    def crm_sales(self) -> DataFrame:
        return staging.stage_crm_sales(self.accepted("sale"))

    @cached_property
    def crm_dimensions(self) -> DataFrame:
        return staging.stage_crm_dimensions(self.accepted("customer"), self.accepted("product"))

    @cached_property
    def budget(self) -> DataFrame:
        return staging.stage_budget(self.accepted("budget"))

    @cached_property
    def forecast(self) -> DataFrame:
        return staging.stage_forecast(self.accepted("forecast"))

    @cached_property
    def events(self) -> DataFrame:
        return staging.stage_events(self.accepted("event").select("log_id", "doc"))

    @cached_property
    def centres(self) -> DataFrame:
        """Cost-centre dimension: accepted, hashed centres plus the unknown member."""
        return staging.add_unknown_member(self.accepted("centre"))

    @cached_property
    def accounts(self) -> DataFrame:
        return self.accepted("account")

    @cached_property
    def versions(self) -> DataFrame:
        """Budget versions with their validation date."""
        return self.accepted("version").withColumn("date_validation", parse_iso_date(F.col("date_validation")))

    @cached_property
    def clean_erp(self) -> DataFrame:
        return migration.clean_erp_lines(self.accepted("erp"), keep=("cdsoc",))

    # conformed facts and marts ------------------------------------------------------------
    @cached_property
    def conformed_sales(self) -> DataFrame:
        return dimensional.conformed_sales(self.crm_sales, self.clean_erp, self.centres, self.accounts)

    @cached_property
    def monthly_actuals(self) -> DataFrame:
        return controlling.monthly_actuals(self.conformed_sales)

    @cached_property
    def variance(self) -> DataFrame:
        return controlling.budget_variance(self.monthly_actuals, self.budget, self.budget_version)

    @cached_property
    def allocation(self) -> DataFrame:
        return controlling.cost_allocation(self.conformed_sales)

    def governed_variance(self, as_of: dt.date = AS_OF) -> DataFrame:
        """Variance rows as published for ``as_of``: the retention window applied."""
        return governance.retention(self.variance, as_of)

    # legacy migration ---------------------------------------------------------------------
    @cached_property
    def crm_master(self) -> DataFrame:
        """All CRM customers, contract-accepted or not: the matching master."""
        return self.raw("crm_customer")

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Customer crosswalk, written once as ``client_reconciliation`` and read back: the lines,
        the customer dimension and the quality figures all reuse it."""
        return materialize(matching.reconcile(self.raw("legacy_customer"), self.crm_master),
                           self.mart_path("client_reconciliation"))

    @cached_property
    def migrated_lines(self) -> DataFrame:
        lines = migration.apply_crosswalk(self.clean_erp, self.crosswalk)
        return lines.select(
            "numpce", "cdcli", "client_crm_id_propose", "score_matching", "methode_matching",
            "centre_cout_libelle", "compte_code", "date_piece", "montant_ht", "montant_tva", "montant_ttc",
            "ligne_valide", "motif_rejet")

    @cached_property
    def unified_sales(self) -> DataFrame:
        return dimensional.unified_sales(self.crm_sales, self.migrated_lines, self.centres, self.accounts)

    @cached_property
    def golden_customers(self) -> DataFrame:
        customers = self.accepted("customer")
        return dimensional.golden_customers(customers, self.crosswalk)

    def use_table(self, frame_name: str, table: DataFrame) -> None:
        """Serve ``frame_name`` (for example ``"variance"``) from a written table from now on, so
        frames built afterwards read storage instead of recomputing its lineage."""
        if not isinstance(getattr(type(self), frame_name, None), cached_property):
            raise ValueError(f"unknown warehouse frame {frame_name!r}")
        self.__dict__[frame_name] = table

    def mart_path(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def mart(self, name: str) -> DataFrame:
        """A stored mart by name, as last written by any session."""
        return read_table(self.spark, self.mart_path(name))


# Reference SQL (DuckDB, over the raw feeds registered as views under their table names) ---------
# The same rules written independently of the Spark code, for tests.

CUSTOMER_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN client_id IS NULL THEN 'client_id:type' END,
    CASE WHEN client_id < 1 THEN 'client_id:minimum' END,
    CASE WHEN code IS NULL THEN 'code:type' END,
    CASE WHEN NOT regexp_full_match(code, 'CLI[0-9]{5}') THEN 'code:pattern' END,
    CASE WHEN libelle IS NULL THEN 'libelle:type' END,
    CASE WHEN length(libelle) < 1 THEN 'libelle:minLength' END,
    CASE WHEN segment IS NULL THEN 'segment:type' END,
    CASE WHEN segment IS NULL OR segment NOT IN ('Grand compte', 'PME', 'Particulier', 'Revendeur')
         THEN 'segment:enum' END,
    CASE WHEN siret IS NULL THEN 'siret:type' END,
    CASE WHEN NOT regexp_full_match(siret, '[0-9]{14}') THEN 'siret:pattern' END], lambda x: x IS NOT NULL))"""

PRODUCT_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN produit_id IS NULL THEN 'produit_id:type' END,
    CASE WHEN produit_id < 1 THEN 'produit_id:minimum' END,
    CASE WHEN code IS NULL THEN 'code:type' END,
    CASE WHEN NOT regexp_full_match(code, 'PRD[0-9]{4}') THEN 'code:pattern' END,
    CASE WHEN libelle IS NULL THEN 'libelle:type' END,
    CASE WHEN length(libelle) < 1 THEN 'libelle:minLength' END,
    CASE WHEN famille IS NULL THEN 'famille:type' END,
    CASE WHEN famille IS NULL OR famille NOT IN ('Électronique', 'Mobilier', 'Textile', 'Alimentaire', 'Cosmétique')
         THEN 'famille:enum' END], lambda x: x IS NOT NULL))"""

SALE_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN vente_id IS NULL THEN 'vente_id:type' END, CASE WHEN vente_id < 1 THEN 'vente_id:minimum' END,
    CASE WHEN "date" IS NULL THEN 'date:type' END,
    CASE WHEN centre_cout_id IS NULL THEN 'centre_cout_id:type' END,
    CASE WHEN centre_cout_id < 1 THEN 'centre_cout_id:minimum' END,
    CASE WHEN compte_id IS NULL THEN 'compte_id:type' END, CASE WHEN compte_id < 1 THEN 'compte_id:minimum' END,
    CASE WHEN produit_id IS NULL THEN 'produit_id:type' END, CASE WHEN produit_id < 1 THEN 'produit_id:minimum' END,
    CASE WHEN client_id IS NULL THEN 'client_id:type' END, CASE WHEN client_id < 1 THEN 'client_id:minimum' END,
    CASE WHEN montant_reel IS NULL THEN 'montant_reel:type' END,
    CASE WHEN montant_reel <= 0 THEN 'montant_reel:exclusiveMinimum' END,
    CASE WHEN quantite IS NULL THEN 'quantite:type' END, CASE WHEN quantite < 1 THEN 'quantite:minimum' END],
    lambda x: x IS NOT NULL))"""

CENTRE_HASHED_SQL = """SELECT centre_cout_id, code, libelle,
    CASE WHEN responsable IS NOT NULL THEN 'Salarie_' || left(sha256(responsable), 10) END AS responsable,
    centre_parent_id FROM cost_centre"""

CENTRE_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN centre_cout_id IS NULL THEN 'centre_cout_id:type' END,
    CASE WHEN centre_cout_id < 1 THEN 'centre_cout_id:minimum' END,
    CASE WHEN code IS NULL THEN 'code:type' END,
    CASE WHEN NOT regexp_full_match(code, 'CC[0-9]{3}') THEN 'code:pattern' END,
    CASE WHEN libelle IS NULL THEN 'libelle:type' END,
    CASE WHEN length(libelle) < 1 THEN 'libelle:minLength' END,
    CASE WHEN responsable IS NULL THEN 'responsable:type' END,
    CASE WHEN length(responsable) < 1 THEN 'responsable:minLength' END], lambda x: x IS NOT NULL))"""

ACCOUNT_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN compte_id IS NULL THEN 'compte_id:type' END, CASE WHEN compte_id < 1 THEN 'compte_id:minimum' END,
    CASE WHEN code_compte IS NULL THEN 'code_compte:type' END,
    CASE WHEN NOT regexp_full_match(code_compte, '[0-9]{4}') THEN 'code_compte:pattern' END,
    CASE WHEN libelle IS NULL THEN 'libelle:type' END,
    CASE WHEN length(libelle) < 1 THEN 'libelle:minLength' END,
    CASE WHEN nature IS NULL THEN 'nature:type' END,
    CASE WHEN nature IS NULL OR nature NOT IN ('charge', 'produit') THEN 'nature:enum' END], lambda x: x IS NOT NULL))"""

VERSION_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN version_id IS NULL THEN 'version_id:type' END,
    CASE WHEN version_id < 1 THEN 'version_id:minimum' END,
    CASE WHEN libelle IS NULL THEN 'libelle:type' END,
    CASE WHEN length(libelle) < 1 THEN 'libelle:minLength' END,
    CASE WHEN date_validation IS NULL THEN 'date_validation:type' END,
    CASE WHEN NOT regexp_full_match(date_validation, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date_validation:pattern' END],
    lambda x: x IS NOT NULL))"""

BUDGET_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN budget_id IS NULL THEN 'budget_id:type' END, CASE WHEN budget_id < 1 THEN 'budget_id:minimum' END,
    CASE WHEN periode IS NULL THEN 'periode:type' END,
    CASE WHEN NOT regexp_full_match(periode, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'periode:pattern' END,
    CASE WHEN centre_cout_id IS NULL THEN 'centre_cout_id:type' END,
    CASE WHEN centre_cout_id < 1 THEN 'centre_cout_id:minimum' END,
    CASE WHEN compte_id IS NULL THEN 'compte_id:type' END, CASE WHEN compte_id < 1 THEN 'compte_id:minimum' END,
    CASE WHEN version_id IS NULL THEN 'version_id:type' END,
    CASE WHEN version_id < 1 THEN 'version_id:minimum' END,
    CASE WHEN montant_budget IS NULL THEN 'montant_budget:type' END,
    CASE WHEN montant_budget <= 0 THEN 'montant_budget:exclusiveMinimum' END], lambda x: x IS NOT NULL))"""

FORECAST_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN forecast_id IS NULL THEN 'forecast_id:type' END,
    CASE WHEN forecast_id < 1 THEN 'forecast_id:minimum' END,
    CASE WHEN periode_cible IS NULL THEN 'periode_cible:type' END,
    CASE WHEN NOT regexp_full_match(periode_cible, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'periode_cible:pattern' END,
    CASE WHEN date_revision IS NULL THEN 'date_revision:type' END,
    CASE WHEN NOT regexp_full_match(date_revision, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'date_revision:pattern' END,
    CASE WHEN centre_cout_id IS NULL THEN 'centre_cout_id:type' END,
    CASE WHEN centre_cout_id < 1 THEN 'centre_cout_id:minimum' END,
    CASE WHEN compte_id IS NULL THEN 'compte_id:type' END, CASE WHEN compte_id < 1 THEN 'compte_id:minimum' END,
    CASE WHEN montant_forecast IS NULL THEN 'montant_forecast:type' END,
    CASE WHEN montant_forecast <= 0 THEN 'montant_forecast:exclusiveMinimum' END], lambda x: x IS NOT NULL))"""

ERP_ERRORS_SQL = """list_sort(list_filter([
    CASE WHEN cdsoc IS NULL THEN 'cdsoc:type' END,
    CASE WHEN NOT regexp_full_match(cdsoc, '[0-9]{4}') THEN 'cdsoc:pattern' END,
    CASE WHEN numpce IS NULL THEN 'numpce:type' END,
    CASE WHEN NOT regexp_full_match(numpce, 'V[0-9]{6}') THEN 'numpce:pattern' END,
    CASE WHEN cdcli IS NULL THEN 'cdcli:type' END,
    CASE WHEN NOT regexp_full_match(cdcli, '([0-9]{5}|CLI[0-9]+)') THEN 'cdcli:pattern' END,
    CASE WHEN rscli IS NULL THEN 'rscli:type' END,
    CASE WHEN length(rscli) < 1 THEN 'rscli:minLength' END,
    CASE WHEN cdcc IS NULL THEN 'cdcc:type' END,
    CASE WHEN cdcpt IS NULL THEN 'cdcpt:type' END,
    CASE WHEN NOT regexp_full_match(cdcpt, '[0-9]{6}') THEN 'cdcpt:pattern' END,
    CASE WHEN dtpce IS NULL THEN 'dtpce:type' END,
    CASE WHEN NOT regexp_full_match(dtpce, '(0[1-9]|[12][0-9]|3[01])/(0[1-9]|1[0-2])/[0-9]{4}') THEN 'dtpce:pattern' END,
    CASE WHEN qte IS NULL THEN 'qte:type' END,
    CASE WHEN NOT regexp_full_match(qte, '[0-9]+') THEN 'qte:pattern' END,
    CASE WHEN mtht IS NULL THEN 'mtht:type' END,
    CASE WHEN NOT regexp_full_match(mtht, '-?[0-9]+,[0-9]{2}') THEN 'mtht:pattern' END,
    CASE WHEN mttva IS NULL THEN 'mttva:type' END,
    CASE WHEN NOT regexp_full_match(mttva, '-?[0-9]+,[0-9]{2}') THEN 'mttva:pattern' END,
    CASE WHEN mtttc IS NULL THEN 'mtttc:type' END,
    CASE WHEN NOT regexp_full_match(mtttc, '-?[0-9]+,[0-9]{2}') THEN 'mtttc:pattern' END,
    CASE WHEN flgano IS NULL THEN 'flgano:type' END,
    CASE WHEN flgano IS NULL OR flgano NOT IN ('0', '1', '') THEN 'flgano:enum' END], lambda x: x IS NOT NULL))"""

# Accepted rows of each feed and the staged and conformed tables, as DuckDB common table expressions.
WAREHOUSE_CTES_SQL = f"""
acc_customer AS (SELECT * FROM crm_customer WHERE len({CUSTOMER_ERRORS_SQL}) = 0),
acc_product AS (SELECT * FROM crm_product WHERE len({PRODUCT_ERRORS_SQL}) = 0),
acc_sale AS (SELECT * FROM crm_sale WHERE len({SALE_ERRORS_SQL}) = 0),
hashed_centre AS ({CENTRE_HASHED_SQL}),
acc_centre AS (SELECT * FROM hashed_centre WHERE len({CENTRE_ERRORS_SQL}) = 0),
acc_account AS (SELECT * FROM gl_account WHERE len({ACCOUNT_ERRORS_SQL}) = 0),
acc_budget AS (SELECT * FROM budget_line WHERE len({BUDGET_ERRORS_SQL}) = 0),
acc_forecast AS (SELECT * FROM forecast_line WHERE len({FORECAST_ERRORS_SQL}) = 0),
acc_erp AS (SELECT * FROM erp_export_line WHERE len({ERP_ERRORS_SQL}) = 0),
dim_centre AS (
    SELECT centre_cout_id, code, libelle, responsable, centre_parent_id FROM acc_centre
    UNION ALL SELECT 0, 'CC000', 'Non affecté', NULL, NULL),
stg_sale AS (
    SELECT vente_id, "date" AS date_vente, centre_cout_id, compte_id, produit_id, client_id,
           CAST(montant_reel AS DECIMAL(18,2)) AS montant_reel, quantite, 'CRM' AS source FROM acc_sale),
stg_budget AS (
    SELECT budget_id, CASE WHEN regexp_full_match(periode, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                           THEN CAST(try_strptime(periode, '%Y-%m-%d') AS DATE) END AS periode,
           centre_cout_id, compte_id, version_id, CAST(montant_budget AS DECIMAL(18,2)) AS montant_budget
    FROM (SELECT DISTINCT * FROM acc_budget)),
stg_forecast AS (
    SELECT forecast_id, CAST(try_strptime(periode_cible, '%Y-%m-%d') AS DATE) AS periode_cible,
           CAST(try_strptime(date_revision, '%Y-%m-%d') AS DATE) AS date_revision, centre_cout_id, compte_id,
           CAST(montant_forecast AS DECIMAL(18,2)) AS montant_forecast
    FROM (SELECT DISTINCT * FROM acc_forecast)),
erp_clean AS (
    SELECT cdsoc, numpce, cdcli, cdcpt AS compte_code,
           CASE WHEN substr(dtpce, 7, 4) <> '0000' THEN CAST(try_strptime(dtpce, '%d/%m/%Y') AS DATE) END AS date_piece,
           TRY_CAST(replace(mtht, ',', '.') AS DECIMAL(18,2)) AS montant_ht,
           TRY_CAST(replace(mttva, ',', '.') AS DECIMAL(18,2)) AS montant_tva,
           TRY_CAST(replace(mtttc, ',', '.') AS DECIMAL(18,2)) AS montant_ttc,
           CASE regexp_replace(cdcc, '^\\s+|\\s+$', '', 'g') WHEN 'CC01' THEN 'Ventes' WHEN 'CC1' THEN 'Ventes' WHEN '01' THEN 'Ventes'
                WHEN 'CC02' THEN 'Marketing' WHEN 'CC2' THEN 'Marketing'
                WHEN 'CC03' THEN 'Production' WHEN 'CC3' THEN 'Production' WHEN '03' THEN 'Production'
                WHEN '' THEN 'Non affecté' END AS centre_cout_libelle
    FROM acc_erp),
erp_lines AS (
    SELECT *, centre_cout_libelle IS NOT NULL AS ligne_valide,
           CASE WHEN centre_cout_libelle IS NULL THEN 'centre_cout_inconnu' END AS motif_rejet FROM erp_clean),
sales_account AS (SELECT compte_id FROM acc_account WHERE libelle = 'Ventes produits'),
conformed AS (
    SELECT CAST(vente_id AS VARCHAR) AS id_ligne, date_vente, centre_cout_id, compte_id, produit_id, client_id,
           montant_reel, source FROM stg_sale
    UNION ALL
    SELECT l.numpce, l.date_piece, coalesce(c.centre_cout_id, 0), a.compte_id, CAST(NULL AS BIGINT),
           CAST(NULL AS BIGINT), l.montant_ht, 'ERP_LEGACY'
    FROM erp_lines l LEFT JOIN dim_centre c ON c.libelle = l.centre_cout_libelle CROSS JOIN sales_account a
    WHERE l.ligne_valide),
actuals AS (
    SELECT date_trunc('month', date_vente)::DATE AS periode, centre_cout_id, compte_id,
           CAST(sum(montant_reel) AS DECIMAL(18,2)) AS montant_reel
    FROM conformed GROUP BY ALL),
joined AS (
    SELECT coalesce(a.periode, b.periode) AS periode, coalesce(a.centre_cout_id, b.centre_cout_id) AS centre_cout_id,
           coalesce(a.compte_id, b.compte_id) AS compte_id, a.montant_reel, b.montant_budget
    FROM actuals a FULL OUTER JOIN stg_budget b
      ON a.periode = b.periode AND a.centre_cout_id = b.centre_cout_id AND a.compte_id = b.compte_id),
variance AS (
    SELECT periode, centre_cout_id, compte_id, montant_reel, montant_budget,
           CAST(montant_reel - montant_budget AS DECIMAL(18,2)) AS ecart,
           CASE WHEN montant_budget <> 0 AND montant_reel IS NOT NULL THEN
             CAST(sign(montant_reel - montant_budget) * sign(montant_budget)
                  * ((2000 * abs(CAST((montant_reel - montant_budget) * 100 AS HUGEINT))
                      + abs(CAST(montant_budget * 100 AS HUGEINT)))
                     // (2 * abs(CAST(montant_budget * 100 AS HUGEINT)))) AS DOUBLE) / 10 END AS ecart_pct
    FROM joined)
"""


def with_warehouse(select_sql: str) -> str:
    """A DuckDB query over the warehouse CTEs."""
    return "WITH " + WAREHOUSE_CTES_SQL + select_sql
