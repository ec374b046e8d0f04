"""Feed ingestion jobs: contract checks per feed, bronze landing with dead letters, raw loads and staging."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pilotage.functions.money import share_rounded
from pilotage.operators import contracts as C
from pilotage.operators import staging
from pilotage.plans.context import (ACCOUNT_ERRORS_SQL, BUDGET_ERRORS_SQL, CENTRE_ERRORS_SQL, CENTRE_HASHED_SQL,
                                    CUSTOMER_ERRORS_SQL, ERP_ERRORS_SQL, FEEDS, FORECAST_ERRORS_SQL,
                                    PRODUCT_ERRORS_SQL, SALE_ERRORS_SQL, VERSION_ERRORS_SQL, Warehouse,
                                    with_warehouse)
from pilotage.sources import bronze, files
from pilotage.sources.publish import commits, materialize, read_table
from pilotage.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


def _validated(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Land the feed as a new run and return all its rows with their verdict."""
    wh = Warehouse(spark, data_dir)
    land_feed(wh, feed, bronze.run_stamp())
    return wh.validated(feed)


def validate_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM customers with their contract verdict."""
    return _validated(spark, data_dir, "customer")


def validate_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM products with their contract verdict."""
    return _validated(spark, data_dir, "product")


def validate_sale_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """CRM sales with their contract verdict."""
    return _validated(spark, data_dir, "sale")


def validate_centre_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost centres, managers hashed, with their contract verdict."""
    return _validated(spark, data_dir, "centre")


def validate_account_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """General-ledger accounts with their contract verdict."""
    return _validated(spark, data_dir, "account")


def validate_version_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget versions with their contract verdict."""
    return _validated(spark, data_dir, "version")


def validate_budget_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget lines with their contract verdict."""
    return _validated(spark, data_dir, "budget")


def validate_forecast_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-forecast lines with their contract verdict."""
    return _validated(spark, data_dir, "forecast")


def validate_erp_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy ERP lines with their contract verdict."""
    return _validated(spark, data_dir, "erp")


def validate_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application log documents with their contract verdict."""
    return _validated(spark, data_dir, "event").select("log_id", "doc", C.ERRORS, C.REASON)


def hash_centre_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost centres with each manager's name replaced by its salted hash."""
    return Warehouse(spark, data_dir).prepared("centre")


def land_feed(wh: Warehouse, feed: str, run_ts: str) -> tuple[int, int]:
    """Validate one feed and land it as a run; returns (accepted, rejected).

    Rows are judged once: the stored verdicts serve both sides of the run and every later use of the warehouse.
    """
    verdicts = materialize(wh.validated(feed), wh.mart_path(f"verdicts_{FEEDS[feed].table}"))
    wh.use_verdicts(feed, verdicts)
    return land_rows(wh, feed, verdicts, run_ts)


def land_rows(wh: Warehouse, feed: str, validated: DataFrame, run_ts: str) -> tuple[int, int]:
    """Write a feed's accepted rows to bronze and its rejects to the dead letter.

    The row counts are stored as the run's record, also when nothing was accepted.
    """
    flow = FEEDS[feed].flow
    sides = {"bronze": C.accepted(validated), "rejects": C.rejected(validated).drop(C.ERRORS)}
    counts = {zone: bronze.write_run(rows, wh.root, zone, flow, run_ts) for zone, rows in sides.items()}
    bronze.record_run(wh.spark, wh.root, flow, run_ts, counts["bronze"], counts["rejects"])
    return counts["bronze"], counts["rejects"]


def ingest_feeds(spark: SparkSession, data_dir: str, run_ts: str | None = None,
                 feeds: tuple[str, ...] = tuple(FEEDS), parallel_flows: int = 4) -> DataFrame:
    """Land every feed of a run and report accepted, rejected and reject rate per flow."""
    run_ts = run_ts or bronze.run_stamp()
    wh = Warehouse(spark, data_dir)
    # Flows are independent Spark jobs; submitting a few at once keeps the cluster busy while the
    # small feeds are written.
    with ThreadPoolExecutor(max_workers=min(parallel_flows, len(feeds))) as pool:
        landed = list(pool.map(lambda f: land_feed(wh, f, run_ts), feeds))
    rows = [(FEEDS[f].flow, *counts) for f, counts in zip(feeds, landed)]
    report = spark.createDataFrame(rows, "flow string, accepted long, rejected long")
    return report.select(
        "flow", "accepted", "rejected",
        share_rounded(F.col("rejected"), F.col("accepted") + F.col("rejected"), 4).alias("reject_rate"),
        F.lit(run_ts).alias("run_ts"))


def ingest_feeds_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all ten feeds as a new run and report counts per flow."""
    return ingest_feeds(spark, data_dir)


def load_latest_run(spark: SparkSession, root: str, feed: str, loaded_at: dt.datetime) -> DataFrame:
    """Replace a flow's raw table with its newest non-empty bronze run, in one step."""
    spec = FEEDS[feed]
    schema = bronze.json_schema_of(RAW_SCHEMAS[spec.table])
    run_ts, rows = bronze.read_latest_run(spark, root, spec.flow, schema)
    if run_ts is None:
        log.warning("flow %s: no bronze run with rows; the raw table is replaced by an empty one", spec.flow)
    return materialize(bronze.load_raw(rows, loaded_at), raw_path(root, spec.flow))


def raw_path(root: str, flow: str) -> str:
    """Folder of a flow's raw table."""
    return f"{root}/raw/{flow.replace('/', '_')}"


def load_latest_run_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the sales feed as a new run, then load the newest run of that flow into its raw table."""
    wh = Warehouse(spark, data_dir)
    land_feed(wh, "sale", bronze.run_stamp())
    return load_latest_run(spark, wh.root, "sale", dt.datetime.now(dt.timezone.utc).replace(microsecond=0))


def load_newest_run(wh: Warehouse, feed: str) -> tuple[str, str, str | None, int, str]:
    """Load a flow's newest run into its raw table; one that accepted nothing leaves the table as it is."""
    flow = FEEDS[feed].flow
    run_ts, accepted = bronze.newest_record(wh.spark, wh.root, flow) or (None, 0)
    if accepted:
        load_latest_run(wh.spark, wh.root, feed, bronze.stamp_time(run_ts))
    return flow, flow.replace("/", "_"), run_ts, accepted, "charge" if accepted else "vide"


# Staging tables built from the loaded raw tables, by the warehouse frame behind each.
STAGING = {
    "stg_crm__dimensions": "crm_dimensions", "stg_crm__fact_ventes_reel": "crm_sales",
    "stg_finance__dim_centre_cout": "centres", "stg_finance__dim_compte": "accounts",
    "stg_finance__dim_version_budget": "versions", "stg_finance__fact_budget": "budget",
    "stg_finance__fact_forecast": "forecast", "stg_logs__app_events": "events", "stg_erp__ventes": "clean_erp",
}


def load_all_flows_to_raw(spark: SparkSession, data_dir: str, run_ts: str | None = None,
                          parallel_flows: int = 4) -> DataFrame:
    """Land all feeds as a run, load every flow's newest run into its raw table, and stage from these tables."""
    ingest_feeds(spark, data_dir, run_ts)
    wh = Warehouse(spark, data_dir)
    with ThreadPoolExecutor(max_workers=parallel_flows) as pool:
        loaded = list(pool.map(lambda feed: load_newest_run(wh, feed), FEEDS))
        for feed, spec in FEEDS.items():
            path = raw_path(wh.root, spec.flow)
            if commits(spark, path):
                wh.use_loaded(feed, bronze.records_of(read_table(spark, path), RAW_SCHEMAS[spec.table]))
        list(pool.map(lambda item: materialize(getattr(wh, item[1]), wh.mart_path(item[0])), STAGING.items()))
    return spark.createDataFrame(loaded, "flow string, raw_table string, run_ts string, nb_lignes long, statut string")


# Feeds that reach the platform as files: the folder of each, its delimiter and its encoding.
EXPORT_FILES = {
    "centre": ("cost_centre", ",", "UTF-8"), "account": ("gl_account", ",", "UTF-8"),
    "version": ("budget_version", ",", "UTF-8"), "budget": ("budget_line", ",", "UTF-8"),
    "forecast": ("forecast_line", ",", "UTF-8"), "erp": ("erp_export_line", ";", "windows-1252"),
}


def ingest_exports(wh: Warehouse, folder: str, run_ts: str | None = None) -> DataFrame:
    """Land the feeds that arrive as CSV files in ``folder`` and report rows and text volume per flow.

    A cell that holds no readable number breaks its column's type rule; the dead letter keeps its text.
    """
    run_ts, landed = run_ts or bronze.run_stamp(), []
    for feed, (name, separator, encoding) in EXPORT_FILES.items():
        spec = FEEDS[feed]
        rows = files.scan_export(wh.spark, f"{folder}/{name}", RAW_SCHEMAS[spec.table], separator, encoding, C.UNREADABLE)
        if feed == "centre":
            rows = staging.hash_managers(rows, wh.salt)
        judged = C.validate(rows, spec.contract, spec.text_columns(), unreadable=C.UNREADABLE)
        counts = land_rows(wh, feed, judged, run_ts)
        texts = [F.char_length(c.name) for c in RAW_SCHEMAS[spec.table].fields if c.dataType == StringType()]
        schema = bronze.json_schema_of(RAW_SCHEMAS[spec.table])
        held = bronze.read_run(wh.spark, wh.root, spec.flow, run_ts, schema)
        length = held.agg(F.coalesce(F.sum(reduce(add, [F.coalesce(t, F.lit(0)) for t in texts])), F.lit(0))).first()[0]
        landed.append((spec.flow, *counts, length))
    return wh.spark.createDataFrame(landed, "flow string, accepted long, rejected long, nb_caracteres long")


def stage_crm_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CRM sales typed for the warehouse."""
    return Warehouse(spark, data_dir).crm_sales


def stage_crm_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers and products as warehouse dimensions."""
    return Warehouse(spark, data_dir).crm_dimensions


def stage_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted budget lines typed, exact repeats once."""
    return Warehouse(spark, data_dir).budget


def stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted forecast lines typed, exact repeats once."""
    return Warehouse(spark, data_dir).forecast


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted events typed, one row per log id."""
    return Warehouse(spark, data_dir).events


def dim_cost_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted, hashed centres plus the unknown member."""
    return Warehouse(spark, data_dir).centres


# Reference SQL (DuckDB) -------------------------------------------------------------------------


def _validated_sql(errors: str, source: str) -> str:
    return f"SELECT *, {errors} AS errors, ({errors})[1] AS motif_rejet FROM {source}"


VALIDATE_CUSTOMER_FEED_SQL = _validated_sql(CUSTOMER_ERRORS_SQL, "crm_customer")
VALIDATE_PRODUCT_FEED_SQL = _validated_sql(PRODUCT_ERRORS_SQL, "crm_product")
VALIDATE_SALE_FEED_SQL = _validated_sql(SALE_ERRORS_SQL, "crm_sale")
VALIDATE_CENTRE_FEED_SQL = _validated_sql(CENTRE_ERRORS_SQL, f"({CENTRE_HASHED_SQL})")
VALIDATE_ACCOUNT_FEED_SQL = _validated_sql(ACCOUNT_ERRORS_SQL, "gl_account")
VALIDATE_VERSION_FEED_SQL = _validated_sql(VERSION_ERRORS_SQL, "budget_version")
VALIDATE_BUDGET_FEED_SQL = _validated_sql(BUDGET_ERRORS_SQL, "budget_line")
VALIDATE_FORECAST_FEED_SQL = _validated_sql(FORECAST_ERRORS_SQL, "forecast_line")
VALIDATE_ERP_FEED_SQL = _validated_sql(ERP_ERRORS_SQL, "erp_export_line")
HASH_CENTRE_MANAGERS_SQL = CENTRE_HASHED_SQL

STAGE_CRM_SALES_SQL = with_warehouse("SELECT * FROM stg_sale")
STAGE_BUDGET_SQL = with_warehouse("SELECT * FROM stg_budget")
STAGE_FORECAST_SQL = with_warehouse("SELECT * FROM stg_forecast")
DIM_COST_CENTRE_SQL = with_warehouse("SELECT * FROM dim_centre")
STAGE_CRM_CUSTOMERS_SQL = with_warehouse("""
SELECT 'customer' AS kind, client_id AS id, code, libelle, segment AS category, siret FROM acc_customer
UNION ALL
SELECT 'product', produit_id, code, libelle, famille, CAST(NULL AS VARCHAR) FROM acc_product""")


def _json_field_codes(name: str, kind: str, required: bool = True, enum: tuple[str, ...] | None = None,
                      minimum: int | None = None, min_length: int | None = None) -> list[str]:
    present = f"list_contains(json_keys(obj), '{name}')"
    jtype = f"json_type(obj, '$.{name}')"
    text = f"json_extract_string(obj, '$.{name}')"
    number = f"TRY_CAST(json_extract(obj, '$.{name}') AS DOUBLE)"
    numeric = f"{jtype} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    type_ok = {"string": f"{jtype} = 'VARCHAR'",
               "integer": f"({jtype} IN ('BIGINT', 'UBIGINT') OR ({jtype} = 'DOUBLE' AND {number} = floor({number})))"}[kind]
    codes = []
    if required:
        codes.append(f"CASE WHEN NOT {present} THEN '{name}:required' END")
    codes.append(f"CASE WHEN {present} AND NOT coalesce({type_ok}, false) THEN '{name}:type' END")
    if enum:
        values = ", ".join(f"'{v}'" for v in enum)
        codes.append(f"CASE WHEN {present} AND NOT coalesce({jtype} = 'VARCHAR' AND {text} IN ({values}), false) "
                     f"THEN '{name}:enum' END")
    if minimum is not None:
        codes.append(f"CASE WHEN {present} AND {numeric} AND {number} < {minimum} THEN '{name}:minimum' END")
    if min_length is not None:
        codes.append(f"CASE WHEN {present} AND {jtype} = 'VARCHAR' AND length({text}) < {min_length} "
                     f"THEN '{name}:minLength' END")
    return codes


_EVENT_CODES = [
    *_json_field_codes("timestamp", "string"),
    *_json_field_codes("event_type", "string", enum=C.EVENT_TYPES),
    *_json_field_codes("niveau", "string", enum=C.LEVELS),
    *_json_field_codes("client_id", "integer", minimum=1),
    *_json_field_codes("session_id", "string", min_length=1),
    *_json_field_codes("user_agent", "string", min_length=1),
    *_json_field_codes("produit_id", "integer", required=False, minimum=1),
    *_json_field_codes("message", "string", required=False, min_length=1),
]
_EVENT_DECLARED = ", ".join(f"'{r.name}'" for r in C.EVENT.fields)
# Documents reduced to a parsed object ``obj`` (an empty object when the text is not one JSON object)
# and the flag ``is_object``; DuckDB evaluates every CASE branch, so unparsable text never reaches it.
EVENT_OBJECTS_SQL = """SELECT log_id, doc, is_object, CASE WHEN is_object THEN parsed ELSE '{}' END AS obj
FROM (SELECT *, coalesce(json_type(parsed) = 'OBJECT', false) AS is_object
      FROM (SELECT log_id, doc, CASE WHEN json_valid(doc) THEN doc ELSE 'null' END AS parsed FROM app_log))"""

EVENT_ERRORS_SQL = f"""CASE WHEN NOT is_object THEN ['doc:parse']
ELSE list_sort(list_concat(
    list_transform(list_filter(json_keys(obj), lambda k: k NOT IN ({_EVENT_DECLARED})), lambda k: k || ':additionalProperties'),
    list_filter([{", ".join(_EVENT_CODES)}], lambda x: x IS NOT NULL))) END"""

VALIDATE_EVENT_FEED_SQL = f"""SELECT log_id, doc, errors, errors[1] AS motif_rejet
FROM (SELECT log_id, doc, {EVENT_ERRORS_SQL} AS errors FROM ({EVENT_OBJECTS_SQL}))"""

STAGE_EVENTS_SQL = f"""SELECT log_id,
    TRY_CAST(json_extract_string(obj, '$.timestamp') AS TIMESTAMP) AS event_ts,
    json_extract_string(obj, '$.event_type') AS event_type, json_extract_string(obj, '$.niveau') AS niveau,
    CAST(CAST(json_extract(obj, '$.client_id') AS DOUBLE) AS BIGINT) AS client_id,
    json_extract_string(obj, '$.session_id') AS session_id,
    CAST(CAST(json_extract(obj, '$.produit_id') AS DOUBLE) AS BIGINT) AS produit_id
FROM (SELECT DISTINCT ON (log_id) log_id, obj FROM ({EVENT_OBJECTS_SQL}) WHERE len({EVENT_ERRORS_SQL}) = 0)"""
