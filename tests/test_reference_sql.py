"""Each job against reference SQL written independently for DuckDB over the same feeds."""

import pytest
from support import assert_same_rows, duck, sf_dir

from pilotage.plans import analytics, checks, ingest, legacy, serving, warehouse

CASES = [
    (ingest.validate_customer_feed, ingest.VALIDATE_CUSTOMER_FEED_SQL),
    (ingest.validate_product_feed, ingest.VALIDATE_PRODUCT_FEED_SQL),
    (ingest.validate_sale_feed, ingest.VALIDATE_SALE_FEED_SQL),
    (ingest.validate_centre_feed, ingest.VALIDATE_CENTRE_FEED_SQL),
    (ingest.validate_account_feed, ingest.VALIDATE_ACCOUNT_FEED_SQL),
    (ingest.validate_version_feed, ingest.VALIDATE_VERSION_FEED_SQL),
    (ingest.validate_budget_feed, ingest.VALIDATE_BUDGET_FEED_SQL),
    (ingest.validate_forecast_feed, ingest.VALIDATE_FORECAST_FEED_SQL),
    (ingest.validate_erp_feed, ingest.VALIDATE_ERP_FEED_SQL),
    (ingest.validate_event_feed, ingest.VALIDATE_EVENT_FEED_SQL),
    (ingest.hash_centre_managers, ingest.HASH_CENTRE_MANAGERS_SQL),
    (ingest.stage_crm_sales, ingest.STAGE_CRM_SALES_SQL),
    (ingest.stage_crm_customers, ingest.STAGE_CRM_CUSTOMERS_SQL),
    (ingest.stage_budget, ingest.STAGE_BUDGET_SQL),
    (ingest.stage_forecast, ingest.STAGE_FORECAST_SQL),
    (ingest.stage_events, ingest.STAGE_EVENTS_SQL),
    (ingest.dim_cost_centre, ingest.DIM_COST_CENTRE_SQL),
    (warehouse.conformed_sales, warehouse.CONFORMED_SALES_SQL),
    (warehouse.monthly_actuals, warehouse.MONTHLY_ACTUALS_SQL),
    (warehouse.budget_variance, warehouse.BUDGET_VARIANCE_SQL),
    (warehouse.latest_budget_variance, warehouse.LATEST_BUDGET_VARIANCE_SQL),
    (warehouse.actual_budget_forecast, warehouse.ACTUAL_BUDGET_FORECAST_SQL),
    (warehouse.variance_by_hierarchy, warehouse.VARIANCE_BY_HIERARCHY_SQL),
    (analytics.purchase_funnel, analytics.PURCHASE_FUNNEL_SQL),
    (warehouse.cost_allocation, warehouse.COST_ALLOCATION_SQL),
    (warehouse.phase_budget, warehouse.PHASE_BUDGET_SQL),
    (warehouse.rolling_forecast, warehouse.ROLLING_FORECAST_SQL),
    (warehouse.shared_accounts, warehouse.SHARED_ACCOUNTS_SQL),
    (legacy.clean_erp_lines, legacy.CLEAN_ERP_LINES_SQL),
    (legacy.erp_line_validity_summary, legacy.ERP_LINE_VALIDITY_SUMMARY_SQL),
    (legacy.homonym_customers, legacy.HOMONYM_CUSTOMERS_SQL),
    (legacy.legacy_profile, legacy.LEGACY_PROFILE_SQL),
    (legacy.erp_record_lookup, legacy.ERP_RECORD_LOOKUP_SQL),
    (legacy.match_customers_by_siret, legacy.MATCH_CUSTOMERS_BY_SIRET_SQL),
    (legacy.siret_match_quality, legacy.SIRET_MATCH_QUALITY_SQL),
    (checks.key_test_failures, checks.KEY_TEST_FAILURES_SQL),
    (checks.relationship_test_failures, checks.RELATIONSHIP_TEST_FAILURES_SQL),
    (serving.executive_kpis, serving.EXECUTIVE_KPIS_SQL),
    (serving.variance_by_nature, serving.VARIANCE_BY_NATURE_SQL),
    (serving.table_volumes, serving.TABLE_VOLUMES_SQL),
    (serving.variance_profile, serving.VARIANCE_PROFILE_SQL),
    (serving.top_centre_by_variance, serving.TOP_CENTRE_BY_VARIANCE_SQL),
    (serving.apply_retention, serving.APPLY_RETENTION_SQL),
    (serving.governed_variance_read, serving.GOVERNED_VARIANCE_READ_SQL),
    (serving.publish_governed_variance, serving.PUBLISH_GOVERNED_VARIANCE_SQL),
    (serving.access_audit, serving.ACCESS_AUDIT_SQL),
    (analytics.drift_split, analytics.DRIFT_SPLIT_SQL),
]

# Jobs whose contract fixes the row order.
ORDERED_CASES = [
    (serving.revenue_by_centre, serving.REVENUE_BY_CENTRE_SQL),
    (serving.revenue_by_manager, serving.REVENUE_BY_MANAGER_SQL),
    (serving.revenue_by_month, serving.REVENUE_BY_MONTH_SQL),
    (serving.top_variances, serving.TOP_VARIANCES_SQL),
    (serving.allocation_report, serving.ALLOCATION_REPORT_SQL),
    (serving.budget_overrun_alerts, serving.BUDGET_OVERRUN_ALERTS_SQL),
    (serving.monthly_closing_extract, serving.MONTHLY_CLOSING_EXTRACT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, job, sql, scale):
    data = sf_dir(scale) if scale != "odd" else f"{sf_dir('sf0.01').rsplit('/', 1)[0]}/odd"
    assert_same_rows(job(spark, data), duck(data), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ORDERED_CASES, ids=[job.__name__ for job, _ in ORDERED_CASES])
def test_ordered_job_matches_reference_sql(spark, job, sql, scale):
    data = sf_dir(scale) if scale != "odd" else f"{sf_dir('sf0.01').rsplit('/', 1)[0]}/odd"
    assert_same_rows(job(spark, data), duck(data), sql, ordered=True)
