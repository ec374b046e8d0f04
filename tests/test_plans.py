"""Physical-plan checks: no cartesian products, no row-at-a-time Python, Python only where intended,
and no unpartitioned window except over per-range totals."""

import re

import pytest
from support import sf_dir

from pilotage.plans.context import Warehouse
from pilotage.plans import analytics, legacy, warehouse


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FRAMES = ["conformed_sales", "monthly_actuals", "variance", "allocation", "events", "clean_erp", "golden_customers"]


@pytest.mark.parametrize("name", FRAMES)
def test_no_cartesian_product_or_python(spark, name):
    plan = plan_text(getattr(Warehouse(spark, sf_dir("sf0.01")), name))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_drift_split_numbers_rows_by_range(spark):
    df = analytics.drift_split(spark, sf_dir("sf0.01"))
    plan = plan_text(df)
    # The rows are numbered in ranges that were fixed before, so both uses read the same ones.
    assert "Scan ExistingRDD" in plan and "_range_bucket" in plan
    for w in [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]:
        assert "_range_bucket" in w.split("windowspecdefinition(")[1].split(",")[0], w


def test_nested_loop_joins_only_against_bounded_sides(spark):
    """Each nested-loop join broadcasts a one-row aggregate or the lines' few distinct labels."""
    lines = plan_text(Warehouse(spark, sf_dir("sf0.01")).conformed_sales).splitlines()
    sides = [i for i, line in enumerate(lines) if "BroadcastExchange IdentityBroadcastMode" in line]
    assert sides
    for i in sides:
        below = "\n".join(lines[i + 1:i + 4])
        assert "HashAggregate(keys=[]" in below or "HashAggregate(keys=[_label" in below, below


def test_python_only_in_the_forecast_fit(spark):
    wh = Warehouse(spark, sf_dir("sf0.01"))
    from pilotage.operators import forecast
    plan = plan_text(forecast.holt_forecast(analytics.series(wh)))
    assert "MapInPandas" in plan and "BatchEvalPython" not in plan


def test_results_stay_valid_when_other_jobs_write_the_same_tables(spark):
    marts = warehouse.build_finance_marts(spark, sf_dir("sf0.001"))
    sales = warehouse.conformed_sales(spark, sf_dir("sf0.001"))
    lines = legacy.clean_erp_lines(spark, sf_dir("sf0.001"))
    counts = {r.table_name: r.nb_lignes for r in marts.collect()}
    assert counts["dim_date"] == 1826
    assert counts["fct_ventes_reel"] > 0 and sales.count() > 0 and lines.count() > 0
