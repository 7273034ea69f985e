"""Physical plans: no Python in the data path, pruned scans, pushed filters, no plan-wide shuffles."""

import pytest

from stallwise.plans import budget_jobs, registry_jobs, reports, survey_jobs, vendor_jobs

JOBS = [
    survey_jobs.product_demand_scores, survey_jobs.campus_demand_scores, survey_jobs.survey_significance_tests,
    survey_jobs.respondent_recodes, survey_jobs.unmet_demand_top, survey_jobs.wish_keywords_top,
    vendor_jobs.vendor_product_plan, vendor_jobs.vendor_recommendations, vendor_jobs.vendor_restock_alerts,
    vendor_jobs.latest_stock_levels, vendor_jobs.stock_alert_history_daily, vendor_jobs.vendor_activity_summary,
    budget_jobs.budget_plan_batch, budget_jobs.plan_summaries, budget_jobs.plan_history,
    registry_jobs.vendor_registration_batch, registry_jobs.vendor_search_page,
    reports.vendor_dashboard_report,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_stock_scan_is_pruned_and_filtered(spark, sf01):
    plan = _plan(vendor_jobs.latest_stock_levels(spark, sf01))
    assert "PushedFilters: [IsNotNull(current_stock), GreaterThanOrEqual(current_stock,0)]" in plan


def test_plan_allocation_does_not_shuffle_items(spark, sf01):
    plan = _plan(budget_jobs.budget_plan_batch(spark, sf01))
    # One exchange spreads requests by plan id; the registry side is broadcast or hashed once.
    assert plan.count("Exchange hashpartitioning(plan_id") == 1
    assert "ReadSchema: struct<plan_id:bigint,vendor_id:bigint,body:string>" in plan


def test_vendor_plan_reads_three_columns(spark, sf01):
    plan = _plan(vendor_jobs.vendor_product_plan(spark, sf01))
    assert "ReadSchema: struct<vendor_id:bigint,store_type:string,products:array<string>>" in plan
    # A single-file registry is spread once by vendor id for the CPU-heavy row work; nothing else shuffles.
    assert plan.count("Exchange hashpartitioning") <= 1
