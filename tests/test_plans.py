"""Physical plans: pushdown, pruning, broadcasts and no Python in the reports."""

from __future__ import annotations

import pytest

from salesmart.operators import dimensions
from salesmart.plans import jobs
from salesmart.plans.inputs import SalesInputs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    jobs.supplier_sales_drilldown,
    jobs.supplier_product_rollup,
    jobs.top_weekend_products,
    jobs.product_quarterly_sales,
    jobs.store_product_sales,
    jobs.store_monthly_slice,
    jobs.supplier_monthly_performance,
    jobs.top_customers,
    jobs.customer_store_sales,
    jobs.store_monthly_revenue,
    jobs.product_rank_within_store,
    jobs.sales_cube_store_supplier_quarter,
]


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_broadcast_products_and_stay_in_the_jvm(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_feed_scan_is_pruned_and_filtered(spark, sf001):
    plan = jobs.supplier_sales_drilldown(spark, sf001)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "PushedFilters: [IsNotNull(product_id)]" in text
    scan = [line for line in text.splitlines() if "sale_feed.parquet" in line]
    assert scan
    assert all("customer_name" not in line and "arrived_at" not in line for line in scan)


@pytest.mark.parametrize("job", [jobs.store_product_sales, jobs.product_rank_within_store])
def test_jobs_without_order_times_do_not_read_them(spark, sf001, job):
    assert "order_date" not in plan_text(job(spark, sf001))


def test_facts_never_meet_in_one_partition(spark, sf001):
    inputs = SalesInputs(spark, sf001)
    frames = {
        "supplier_yearly_growth": jobs.supplier_yearly_growth(spark, sf001),
        "store_revenue_share": jobs.store_revenue_share(spark, sf001),
        "customer_name_history": dimensions.customer_name_history(inputs.clean_feed),
        "duplicate_delivery_report": jobs.duplicate_delivery_report(spark, sf001),
    }
    for name, df in frames.items():
        assert "SinglePartition" not in plan_text(df), name


def test_top_k_is_distributed(spark, sf001):
    plan = plan_text(jobs.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_large_product_side_falls_back_to_a_shuffled_join(spark, sf001, monkeypatch):
    from salesmart.operators import joins
    from salesmart.plans import reference_sql as sql
    from tests.compare import assert_same

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        enriched = jobs.enrich_sales(spark, sf001)
        plan = plan_text(enriched)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert_same(enriched, sf001, sql.ENRICH_SALES_SQL)
        assert_same(jobs.supplier_sales_drilldown(spark, sf001), sf001,
                    sql.SUPPLIER_SALES_DRILLDOWN_SQL, ordered=True)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
