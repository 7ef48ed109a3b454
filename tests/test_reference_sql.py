"""Every batch job equals its reference SQL on the small and the odd tables."""

from __future__ import annotations

import pytest

from salesmart.plans import jobs
from salesmart.plans import reference_sql as sql
from tests.compare import assert_same

# (job, reference SQL, whether row order is part of the result)
CASES = [
    (jobs.parse_transaction_lines, sql.PARSE_TRANSACTION_LINES_SQL, False),
    (jobs.clean_transactions, sql.CLEAN_TRANSACTIONS_SQL, False),
    (jobs.split_transaction_rejects, sql.SPLIT_TRANSACTION_REJECTS_SQL, False),
    (jobs.clean_product_master, sql.CLEAN_PRODUCT_MASTER_SQL, False),
    (jobs.clean_sale_feed, sql.CLEAN_SALE_FEED_SQL, False),
    (jobs.repair_zero_dates, sql.REPAIR_ZERO_DATES_SQL, False),
    (jobs.enrich_sales, sql.ENRICH_SALES_SQL, False),
    (jobs.enrich_sales_as_of_arrival, sql.ENRICH_SALES_AS_OF_ARRIVAL_SQL, False),
    (jobs.star_join, sql.STAR_JOIN_SQL, False),
    (jobs.check_product_keys, sql.CHECK_PRODUCT_KEYS_SQL, False),
    (jobs.supplier_sales_drilldown, sql.SUPPLIER_SALES_DRILLDOWN_SQL, True),
    (jobs.supplier_product_rollup, sql.SUPPLIER_PRODUCT_ROLLUP_SQL, True),
    (jobs.top_weekend_products, sql.TOP_WEEKEND_PRODUCTS_SQL, True),
    (jobs.product_quarterly_sales, sql.PRODUCT_QUARTERLY_SALES_SQL, True),
    (jobs.missing_date_sales, sql.MISSING_DATE_SALES_SQL, False),
    (jobs.store_product_sales, sql.STORE_PRODUCT_SALES_SQL, False),
    (jobs.store_monthly_slice, sql.STORE_MONTHLY_SLICE_SQL, True),
    (jobs.supplier_monthly_performance, sql.SUPPLIER_MONTHLY_PERFORMANCE_SQL, False),
    (jobs.top_customers, sql.TOP_CUSTOMERS_SQL, True),
    (jobs.customer_store_sales, sql.CUSTOMER_STORE_SALES_SQL, False),
    (jobs.store_quarterly_sales, sql.STORE_QUARTERLY_SALES_SQL, True),
    (jobs.store_monthly_revenue, sql.STORE_MONTHLY_REVENUE_SQL, False),
    (jobs.supplier_yearly_growth, sql.SUPPLIER_YEARLY_GROWTH_SQL, False),
    (jobs.product_rank_within_store, sql.PRODUCT_RANK_WITHIN_STORE_SQL, False),
    (jobs.top_products_per_supplier, sql.TOP_PRODUCTS_PER_SUPPLIER_SQL, False),
    (jobs.customer_purchase_span, sql.CUSTOMER_PURCHASE_SPAN_SQL, False),
    (jobs.order_basket_summary, sql.ORDER_BASKET_SUMMARY_SQL, False),
    (jobs.sales_cube_store_supplier_quarter, sql.SALES_CUBE_STORE_SUPPLIER_QUARTER_SQL, False),
    (jobs.weekday_hour_profile, sql.WEEKDAY_HOUR_PROFILE_SQL, False),
    (jobs.store_revenue_share, sql.STORE_REVENUE_SHARE_SQL, False),
    (jobs.customer_repeat_rate, sql.CUSTOMER_REPEAT_RATE_SQL, False),
    (jobs.supplier_cumulative_units, sql.SUPPLIER_CUMULATIVE_UNITS_SQL, False),
    (jobs.reject_reason_summary, sql.REJECT_REASON_SUMMARY_SQL, False),
    (jobs.load_control_totals, sql.LOAD_CONTROL_TOTALS_SQL, False),
    (jobs.duplicate_delivery_report, sql.DUPLICATE_DELIVERY_REPORT_SQL, False),
    (jobs.duplicate_file_lines, sql.DUPLICATE_FILE_LINES_SQL, False),
    (jobs.orphan_sales_by_product, sql.ORPHAN_SALES_BY_PRODUCT_SQL, False),
    (jobs.supplier_name_conflicts, sql.SUPPLIER_NAME_CONFLICTS_SQL, False),
    (jobs.product_master_conflicts, sql.PRODUCT_MASTER_CONFLICTS_SQL, False),
    (jobs.unsold_products, sql.UNSOLD_PRODUCTS_SQL, False),
    (jobs.validate_sale_feed, sql.VALIDATE_SALE_FEED_SQL, False),
    (jobs.late_arrival_profile, sql.LATE_ARRIVAL_PROFILE_SQL, False),
    (jobs.build_customer_dimension, sql.BUILD_CUSTOMER_DIMENSION_SQL, False),
    (jobs.assign_fact_surrogate_keys, sql.ASSIGN_FACT_SURROGATE_KEYS_SQL, False),
    (jobs.customer_name_history, sql.CUSTOMER_NAME_HISTORY_SQL, False),
    (jobs.product_price_history, sql.PRODUCT_PRICE_HISTORY_SQL, False),
    (jobs.supplier_identity_groups, sql.SUPPLIER_IDENTITY_GROUPS_SQL, False),
    (jobs.store_sales_by_age_group, sql.STORE_SALES_BY_AGE_GROUP_SQL, False),
    (jobs.customer_cohort_retention, sql.CUSTOMER_COHORT_RETENTION_SQL, False),
    (jobs.product_price_changes_vs_demand, sql.PRODUCT_PRICE_CHANGES_VS_DEMAND_SQL, False),
    (jobs.comparable_store_growth, sql.COMPARABLE_STORE_GROWTH_SQL, False),
    (jobs.recover_order_dates, sql.RECOVER_ORDER_DATES_SQL, False),
    (jobs.lookup_products_by_key, sql.LOOKUP_PRODUCTS_BY_KEY_SQL, False),
]


@pytest.mark.parametrize("job,statement,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, statement, ordered, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    assert_same(job(spark, base), base, statement, ordered)
