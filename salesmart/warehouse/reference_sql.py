"""Reference SQL of the warehouse jobs, for checking them with DuckDB."""

from __future__ import annotations

from salesmart.plans.reference_sql import (
    CLEAN_PRODUCT_MASTER_SQL,
    CUSTOMER_AGE_CTES,
    CUSTOMER_STORE_SALES_SQL,
    MASTER_CLASSIFIED_CTES,
    SALES_CTES,
    STORE_PRODUCT_SALES_SQL,
    SUPPLIER_MONTHLY_PERFORMANCE_SQL,
    TRANSACTION_CTES,
    _TRANSACTION_CLASSIFIED,
    _strict_int_sql,
    order_time_sql,
)

LOAD_PRODUCT_MASTER_SQL = CLEAN_PRODUCT_MASTER_SQL

_PLACED_CTES = f"""{TRANSACTION_CTES}, {_TRANSACTION_CLASSIFIED}, {MASTER_CLASSIFIED_CTES},
accepted AS (
    SELECT line_id, file_name, line_no, {_strict_int_sql('order_id')} AS order_id,
           {order_time_sql('order_date')} AS order_date,
           {_strict_int_sql('product_id')} AS product_id,
           {_strict_int_sql('customer_id')} AS customer_id,
           {_strict_int_sql('quantity_ordered', 'INTEGER')} AS quantity_ordered
    FROM classified WHERE reject_reason IS NULL
),
placed AS (
    SELECT a.*, (a.product_id IS NOT NULL AND w.product_id IS NULL) AS orphan,
           CAST(a.quantity_ordered * w.product_price AS DECIMAL(18,2)) AS amount
    FROM accepted a LEFT JOIN winners w ON a.product_id = w.product_id
)"""

LOAD_WAREHOUSE_BATCH_SQL = f"""
WITH {_PLACED_CTES}
SELECT line_id, row_number() OVER (ORDER BY line_id) AS fact_sales_id, order_id, order_date,
       product_id, customer_id, quantity_ordered, amount
FROM placed WHERE NOT orphan
"""

FILE_LOAD_MANIFEST_SQL = f"""
WITH {_PLACED_CTES},
per_file_lines AS (
    SELECT file_name, count(*) AS lines, bool_and(suffix(line, chr(13))) AS crlf
    FROM pos_file_lines GROUP BY file_name
),
per_file_rows AS (
    SELECT file_name, count(*) AS parsed_rows,
           count(*) FILTER (WHERE reject_reason IS NULL) AS accepted_rows,
           count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows
    FROM classified GROUP BY file_name
),
per_file_accepted AS (
    SELECT file_name, count(*) FILTER (WHERE orphan) AS orphan_rows,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM placed GROUP BY file_name
)
SELECT l.file_name, l.lines, coalesce(r.parsed_rows, 0) AS parsed_rows,
       coalesce(r.accepted_rows, 0) AS accepted_rows, coalesce(r.rejected_rows, 0) AS rejected_rows,
       coalesce(a.orphan_rows, 0) AS orphan_rows, a.first_order_date, a.last_order_date, l.crlf
FROM per_file_lines l
LEFT JOIN per_file_rows r USING (file_name)
LEFT JOIN per_file_accepted a USING (file_name)
"""

MATERIALIZE_STORE_ANALYSIS_SQL = STORE_PRODUCT_SALES_SQL
MATERIALIZE_SUPPLIER_PERFORMANCE_SQL = SUPPLIER_MONTHLY_PERFORMANCE_SQL
MATERIALIZE_CUSTOMER_STORE_SALES_SQL = CUSTOMER_STORE_SALES_SQL

# dim_products_id values are open (unique, kept on update); the other
# columns are those of each product's winning row.
CURRENT_PRODUCTS_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT product_id, md_row, product_name, product_price, supplier_id, supplier_name, store_id,
       store_name
FROM winners
"""

# dim_customers_id values are open; the other columns are those of the latest
# sale line and of the customer master.
CUSTOMERS_WITH_AGES_SQL = f"""
WITH {SALES_CTES}, {CUSTOMER_AGE_CTES},
latest AS (
    SELECT customer_id, customer_name, gender FROM feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_date DESC NULLS LAST, order_id DESC,
                                        feed_seq DESC) = 1
)
SELECT customer_id, customer_name, gender, age FROM latest FULL JOIN ages USING (customer_id)
"""

# The standing questions over the facts of delivered files and feed together.
RUN_SALES_WAREHOUSE_SQL = f"""
WITH {_PLACED_CTES}{SALES_CTES.removeprefix(MASTER_CLASSIFIED_CTES)},
stored AS (
    SELECT order_date, product_id, customer_id, quantity_ordered AS q FROM placed WHERE NOT orphan
    UNION ALL
    SELECT order_date, product_id, customer_id, quantity_ordered FROM facts
),
dated AS (
    SELECT *, year(order_date) AS y, quarter(order_date) AS n, month(order_date) AS m FROM stored
),
placed_sales AS (
    SELECT d.*, v.supplier_id, v.supplier_name, v.store_id, v.store_name
    FROM dated d JOIN valid_rows v ON d.product_id = v.product_id
),
answers AS (
    SELECT 'supplier_sales_drilldown' AS question, supplier_id, NULL AS store_id,
           NULL AS product_id, NULL AS customer_id, y AS order_year, n AS order_quarter,
           m AS order_month, NULL AS unique_products_purchased, sum(q) AS total_sales
    FROM placed_sales GROUP BY supplier_id, y, n, m
    UNION ALL
    SELECT 'supplier_product_rollup', NULL, NULL, product_id, NULL, y, NULL, m, NULL, sum(q)
    FROM placed_sales WHERE lower(supplier_name) = 'norvane, inc.' AND y = 2019
    GROUP BY ROLLUP (product_id, y, m) HAVING count(*) > 0
    UNION ALL
    (SELECT 'top_weekend_products', NULL, NULL, product_id, NULL, NULL, NULL, NULL, NULL, count(*) AS c
     FROM stored WHERE isodow(order_date) > 5 GROUP BY product_id
     ORDER BY c DESC, product_id NULLS LAST LIMIT 5)
    UNION ALL
    SELECT 'product_quarterly_sales', NULL, NULL, product_id, NULL, NULL, quarter, NULL, NULL,
           CASE WHEN quarter IS NULL THEN sum(q)
                ELSE sum(CASE WHEN n = quarter THEN coalesce(q, 0) ELSE 0 END) END
    FROM dated, (VALUES (1), (2), (3), (4), (NULL)) quarters (quarter)
    WHERE y = 2019 GROUP BY product_id, quarter
    UNION ALL
    SELECT 'store_product_sales', NULL, store_id, product_id, NULL, NULL, NULL, NULL, NULL, sum(q)
    FROM placed_sales GROUP BY store_id, product_id
    UNION ALL
    SELECT 'store_monthly_slice', NULL, store_id, product_id, NULL, NULL, NULL, m, NULL, sum(q)
    FROM placed_sales WHERE lower(store_name) = 'circuit corner' GROUP BY store_id, product_id, m
    UNION ALL
    SELECT 'supplier_monthly_performance', supplier_id, NULL, NULL, NULL, NULL, NULL, m, NULL, sum(q)
    FROM placed_sales GROUP BY supplier_id, m
    UNION ALL
    (SELECT 'top_customers', NULL, NULL, NULL, customer_id, NULL, NULL, NULL,
            count(DISTINCT product_id), sum(q) AS units
     FROM dated WHERE y = 2019 GROUP BY customer_id
     ORDER BY units DESC NULLS LAST, customer_id NULLS LAST LIMIT 5)
    UNION ALL
    SELECT 'customer_store_sales', NULL, store_id, NULL, customer_id, NULL, NULL, m, NULL, sum(q)
    FROM placed_sales GROUP BY store_id, customer_id, m
    UNION ALL
    SELECT 'missing_date_sales', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*)
    FROM stored WHERE order_date IS NULL
)
SELECT question, supplier_id, store_id, product_id, customer_id,
       CAST(order_year AS INTEGER) AS order_year, CAST(order_quarter AS INTEGER) AS order_quarter,
       CAST(order_month AS INTEGER) AS order_month, unique_products_purchased,
       CAST(total_sales AS BIGINT) AS total_sales
FROM answers
"""

PUBLISH_SUMMARY_CHANGES_SQL = f"""
WITH {SALES_CTES},
loaded AS (
    SELECT CAST(date_trunc('month', e.arrived_at AT TIME ZONE 'UTC') AS DATE) AS load_month,
           v.store_id, v.supplier_id, v.product_id, e.customer_id,
           CAST(month(e.order_date) AS INTEGER) AS order_month, coalesce(e.quantity_ordered, 0) AS q
    FROM feed e JOIN valid_rows v ON e.product_id = v.product_id
),
added AS (
    SELECT 'store_analysis' AS summary, load_month, store_id, NULL AS supplier_id, product_id,
           NULL AS customer_id, NULL AS order_month, sum(q) AS units FROM loaded GROUP BY ALL
    UNION ALL
    SELECT 'supplier_performance', load_month, NULL, supplier_id, NULL, NULL, order_month, sum(q)
    FROM loaded GROUP BY ALL
    UNION ALL
    SELECT 'customer_store_sales', load_month, store_id, NULL, NULL, customer_id, order_month, sum(q)
    FROM loaded GROUP BY ALL
)
SELECT summary, load_month, store_id, supplier_id, product_id, customer_id, order_month,
       CAST(units AS BIGINT) AS units_added,
       CAST(sum(units) OVER (
           PARTITION BY summary, store_id, supplier_id, product_id, customer_id, order_month
           ORDER BY load_month) AS BIGINT) AS units_total
FROM added
"""

ERASE_INACTIVE_CUSTOMERS_SQL = f"""
WITH customers AS ({CUSTOMERS_WITH_AGES_SQL}),
seen AS (
    SELECT customer_id, max(arrived_at) AS last_seen_at,
           max(arrived_at) < TIMESTAMPTZ '2021-01-01 00:00:00+00' - INTERVAL 365 DAY AS erased
    FROM sale_feed GROUP BY customer_id
)
SELECT c.customer_id, last_seen_at, coalesce(erased, false) AS erased,
       CASE WHEN erased IS NOT TRUE THEN customer_name END AS customer_name,
       CASE WHEN erased IS NOT TRUE THEN gender END AS gender,
       CASE WHEN erased IS NOT TRUE THEN age END AS age
FROM customers c LEFT JOIN seen s ON c.customer_id = s.customer_id
"""
