"""Reference SQL of the streaming jobs' final results, for checking with DuckDB.

A streaming job's result after the whole feed has been processed must equal
these statements over the raw tables, whatever the split into micro-batches.
"""

from __future__ import annotations

from salesmart.plans.reference_sql import MASTER_CLASSIFIED_CTES, SALES_CTES, order_time_sql
from salesmart.warehouse.reference_sql import LOAD_WAREHOUSE_BATCH_SQL

ENRICH_SALE_STREAM_SQL = f"""
WITH {SALES_CTES}
SELECT feed_seq, order_id, order_date, customer_id, product_id, customer_name, gender,
       quantity_ordered, product_name, product_price, supplier_name, store_name, total_sale
FROM enriched
"""

STREAM_ARRIVAL_THROUGHPUT_SQL = """
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5 + 5) AS window_end,
       count(*) AS records
FROM sale_feed GROUP BY ALL
"""

STREAM_SERVICE_THROUGHPUT_SQL = f"""
WITH {SALES_CTES}
SELECT to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5) AS window_start,
       to_timestamp(floor(epoch_us(arrived_at) / 5000000) * 5 + 5) AS window_end,
       count(*) AS records
FROM enriched GROUP BY ALL
"""

STREAM_UNITS_PER_STORE_HOUR_SQL = f"""
WITH {SALES_CTES},
hourly AS (
    SELECT store_id, date_trunc('hour', order_date) AS window_start, quantity_ordered, arrived_at
    FROM enriched WHERE order_date IS NOT NULL
)
SELECT store_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS sale_lines, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units
FROM hourly
WHERE epoch_us(arrived_at) <= epoch_us(window_start) + CAST(10800000000 AS BIGINT)
GROUP BY ALL
"""

STREAM_SUPPLIER_RUNNING_TOTALS_SQL = f"""
WITH {SALES_CTES}
SELECT supplier_id, count(*) AS sale_lines,
       CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS revenue
FROM enriched GROUP BY supplier_id
"""

STREAM_TOP_PRODUCTS_PER_DAY_SQL = f"""
WITH {SALES_CTES},
daily AS (
    SELECT CAST(order_date AS DATE) AS order_day, product_id,
           CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units
    FROM facts WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT order_day, CAST(row_number() OVER (PARTITION BY order_day ORDER BY units DESC, product_id)
                       AS INTEGER) AS rank, product_id, units
FROM daily QUALIFY rank <= 3
"""

STREAM_DEDUPE_DELIVERIES_SQL = """
SELECT * FROM sale_feed
QUALIFY row_number() OVER (PARTITION BY order_id, order_date, product_id, customer_id,
                                        customer_name, gender, quantity_ordered
                           ORDER BY feed_seq) = 1
"""

STORE_DAILY_REVENUE_STREAM_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, CAST(order_date AS DATE) AS order_day, count(*) AS sale_lines,
       CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS revenue
FROM enriched
WHERE epoch_us(arrived_at) <= epoch_us(date_trunc('day', order_date)) + CAST(172800000000 AS BIGINT)
GROUP BY ALL
"""

# A fact's key is its line's id here.
STREAM_TRANSACTION_FILES_SQL = f"SELECT * REPLACE (line_id AS fact_sales_id) FROM ({LOAD_WAREHOUSE_BATCH_SQL})"

# Rows of late registrations come after all others in the order of md_row.
LOAD_LATE_PRODUCT_SALES_SQL = f"""
WITH delivered AS (
    SELECT * FROM product_master
    UNION ALL
    SELECT lp_row + 1099511627776, * EXCLUDE (lp_row) FROM late_products
),
{MASTER_CLASSIFIED_CTES.replace("FROM product_master", "FROM delivered")},
choices AS (
    SELECT s.*, v.product_price, v.published_at, v.md_row, v.published_at > s.arrived_at AS waits
    FROM sale_feed s JOIN valid_rows v ON s.product_id = v.product_id
),
chosen AS (
    SELECT * FROM choices
    QUALIFY row_number() OVER (
        PARTITION BY feed_seq
        ORDER BY waits, CASE WHEN waits THEN published_at END, md_row DESC
    ) = 1
)
SELECT feed_seq, order_id, {order_time_sql('order_date')} AS order_date, product_id, customer_id,
       quantity_ordered, CAST(quantity_ordered * product_price AS DECIMAL(18,2)) AS amount,
       greatest(arrived_at, published_at) AS stored_from
FROM chosen
"""
