"""Reference SQL of the batch jobs, for checking them with DuckDB.

Each constant states in plain SQL what one job returns, over the raw tables
registered as views under their names (``product_master``, ``sale_feed``,
``pos_file_lines``). The statements are written independently of the Spark
plans (window functions and QUALIFY instead of max_by, strptime instead of
timestamp construction) so that comparing the two checks the jobs.
Types are cast to the Spark result types: BIGINT sums, INTEGER date parts.
"""

from __future__ import annotations

ORDER_TIME_REGEX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{2})"


def order_time_sql(c: str) -> str:
    """DuckDB expression for the order time of raw date text ``c``."""
    p = ORDER_TIME_REGEX

    def part(i: int) -> str:
        return f"CAST(regexp_extract({c}, '{p}', {i}) AS INTEGER)"

    year = (
        f"CASE WHEN length(regexp_extract({c}, '{p}', 3)) = 2 "
        f"THEN 2000 + {part(3)} ELSE {part(3)} END"
    )
    stamp = (
        f"try_strptime(printf('%04d-%02d-%02d %02d:%02d', {year}, {part(1)}, {part(2)}, "
        f"{part(4)}, {part(5)}), '%Y-%m-%d %H:%M')"
    )
    return (
        f"(CASE WHEN regexp_matches({c}, '{p}') THEN {stamp} "
        f"WHEN trim({c}) IN ('00-00-0000 00:00:00', '0000-00-00 00:00:00') "
        f"THEN TIMESTAMP '1970-01-01 00:00:00' END)"
    )


# Master rows with their cleaned values and first broken rule.
MASTER_CLASSIFIED_CTES = r"""
pm_digits AS (
    SELECT *, regexp_replace(product_price, '[^0-9.]', '', 'g') AS p_digits,
           regexp_replace(store_id, '[^0-9.]', '', 'g') AS s_digits
    FROM product_master
),
pm_values AS (
    SELECT *,
           CASE WHEN regexp_full_match(p_digits, '([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN round(TRY_CAST(regexp_extract(p_digits, '^[0-9]*(\.[0-9]{0,3})?', 0)
                                    AS DECIMAL(38,3)), 2) END AS p_value,
           CASE WHEN regexp_full_match(s_digits, '[0-9]+') THEN TRY_CAST(s_digits AS BIGINT) END
               AS s_value
    FROM pm_digits
),
pm_classified AS (
    SELECT *,
           CASE WHEN p_value IS NULL OR p_value >= 100000000 THEN 'product_price'
                WHEN s_digits IS NOT NULL AND s_digits <> '' AND s_value IS NULL THEN 'store_id'
                WHEN coalesce(length(product_name) > 255, false)
                  OR coalesce(length(supplier_name) > 255, false)
                  OR coalesce(length(store_name) > 255, false) THEN 'too_long'
           END AS reject_reason
    FROM pm_values
),
valid_rows AS (
    SELECT md_row, product_id, product_name, CAST(p_value AS DECIMAL(10,2)) AS product_price,
           supplier_id, supplier_name, s_value AS store_id, store_name, published_at
    FROM pm_classified WHERE reject_reason IS NULL
),
winners AS (
    SELECT * FROM valid_rows WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY md_row DESC) = 1
)"""

# The feed with order times, enriched sales, facts and joined rows.
SALES_CTES = (
    MASTER_CLASSIFIED_CTES
    + f""",
feed AS (
    SELECT * REPLACE ({order_time_sql('order_date')} AS order_date) FROM sale_feed
),
enriched AS (
    SELECT f.feed_seq, f.order_id, f.order_date, f.customer_id, f.product_id, f.customer_name,
           f.gender, f.quantity_ordered, w.product_name, w.product_price, w.supplier_name,
           w.store_name, CAST(f.quantity_ordered * w.product_price AS DECIMAL(18,2)) AS total_sale,
           w.supplier_id, w.store_id, f.arrived_at
    FROM feed f JOIN winners w ON f.product_id = w.product_id
),
facts AS (
    SELECT feed_seq, order_id, order_date, product_id, customer_id, quantity_ordered,
           total_sale AS amount
    FROM enriched
),
joined AS (
    SELECT f.*, v.md_row, v.supplier_id, v.supplier_name, v.store_id, v.store_name
    FROM facts f JOIN valid_rows v ON f.product_id = v.product_id
)"""
)

# Transaction lines split into fields with their first broken rule.
TRANSACTION_CTES = r"""
lines_text AS (
    SELECT line_id, file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
    FROM pos_file_lines WHERE line_no <> 1
),
lines_fields AS (
    SELECT *, list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: nullif(CASE WHEN length(f) >= 2 AND prefix(f, '"') AND suffix(f, '"')
                                THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END, '')
           ) AS fields
    FROM lines_text WHERE line <> ''
)"""


def _strict_int_sql(c: str, t: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '-?[0-9]+') THEN TRY_CAST(trim({c}) AS {t}) END)"


def _breaks_sql(c: str, t: str = "BIGINT") -> str:
    return f"({c} IS NOT NULL AND {_strict_int_sql(c, t)} IS NULL)"


CLEAN_PRODUCT_MASTER_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT row_number() OVER (ORDER BY md_row) AS dim_products_id, *
FROM valid_rows
"""

CLEAN_SALE_FEED_SQL = f"""
SELECT * REPLACE ({order_time_sql('order_date')} AS order_date) FROM sale_feed
"""

REPAIR_ZERO_DATES_SQL = """
SELECT feed_seq, order_id, order_date AS order_date_text,
       TIMESTAMP '1970-01-01 00:00:00' AS order_date
FROM sale_feed
WHERE trim(order_date) IN ('00-00-0000 00:00:00', '0000-00-00 00:00:00')
"""

ENRICH_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT feed_seq, order_id, order_date, customer_id, product_id, customer_name, gender,
       quantity_ordered, product_name, product_price, supplier_name, store_name, total_sale
FROM enriched
"""

STAR_JOIN_SQL = f"""
WITH {SALES_CTES}
SELECT feed_seq, md_row, product_id, supplier_id, store_id, order_date, quantity_ordered
FROM joined
"""

CHECK_PRODUCT_KEYS_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT feed_seq, order_id, product_id FROM sale_feed s
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM valid_rows v WHERE v.product_id = s.product_id)
"""

_PARSED_SELECT = """
SELECT line_id, file_name, line_no, CAST(len(fields) AS INTEGER) AS field_count,
       fields[1] AS order_id, fields[2] AS order_date, fields[3] AS product_id,
       fields[4] AS customer_id, fields[5] AS customer_name, fields[6] AS gender,
       fields[7] AS quantity_ordered
FROM lines_fields
"""

PARSE_TRANSACTION_LINES_SQL = f"WITH {TRANSACTION_CTES}\n{_PARSED_SELECT}"

_TRANSACTION_CLASSIFIED = f"""
parsed AS ({_PARSED_SELECT}),
classified AS (
    SELECT p.*, t.line,
           CASE WHEN field_count <> 7 THEN 'field_count'
                WHEN {_breaks_sql('order_id')} THEN 'order_id'
                WHEN {_breaks_sql('product_id')} THEN 'product_id'
                WHEN {_breaks_sql('customer_id')} THEN 'customer_id'
                WHEN {_breaks_sql('quantity_ordered', 'INTEGER')} THEN 'quantity_ordered'
                WHEN coalesce(length(customer_name) > 255, false)
                  OR coalesce(length(gender) > 255, false) THEN 'too_long'
           END AS reject_reason
    FROM parsed p JOIN lines_text t USING (line_id)
)"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH {TRANSACTION_CTES}, {_TRANSACTION_CLASSIFIED}
SELECT line_id, file_name, line_no, {_strict_int_sql('order_id')} AS order_id,
       {order_time_sql('order_date')} AS order_date, {_strict_int_sql('product_id')} AS product_id,
       {_strict_int_sql('customer_id')} AS customer_id, customer_name, gender,
       {_strict_int_sql('quantity_ordered', 'INTEGER')} AS quantity_ordered
FROM classified WHERE reject_reason IS NULL
"""

SPLIT_TRANSACTION_REJECTS_SQL = f"""
WITH {TRANSACTION_CTES}, {_TRANSACTION_CLASSIFIED}
SELECT line_id, file_name, line_no, line, reject_reason
FROM classified WHERE reject_reason IS NOT NULL
"""

SUPPLIER_SALES_DRILLDOWN_SQL = f"""
WITH {SALES_CTES}
SELECT supplier_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(quantity_ordered) AS BIGINT) AS total_sales
FROM joined
GROUP BY ALL
ORDER BY supplier_id NULLS FIRST, order_year NULLS FIRST, order_quarter NULLS FIRST,
         order_month NULLS FIRST
"""

SUPPLIER_PRODUCT_ROLLUP_SQL = f"""
WITH {SALES_CTES}
SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(quantity_ordered) AS BIGINT) AS total_sales
FROM joined
WHERE lower(supplier_name) = lower('Norvane, Inc.') AND year(order_date) = 2019
GROUP BY ROLLUP (product_id, CAST(year(order_date) AS INTEGER), CAST(month(order_date) AS INTEGER))
HAVING count(*) > 0
ORDER BY product_id NULLS FIRST, order_year NULLS FIRST, order_month NULLS FIRST
"""

TOP_WEEKEND_PRODUCTS_SQL = f"""
WITH {SALES_CTES}
SELECT product_id, count(*) AS total_sales
FROM facts WHERE isodow(order_date) > 5
GROUP BY product_id
ORDER BY total_sales DESC, product_id
LIMIT 5
"""

PRODUCT_QUARTERLY_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT product_id,
       CAST(sum(CASE WHEN quarter(order_date) = 1 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q1_sales,
       CAST(sum(CASE WHEN quarter(order_date) = 2 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q2_sales,
       CAST(sum(CASE WHEN quarter(order_date) = 3 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q3_sales,
       CAST(sum(CASE WHEN quarter(order_date) = 4 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q4_sales,
       CAST(sum(quantity_ordered) AS BIGINT) AS yearly_sales
FROM facts WHERE year(order_date) = 2019
GROUP BY product_id ORDER BY product_id
"""

MISSING_DATE_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT * FROM facts WHERE order_date IS NULL
"""

STORE_PRODUCT_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, product_id, CAST(sum(quantity_ordered) AS BIGINT) AS store_total
FROM joined GROUP BY ALL
"""

STORE_MONTHLY_SLICE_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, product_id, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(quantity_ordered) AS BIGINT) AS total_sales
FROM joined WHERE lower(store_name) = lower('Circuit Corner')
GROUP BY ALL
ORDER BY store_id NULLS FIRST, product_id NULLS FIRST, order_month NULLS FIRST
"""

SUPPLIER_MONTHLY_PERFORMANCE_SQL = f"""
WITH {SALES_CTES}
SELECT supplier_id, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(quantity_ordered) AS BIGINT) AS total_sales
FROM joined GROUP BY ALL
"""

TOP_CUSTOMERS_SQL = f"""
WITH {SALES_CTES}
SELECT customer_id, count(DISTINCT product_id) AS unique_products_purchased,
       CAST(sum(quantity_ordered) AS BIGINT) AS total_sales
FROM facts WHERE year(order_date) = 2019
GROUP BY customer_id
ORDER BY total_sales DESC NULLS LAST, customer_id NULLS LAST
LIMIT 5
"""

CUSTOMER_STORE_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, customer_id, CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(sum(quantity_ordered) AS BIGINT) AS total_sales
FROM joined GROUP BY ALL
"""

STORE_QUARTERLY_SALES_SQL = f"""
WITH {SALES_CTES}
SELECT store_id,
       CAST(sum(CASE WHEN quarter(order_date) = 1 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q1_sales,
       CAST(sum(CASE WHEN quarter(order_date) = 2 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q2_sales,
       CAST(sum(CASE WHEN quarter(order_date) = 3 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q3_sales,
       CAST(sum(CASE WHEN quarter(order_date) = 4 THEN coalesce(quantity_ordered, 0) ELSE 0 END) AS BIGINT) AS Q4_sales,
       CAST(sum(quantity_ordered) AS BIGINT) AS yearly_sales
FROM joined WHERE year(order_date) = 2019
GROUP BY store_id ORDER BY store_id NULLS FIRST
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS sale_lines,
       CAST(sum(quantity_ordered) AS BIGINT) AS units,
       CAST(sum(total_sale) AS DECIMAL(28,2)) AS revenue
FROM enriched GROUP BY ALL
"""

SUPPLIER_YEARLY_GROWTH_SQL = f"""
WITH {SALES_CTES},
yearly AS (
    SELECT supplier_id, CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units
    FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT y.supplier_id, y.order_year, y.units, p.units AS prev_units,
       CASE WHEN p.units <> 0 THEN y.units / p.units - 1 END AS growth
FROM yearly y LEFT JOIN yearly p
  ON p.supplier_id IS NOT DISTINCT FROM y.supplier_id AND p.order_year = y.order_year - 1
"""

PRODUCT_RANK_WITHIN_STORE_SQL = f"""
WITH {SALES_CTES},
per_product AS (
    SELECT store_id, product_id, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units
    FROM enriched GROUP BY ALL
)
SELECT store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_id)
                      AS INTEGER) AS rank, product_id, units
FROM per_product
QUALIFY rank <= 3
"""

TOP_PRODUCTS_PER_SUPPLIER_SQL = f"""
WITH {SALES_CTES},
per_product AS (
    SELECT supplier_id, product_id,
           CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS revenue
    FROM enriched GROUP BY ALL
)
SELECT supplier_id, CAST(row_number() OVER (PARTITION BY supplier_id
                                           ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue
FROM per_product
QUALIFY rank <= 5
"""

CUSTOMER_PURCHASE_SPAN_SQL = f"""
WITH {SALES_CTES}
SELECT customer_id, min(order_date) AS first_order, max(order_date) AS last_order,
       count(DISTINCT order_id) AS orders, count(*) AS sale_lines,
       CAST(sum(quantity_ordered) AS BIGINT) AS units,
       CAST(sum(total_sale) AS DECIMAL(28,2)) AS revenue
FROM enriched WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

ORDER_BASKET_SUMMARY_SQL = f"""
WITH {SALES_CTES}
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date,
       count(*) AS sale_lines, count(DISTINCT product_id) AS distinct_products,
       CAST(sum(quantity_ordered) AS BIGINT) AS units,
       CAST(sum(total_sale) AS DECIMAL(28,2)) AS order_total
FROM enriched GROUP BY order_id
"""

SALES_CUBE_STORE_SUPPLIER_QUARTER_SQL = f"""
WITH {SALES_CTES},
q AS (SELECT store_id, supplier_id, CAST(quarter(order_date) AS INTEGER) AS order_quarter,
             quantity_ordered FROM enriched)
SELECT store_id, supplier_id, order_quarter,
       CAST(grouping(store_id, supplier_id, order_quarter) AS INTEGER) AS grouping_id,
       CAST(sum(quantity_ordered) AS BIGINT) AS units
FROM q GROUP BY CUBE (store_id, supplier_id, order_quarter)
HAVING count(*) > 0
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
WITH {SALES_CTES}
SELECT CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(order_date) AS INTEGER) AS hour, count(*) AS sale_lines,
       CAST(sum(quantity_ordered) AS BIGINT) AS units
FROM facts WHERE order_date IS NOT NULL GROUP BY ALL
"""

STORE_REVENUE_SHARE_SQL = f"""
WITH {SALES_CTES},
yearly AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, store_id,
           CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS revenue
    FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT order_year, store_id, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_year) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_year) AS DOUBLE)
       END AS share
FROM yearly
"""

CUSTOMER_REPEAT_RATE_SQL = f"""
WITH {SALES_CTES},
per_customer AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_id,
           count(DISTINCT order_id) AS orders
    FROM facts WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
SELECT order_year, count(*) AS customers, count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM per_customer GROUP BY order_year
"""

SUPPLIER_CUMULATIVE_UNITS_SQL = f"""
WITH {SALES_CTES},
monthly AS (
    SELECT supplier_id, CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(month(order_date) AS INTEGER) AS order_month,
           CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units
    FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(sum(units) OVER (PARTITION BY supplier_id, order_year ORDER BY order_month)
               AS BIGINT) AS year_to_date
FROM monthly
"""

ENRICH_SALES_AS_OF_ARRIVAL_SQL = f"""
WITH {SALES_CTES},
as_of AS (
    SELECT f.*, v.product_name, v.product_price, v.supplier_name, v.store_name
    FROM feed f JOIN valid_rows v
      ON f.product_id = v.product_id AND v.published_at <= f.arrived_at
    QUALIFY row_number() OVER (PARTITION BY f.feed_seq ORDER BY v.md_row DESC) = 1
)
SELECT feed_seq, order_id, order_date, customer_id, product_id, customer_name, gender,
       quantity_ordered, product_name, product_price, supplier_name, store_name,
       CAST(quantity_ordered * product_price AS DECIMAL(18,2)) AS total_sale
FROM as_of
"""

REJECT_REASON_SUMMARY_SQL = f"""
WITH {TRANSACTION_CTES}, {_TRANSACTION_CLASSIFIED}, {MASTER_CLASSIFIED_CTES}
SELECT 'pos_file_lines' AS source, reject_reason, count(*) AS rejected_rows
FROM classified WHERE reject_reason IS NOT NULL GROUP BY reject_reason
UNION ALL
SELECT 'product_master' AS source, reject_reason, count(*) AS rejected_rows
FROM pm_classified WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

LOAD_CONTROL_TOTALS_SQL = f"""
WITH {TRANSACTION_CTES}, {_TRANSACTION_CLASSIFIED}, {MASTER_CLASSIFIED_CTES},
accepted AS (
    SELECT c.line_id, {_strict_int_sql('c.product_id')} AS product_id,
           {_strict_int_sql('c.quantity_ordered', 'INTEGER')} AS quantity_ordered
    FROM classified c WHERE reject_reason IS NULL
),
placed AS (
    SELECT a.*, w.product_price, (a.product_id IS NOT NULL AND w.product_id IS NULL) AS orphan
    FROM accepted a LEFT JOIN winners w ON a.product_id = w.product_id
)
SELECT
    (SELECT count(*) FROM pos_file_lines) AS file_lines,
    (SELECT count(*) FROM pos_file_lines WHERE line_no = 1) AS header_lines,
    (SELECT count(*) FROM lines_text WHERE line = '') AS blank_lines,
    (SELECT count(*) FROM classified) AS parsed_rows,
    (SELECT count(*) FROM accepted) AS accepted_rows,
    (SELECT count(*) FROM classified WHERE reject_reason IS NOT NULL) AS rejected_rows,
    (SELECT count(*) FROM placed WHERE orphan) AS orphan_rows,
    (SELECT count(*) FROM placed WHERE NOT orphan) AS loaded_rows,
    (SELECT CAST(sum(quantity_ordered) AS BIGINT) FROM placed WHERE NOT orphan) AS loaded_units,
    (SELECT CAST(sum(CAST(quantity_ordered * product_price AS DECIMAL(18,2))) AS DECIMAL(28,2))
     FROM placed WHERE NOT orphan) AS loaded_amount
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH firsts AS (
    SELECT feed_seq, arrived_at,
           first_value(feed_seq) OVER w AS first_feed_seq,
           first_value(arrived_at) OVER w AS first_arrived_at
    FROM sale_feed
    WINDOW w AS (PARTITION BY order_id, order_date, product_id, customer_id, customer_name,
                              gender, quantity_ordered ORDER BY feed_seq)
)
SELECT feed_seq, first_feed_seq,
       CAST(floor((epoch_us(arrived_at) - epoch_us(first_arrived_at)) / 1000000) AS BIGINT)
           AS delay_seconds
FROM firsts WHERE feed_seq > first_feed_seq
"""

DUPLICATE_FILE_LINES_SQL = """
SELECT a.line_id, a.file_name, a.line_no
FROM pos_file_lines a JOIN pos_file_lines b
  ON a.file_name = b.file_name AND b.line_no = a.line_no - 1
WHERE a.line_no > 2 AND a.line <> '' AND a.line = b.line
"""

ORPHAN_SALES_BY_PRODUCT_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT product_id, count(*) AS sale_lines, CAST(sum(quantity_ordered) AS BIGINT) AS units,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM sale_feed s
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM valid_rows v WHERE v.product_id = s.product_id)
GROUP BY product_id
"""

SUPPLIER_NAME_CONFLICTS_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT supplier_id, list_sort(list(DISTINCT supplier_name)) AS names,
       CAST(count(DISTINCT supplier_name) AS INTEGER) AS name_count
FROM valid_rows WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
GROUP BY supplier_id HAVING count(DISTINCT supplier_name) >= 2
"""

PRODUCT_MASTER_CONFLICTS_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT product_id,
       CAST(count(DISTINCT (product_name, product_price, supplier_id, supplier_name, store_id,
                            store_name)) AS INTEGER) AS versions,
       CAST(count(*) AS INTEGER) AS valid_rows, min(product_price) AS min_price,
       max(product_price) AS max_price, max(md_row) AS winning_md_row
FROM valid_rows WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT (product_name, product_price, supplier_id, supplier_name, store_id,
                       store_name)) >= 2
"""

UNSOLD_PRODUCTS_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}
SELECT product_id, product_name, supplier_id, store_id FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM sale_feed s WHERE s.product_id = w.product_id)
"""

VALIDATE_SALE_FEED_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES},
flagged AS (
    SELECT feed_seq, list_filter([
        CASE WHEN order_date IS NOT NULL AND {order_time_sql('order_date')} IS NULL
             THEN 'unparsed_date' END,
        CASE WHEN order_date IS NULL THEN 'missing_date' END,
        CASE WHEN product_id IS NULL THEN 'missing_product' END,
        CASE WHEN product_id IS NOT NULL AND product_id NOT IN (
                 SELECT product_id FROM valid_rows WHERE product_id IS NOT NULL)
             THEN 'unknown_product' END,
        CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
        CASE WHEN quantity_ordered IS NULL THEN 'missing_quantity' END,
        CASE WHEN quantity_ordered <= 0 THEN 'zero_or_negative_quantity' END,
        CASE WHEN coalesce(length(customer_name) > 255, false)
               OR coalesce(length(gender) > 255, false) THEN 'too_long' END
    ], lambda x: x IS NOT NULL) AS issues
    FROM sale_feed
)
SELECT * FROM flagged WHERE len(issues) > 0
"""

LATE_ARRIVAL_PROFILE_SQL = f"""
WITH lags AS (
    SELECT {order_time_sql('order_date')} AS t,
           epoch_us(arrived_at) - epoch_us({order_time_sql('order_date')}) AS lag_us
    FROM sale_feed
)
SELECT CASE WHEN t IS NULL THEN 'unknown'
            WHEN lag_us < 0 THEN 'negative'
            WHEN lag_us < 60000000 THEN 'under_1m'
            WHEN lag_us < 3600000000 THEN '1m_1h'
            WHEN lag_us < 86400000000 THEN '1h_1d'
            WHEN lag_us < 604800000000 THEN '1d_7d'
            ELSE 'over_7d' END AS lag_bucket,
       count(*) AS sale_lines
FROM lags GROUP BY ALL
"""

BUILD_CUSTOMER_DIMENSION_SQL = f"""
WITH {SALES_CTES},
latest AS (
    SELECT customer_id, customer_name, gender FROM feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY order_date DESC NULLS LAST, order_id DESC,
                                        feed_seq DESC) = 1
)
SELECT row_number() OVER (ORDER BY customer_id) AS dim_customers_id, customer_id, customer_name,
       gender, CAST(NULL AS INTEGER) AS age
FROM latest
"""

ASSIGN_FACT_SURROGATE_KEYS_SQL = """
SELECT feed_seq, row_number() OVER (ORDER BY feed_seq) AS fact_sales_id FROM sale_feed
"""

CUSTOMER_NAME_HISTORY_SQL = f"""
WITH {SALES_CTES},
named AS (
    SELECT customer_id, customer_name, order_date, order_id, feed_seq,
           trim(regexp_replace(lower(customer_name), '\\s+', ' ', 'g')) AS name_key
    FROM feed
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND order_date IS NOT NULL
),
stepped AS (
    SELECT *, lag(name_key) OVER (PARTITION BY customer_id
                                  ORDER BY order_date, order_id, feed_seq) AS prev_key
    FROM named
),
starts AS (
    SELECT * FROM stepped WHERE prev_key IS NULL OR prev_key <> name_key
)
SELECT customer_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       customer_name, order_date AS valid_from, lead(order_date) OVER w AS valid_to
FROM starts
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id, feed_seq)
"""

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES},
stepped AS (
    SELECT *, lag(product_price) OVER (PARTITION BY product_id
                                       ORDER BY published_at, md_row) AS prev_price
    FROM valid_rows WHERE product_id IS NOT NULL
)
SELECT product_id, md_row, product_price, published_at AS valid_from,
       lead(published_at) OVER (PARTITION BY product_id ORDER BY published_at, md_row)
           AS valid_to
FROM stepped WHERE prev_price IS NULL OR prev_price <> product_price
"""

SUPPLIER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {MASTER_CLASSIFIED_CTES},
edges AS (
    SELECT DISTINCT supplier_id,
           trim(regexp_replace(lower(supplier_name), '\\s+', ' ', 'g')) AS name_key
    FROM valid_rows WHERE supplier_id IS NOT NULL AND supplier_name IS NOT NULL
),
links AS (
    SELECT DISTINCT a.supplier_id AS s, b.supplier_id AS t
    FROM edges a JOIN edges b USING (name_key)
),
reach(s, t) AS (
    SELECT s, t FROM links
    UNION
    SELECT r.s, l.t FROM reach r JOIN links l ON r.t = l.s
)
SELECT r.s AS supplier_id, min(r.t) AS group_id, CAST(count(DISTINCT r.t) AS INTEGER) AS group_size,
       CAST(count(DISTINCT e.name_key) AS INTEGER) AS group_names
FROM reach r JOIN edges e ON e.supplier_id = r.t
GROUP BY r.s
"""

LOOKUP_PRODUCTS_BY_KEY_SQL = """
SELECT * FROM product_master m
WHERE product_id IN (SELECT product_id FROM sale_feed WHERE product_id IS NOT NULL)
"""

WRITE_JOIN_RESULT_TEXT_SQL = f"""
WITH {SALES_CTES},
labelled AS (
    SELECT feed_seq, unnest([
        'Join Result:',
        'Order ID: ' || coalesce(CAST(order_id AS VARCHAR), 'null'),
        'Customer ID: ' || coalesce(CAST(customer_id AS VARCHAR), 'null'),
        'Product ID: ' || coalesce(CAST(product_id AS VARCHAR), 'null'),
        'Customer Name: ' || coalesce(customer_name, 'null'),
        'Gender: ' || coalesce(gender, 'null'),
        'Quantity Ordered: ' || coalesce(CAST(quantity_ordered AS VARCHAR), 'null'),
        'Product Name: ' || coalesce(product_name, 'null'),
        'Product Price: ' || coalesce(CAST(product_price AS VARCHAR), 'null'),
        'Supplier Name: ' || coalesce(supplier_name, 'null'),
        'Store Name: ' || coalesce(store_name, 'null'),
        'Total Sale: ' || coalesce(CAST(total_sale AS VARCHAR), 'null')
    ]) AS text, unnest(range(1, 13)) AS line_no
    FROM enriched
)
SELECT feed_seq, CAST(line_no AS INTEGER) AS line_no, text FROM labelled
"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH {SALES_CTES},
baskets AS (SELECT DISTINCT order_id, product_id FROM facts WHERE product_id IS NOT NULL),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
)
SELECT product_a, product_b, orders,
       orders / (SELECT count(DISTINCT order_id) FROM facts) AS support
FROM pairs
WHERE orders >= 2 AND orders >= 0.001 * (SELECT count(DISTINCT order_id) FROM facts)
"""

EXACT_DISTINCT_CUSTOMERS_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, count(DISTINCT customer_id) AS customers
FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL
"""

SALE_TOTALS_BY_STORE_SQL = f"""
WITH {SALES_CTES}
SELECT store_id, total_sale FROM enriched WHERE total_sale IS NOT NULL
"""

UNITS_BY_PRODUCT_SQL = f"""
WITH {SALES_CTES}
SELECT product_id, CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units
FROM facts GROUP BY product_id
"""

# Each customer's latest readable birth date and age on the last day of 2019.
CUSTOMER_AGE_CTES = r"""
births AS (
    SELECT customer_id, cm_row,
           CASE WHEN regexp_full_match(trim(birth_date, ' '), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(trim(birth_date, ' '), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(birth_date, ' '), '\d{2}/\d{2}/\d{4}')
                THEN CAST(try_strptime(trim(birth_date, ' '), '%m/%d/%Y') AS DATE) END AS born
    FROM customer_master WHERE customer_id IS NOT NULL
),
ages AS (
    SELECT customer_id,
           CASE WHEN born <= DATE '2019-12-31'
                THEN CAST(2019 - year(born) AS INTEGER) END AS age
    FROM (SELECT customer_id, arg_max(born, cm_row) FILTER (WHERE born IS NOT NULL) AS born
          FROM births GROUP BY customer_id)
)"""

STORE_SALES_BY_AGE_GROUP_SQL = f"""
WITH {SALES_CTES}, {CUSTOMER_AGE_CTES}
SELECT store_id, CAST(age // 10 * 10 AS INTEGER) AS age_from,
       count(DISTINCT e.customer_id) AS customers,
       CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_sale), 0) AS DECIMAL(28,2)) AS revenue
FROM enriched e LEFT JOIN ages a ON e.customer_id = a.customer_id
GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH {SALES_CTES},
dated AS (
    SELECT customer_id, order_date FROM facts
    WHERE customer_id IS NOT NULL AND order_date <> TIMESTAMP '1970-01-01 00:00:00'
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
    FROM dated GROUP BY customer_id
),
sizes AS (SELECT cohort_month, count(*) AS size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, CAST(order_date AS DATE)) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) / any_value(size) AS retention
FROM dated JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
"""

PRODUCT_PRICE_CHANGES_VS_DEMAND_SQL = f"""
WITH {SALES_CTES},
versions AS (
    SELECT product_id, md_row, published_at, product_price,
           lag(product_price) OVER (PARTITION BY product_id ORDER BY published_at, md_row) AS old_price
    FROM valid_rows WHERE product_id IS NOT NULL
),
changes AS (SELECT * FROM versions WHERE old_price <> product_price),
sales AS (SELECT product_id, quantity_ordered, epoch_us(order_date) AS sold FROM facts)
SELECT c.product_id, c.md_row, c.published_at AS changed_at, c.old_price,
       c.product_price AS new_price,
       CAST(coalesce(sum(quantity_ordered) FILTER (WHERE sold < epoch_us(published_at)), 0) AS BIGINT)
           AS units_before,
       CAST(coalesce(sum(quantity_ordered) FILTER (WHERE sold >= epoch_us(published_at)), 0) AS BIGINT)
           AS units_after
FROM changes c
LEFT JOIN sales s ON s.product_id = c.product_id
     AND sold >= epoch_us(published_at) - CAST(2592000000000 AS BIGINT)
     AND sold < epoch_us(published_at) + CAST(2592000000000 AS BIGINT)
GROUP BY ALL
"""

# Each store's latest filled attributes, names completed from product rows.
STORE_CTES = r"""
store_rows AS (
    SELECT sm_row, TRY_CAST(digits AS BIGINT) AS store_id,
           nullif(trim(store_name, ' '), '') AS store_name, nullif(trim(city, ' '), '') AS city,
           CASE WHEN regexp_full_match(trim(opened_on, ' '), '\d{4}-\d{2}-\d{2}')
                THEN CAST(try_strptime(trim(opened_on, ' '), '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(trim(opened_on, ' '), '\d{2}/\d{2}/\d{4}')
                THEN CAST(try_strptime(trim(opened_on, ' '), '%m/%d/%Y') AS DATE) END AS opened_on
    FROM (SELECT *, regexp_replace(store_id, '[^0-9.]', '', 'g') AS digits FROM store_master)
    WHERE regexp_full_match(digits, '[0-9]+')
),
store_names AS (
    SELECT store_id, 1 AS source, sm_row AS place, store_name FROM store_rows
    UNION ALL
    SELECT store_id, 0, md_row, nullif(trim(store_name, ' '), '') FROM valid_rows
),
stores AS (
    SELECT n.store_id, n.store_name, r.city, r.opened_on
    FROM (SELECT store_id, arg_max(store_name, (source, place)) FILTER (store_name IS NOT NULL) AS store_name
          FROM store_names WHERE store_id IS NOT NULL GROUP BY store_id) n
    LEFT JOIN (SELECT store_id, arg_max(city, sm_row) FILTER (city IS NOT NULL) AS city,
                      arg_max(opened_on, sm_row) FILTER (opened_on IS NOT NULL) AS opened_on
               FROM store_rows GROUP BY store_id) r ON n.store_id = r.store_id
)"""

STORES_SQL = f"""
WITH {MASTER_CLASSIFIED_CTES}, {STORE_CTES}
SELECT store_id, store_name, city, opened_on FROM stores
"""

COMPARABLE_STORE_GROWTH_SQL = f"""
WITH {SALES_CTES}, {STORE_CTES},
yearly AS (
    SELECT year(order_date) AS y, store_id, coalesce(sum(total_sale), 0) AS revenue
    FROM enriched WHERE order_date IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT a.y, a.store_id, a.revenue, b.revenue AS prev_revenue
    FROM yearly a JOIN yearly b ON a.store_id = b.store_id AND a.y = b.y + 1
    JOIN stores s ON a.store_id = s.store_id AND s.opened_on <= make_date(b.y, 1, 1)
),
sums AS (
    SELECT y, store_id, sum(revenue) AS revenue, sum(prev_revenue) AS prev_revenue
    FROM compared GROUP BY GROUPING SETS ((y, store_id), (y))
)
SELECT CAST(y AS INTEGER) AS order_year, store_id, CAST(revenue AS DECIMAL(28,2)) AS revenue,
       CAST(prev_revenue AS DECIMAL(28,2)) AS prev_revenue,
       CASE WHEN prev_revenue <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) - 1 END AS growth
FROM sums
"""

RECOVER_ORDER_DATES_SQL = f"""
WITH {SALES_CTES},
times AS (
    SELECT order_id, order_date, count(*) AS n FROM feed
    WHERE order_date <> TIMESTAMP '1970-01-01' GROUP BY order_id, order_date
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY n DESC, order_date) = 1
)
SELECT feed_seq, f.order_id, f.order_date, t.order_date AS recovered_date
FROM facts f LEFT JOIN times t ON f.order_id = t.order_id
WHERE f.order_date IS NULL OR f.order_date = TIMESTAMP '1970-01-01'
"""
