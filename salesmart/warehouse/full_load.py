"""One warehouse for delivered files and the live feed, and the questions asked of it.

``load_sales_warehouse`` fills the star schema from both sources, and
``answer_standing_questions`` reads the stored tables only. Run again over the
same root, the load adds only feed lines that arrived since.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.dimensions import order_date_dimension
from salesmart.plans import reports
from salesmart.plans.inputs import SalesInputs
from salesmart.plans.jobs import DEFAULT_STORE, DEFAULT_SUPPLIER, DEFAULT_YEAR
from salesmart.session import run_dir
from salesmart.streaming.jobs import load_feed
from salesmart.warehouse import loads
from salesmart.warehouse.store import STORED_FACTS, Warehouse
from salesmart.warehouse.summaries import SUMMARIES, joined_facts, refresh_summaries

ANSWER_TYPES = {
    "question": "string",
    "supplier_id": "long",
    "store_id": "long",
    "product_id": "long",
    "customer_id": "long",
    "order_year": "int",
    "order_quarter": "int",
    "order_month": "int",
    "unique_products_purchased": "long",
    "total_sales": "long",
}


def load_sales_warehouse(spark: SparkSession, base_dir: str, root: str) -> Warehouse:
    """Load files and feed into the warehouse under ``root``: dimensions, facts, summaries.

    Files are loaded once, the feed continues where its last load ended. Feed
    facts are numbered after the file facts. Customers of both sources share
    ``dim_customers``. ``dim_dates`` covers the year of every stored fact. The
    summaries take in the facts of both sources in one refresh.
    """
    inputs = SalesInputs(spark, base_dir)
    wh = Warehouse(spark, f"{root}/warehouse")
    file_facts = loads.load_warehouse_batch(inputs.pos_file_lines, inputs.product_master, wh, summarize=False)
    last_key = file_facts.agg(F.max("fact_sales_id")).first()[0] or 0
    load_feed(spark, base_dir, wh, f"{root}/checkpoint", first_key=last_key + 1)

    facts = wh.read("fact_sales", STORED_FACTS)
    wh.write(order_date_dimension(facts), "dim_dates", mode="overwrite")
    refresh_summaries(wh, facts, wh.read("dim_products"))
    for table in ("fact_sales", "rejects_sales", "dim_customers", *SUMMARIES):
        wh.register(table)
    return wh


def answer_standing_questions(
    wh: Warehouse, supplier_name: str = DEFAULT_SUPPLIER, store_name: str = DEFAULT_STORE,
    year: int = DEFAULT_YEAR,
) -> DataFrame:
    """The standing sales questions over the stored tables, one row per answer row.

    ``question`` names the report; columns that a report lacks are NULL. Reports
    of one year read only that year's facts, and the three stored summaries are
    read as they are. ``missing_date_sales`` has the number of undated facts.
    """
    facts, products = wh.read("fact_sales", STORED_FACTS), wh.read("dim_products")
    in_year = facts.filter(F.col("order_year") == year)
    undated = facts.filter(F.col("order_year").isNull())
    quarterly = reports.product_quarterly_sales(in_year, year).select(
        "product_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(quarter).cast("int").alias("order_quarter"),
                        F.col(sales).alias("total_sales"),
                    )
                    for quarter, sales in [
                        (1, "Q1_sales"), (2, "Q2_sales"), (3, "Q3_sales"), (4, "Q4_sales"),
                        (None, "yearly_sales"),
                    ]
                ]
            )
        ),
    )
    answers = {
        "supplier_sales_drilldown": reports.supplier_sales_drilldown(
            joined_facts(facts, products)
        ),
        "supplier_product_rollup": reports.supplier_product_rollup(
            joined_facts(in_year, products), supplier_name, year
        ),
        "top_weekend_products": reports.top_weekend_products(facts),
        "product_quarterly_sales": quarterly,
        "store_product_sales": wh.read("store_analysis").withColumnRenamed(
            "store_total", "total_sales"
        ),
        "store_monthly_slice": reports.store_monthly_slice(
            joined_facts(facts, products), store_name
        ),
        "supplier_monthly_performance": wh.read("supplier_performance"),
        "top_customers": reports.top_customers(in_year, year),
        "customer_store_sales": wh.read("customer_store_sales"),
        "missing_date_sales": undated.agg(F.count(F.lit(1)).alias("total_sales")),
    }

    def uniform(question: str, rows: DataFrame) -> DataFrame:
        named = rows.withColumn("question", F.lit(question))
        return named.select(
            *[
                (F.col(c) if c in named.columns else F.lit(None)).cast(t).alias(c)
                for c, t in ANSWER_TYPES.items()
            ]
        )

    return reduce(DataFrame.unionByName, [uniform(q, rows) for q, rows in answers.items()])


def run_sales_warehouse(
    spark: SparkSession, base_dir: str, run_root: str | None = None
) -> DataFrame:
    """Load both sources into one warehouse, then answer the standing questions from it."""
    root = run_root or run_dir(spark, "run_sales_warehouse")
    return answer_standing_questions(load_sales_warehouse(spark, base_dir, root))
