"""Stored sales summaries that each load of facts only adds to.

A summary holds units per group of facts joined to all product rows. Its keyed
table lists the loads of facts and the last product row it contains, so a
refresh joins new loads with all product rows and earlier facts with new
product rows only, and adds both up with what is stored. That equals the
summary over everything, and a refresh may be repeated or stop at any point.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import star_join
from salesmart.warehouse.keyed_table import KeyedTable
from salesmart.warehouse.store import Warehouse

# Per summary its groups and its measure.
SUMMARIES = {
    "store_analysis": (["store_id", "product_id"], "store_total"),
    "supplier_performance": (["supplier_id", "order_month"], "total_sales"),
    "customer_store_sales": (["store_id", "customer_id", "order_month"], "total_sales"),
}
GROUPS = ["store_id", "supplier_id", "product_id", "customer_id", "order_month"]
PRODUCTS = "products-"


def joined_facts(facts: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Stored facts joined to every valid product row of their product."""
    return star_join(
        facts.select("order_id", "order_date", "product_id", "customer_id", "quantity_ordered"),
        valid_rows,
    )


def _summed(rows: DataFrame, groups: list[str], units: str, measure: str) -> DataFrame:
    return rows.groupBy(*groups).agg(F.sum(units).cast("long").alias(measure))


def _add(table: KeyedTable, changes: DataFrame, measure: str, loads: list[str]) -> None:
    """Add units per group to the stored ones; NULL only where all parts are."""

    def combine(current: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new if current is None else current.unionByName(new)
        return _summed(both, table.keys, measure, measure)

    table.merge(changes, combine, loads)


def refresh_summaries(wh: Warehouse, facts: DataFrame, valid_rows: DataFrame) -> None:
    """Bring all summaries up to the loads of ``facts`` (column ``load_batch``) and to ``valid_rows``.

    Product rows are expected to be only added, each with a larger ``md_row``.
    """
    facts = facts.withColumn("load_batch", F.col("load_batch").cast("string"))
    stored_loads = [row[0] for row in facts.select("load_batch").distinct().collect()]
    last_row = valid_rows.agg(F.max("md_row")).first()[0] or 0
    for name, (groups, measure) in SUMMARIES.items():
        summary = KeyedTable(wh.spark, wh.path(name), groups)
        done = summary.loads()
        seen = done.largest(PRODUCTS) or 0
        new = [load for load in stored_loads if load not in done]
        old = [load for load in stored_loads if load in done]
        parts = [joined_facts(facts.filter(F.col("load_batch").isin(new)), valid_rows)]
        if old and last_row > seen:
            added_rows = valid_rows.filter(F.col("md_row") > seen)
            parts.append(joined_facts(facts.filter(F.col("load_batch").isin(old)), added_rows))
        rows = reduce(DataFrame.unionByName, parts).withColumn("order_month", F.month("order_date"))
        _add(summary, _summed(rows, groups, "quantity_ordered", measure), measure,
             [*new, f"{PRODUCTS}{last_row}"])


def publish_changes(wh: Warehouse, facts: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Add the loads in ``facts`` (column ``load_month``) to the summaries and publish what each changed.

    Loads already in a summary are left out, so each brings its units once.
    Changes are stored per summary and load before the summary takes them in;
    after a stop they are computed again from the same totals. Returns the
    changes of all loads so far: units added per group and its total since.
    """
    months = [row[0] for row in facts.select("load_month").distinct().orderBy("load_month").collect()]
    for name, (groups, measure) in SUMMARIES.items():
        summary = KeyedTable(wh.spark, wh.path(name), groups)
        new = [month for month in months if str(month) not in summary.loads()]
        if not new:
            continue
        rows = star_join(facts.filter(F.col("load_month").isin(new)), valid_rows)
        added = _summed(rows.withColumn("order_month", F.month("order_date")),
                        ["load_month", *groups], "quantity_ordered", measure).persist()
        since = Window.partitionBy(*groups).orderBy(F.col("load_month").asc_nulls_first())
        units = F.coalesce(F.col(measure), F.lit(0).cast("long"))
        before = [summary.read().withColumn("load_month", F.lit(None).cast("date"))] if summary.exists() else []
        changes = reduce(DataFrame.unionByName, [added, *before]).select(
            F.lit(name).alias("summary"),
            "load_month",
            *[F.col(g) if g in groups else F.lit(None).cast("int" if g == "order_month" else "long").alias(g)
              for g in GROUPS],
            units.alias("units_added"),
            F.sum(units).over(since).alias("units_total"),
        )
        changes = changes.filter("load_month is not null").hint("rebalance", "load_month")
        wh.write(changes, "summary_changes", mode="overwrite",
                 partition_by=["summary", "load_month"])
        _add(summary, _summed(added, groups, measure, measure), measure, [str(month) for month in new])
        wh.register(name)
        added.unpersist()
    return wh.read("summary_changes").select(
        "summary", "load_month", *GROUPS, "units_added", "units_total"
    )
