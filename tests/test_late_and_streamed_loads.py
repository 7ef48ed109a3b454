"""Loads that go on over several runs: late products, delivered files, summaries, stream logs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from salesmart.operators import joins
from salesmart.operators.cleansing import clean_sale_feed, valid_product_rows
from salesmart.sources.tables import read_pos_file_lines, read_product_master, read_sale_feed
from salesmart.streaming import jobs
from salesmart.streaming import reference_sql as sql
from salesmart.streaming.late_products import LateProductLoad
from salesmart.streaming.sinks import UpdateLog
from salesmart.warehouse import jobs as warehouse_jobs
from salesmart.warehouse.keyed_table import KeyedTable
from salesmart.warehouse.store import Warehouse
from salesmart.warehouse.summaries import publish_changes
from tests.compare import assert_same


def rows(df):
    return sorted(map(repr, df.collect()))


def test_sales_wait_for_their_product(spark, sf0001, scratch_dir):
    """Feed and product rows come in two halves; sales of the first wait for products of the second."""
    feed = read_sale_feed(spark, sf0001)
    noon = feed.agg(F.expr("percentile_approx(arrived_at, 0.5)")).first()[0]
    tables = {"product_master": "published_at", "late_products": "published_at", "sale_feed": "arrived_at"}
    waiting = KeyedTable(spark, f"{scratch_dir}/run/warehouse/rejects_sales")
    left = []
    for half in (F.lit(True), F.lit(False)):
        for name, time in tables.items():
            part = spark.read.parquet(f"{sf0001}/{name}.parquet").filter((F.col(time) < noon) == half)
            part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in/{name}.parquet")
        facts = jobs.load_late_product_sales(spark, f"{scratch_dir}/in", run_root=f"{scratch_dir}/run")
        left.append({r.feed_seq for r in waiting.read().collect()})
    assert left[0] - left[1], "no sale waited for its product"
    assert_same(facts, sf0001, sql.LOAD_LATE_PRODUCT_SALES_SQL)
    assert not left[1] & {r.feed_seq for r in facts.collect()}
    again = jobs.load_late_product_sales(spark, f"{scratch_dir}/in", run_root=f"{scratch_dir}/run")
    assert rows(again) == rows(facts)


def test_stopped_retry_stores_no_sale_twice(spark, sf0001, scratch_dir, monkeypatch):
    """A retry stops after writing its facts; before the next one, more products come."""
    sales = read_sale_feed(spark, sf0001)
    sales.coalesce(1).write.parquet(f"{scratch_dir}/sale_feed.parquet")
    master = spark.read.parquet(f"{sf0001}/product_master.parquet")
    late = spark.read.parquet(f"{sf0001}/late_products.parquet")
    late.write.parquet(f"{scratch_dir}/late_products.parquet")
    third = int(master.approxQuantile("md_row", [0.3], 0.0)[0])
    load = LateProductLoad(spark, scratch_dir, Warehouse(spark, f"{scratch_dir}/warehouse"))
    for step in range(3):
        part = master.filter(F.least(F.floor(F.col("md_row") / (third + 1)), F.lit(2)) == step)
        part.write.mode("append").parquet(f"{scratch_dir}/product_master.parquet")
        if step == 0:
            load.load_batch(sales, 0)
        elif step == 1:
            with monkeypatch.context() as stopped:
                stopped.setattr(KeyedTable, "_write_commit", lambda *_: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    load.retry()
        else:
            load.retry()
    stored = [r.feed_seq for r in load.facts().collect()]
    waiting = {r.feed_seq for r in load.waiting.read().collect()}
    assert len(stored) == len(set(stored)) and not waiting & set(stored)
    assert len(stored) + len(waiting) == sales.filter("product_id IS NOT NULL").count()


def test_csv_files_are_loaded_as_they_arrive(spark, sf0001, scratch_dir):
    lines = read_pos_file_lines(spark, sf0001).orderBy("file_name", "line_no").toPandas()
    files = [part for _, part in lines.groupby("file_name")]
    master = read_product_master(spark, sf0001)
    os.makedirs(f"{scratch_dir}/in")
    for at, part in enumerate(files):
        with open(f"{scratch_dir}/in/{at}.csv", "w", newline="") as file:
            file.write("".join(line + "\n" for line in part.line))
        if at in (0, len(files) - 1):
            facts = jobs.stream_text_files(spark, f"{scratch_dir}/in", master, f"{scratch_dir}/run")
    facts = jobs.stream_text_files(spark, f"{scratch_dir}/in", master, f"{scratch_dir}/run")
    want = warehouse_jobs.load_warehouse_batch(spark, sf0001)
    assert rows(facts.drop("line_id", "fact_sales_id")) == rows(want.drop("line_id", "fact_sales_id"))
    assert facts.select("line_id").distinct().count() == facts.count() > 0


def test_changes_of_single_loads_equal_those_of_many(spark, sf0001, scratch_dir):
    valid = valid_product_rows(read_product_master(spark, sf0001))
    facts = clean_sale_feed(read_sale_feed(spark, sf0001)).withColumn(
        "load_month", F.make_date(F.lit(2020), (F.col("feed_seq") % 3 + 1).cast("int"), F.lit(1))
    )
    one, all_at_once = (Warehouse(spark, f"{scratch_dir}/{name}", "changes_case") for name in "ab")
    for month in (1, 2, 2, 3):
        changes = publish_changes(one, facts.filter(F.month("load_month") == month), valid)
    assert rows(changes) == rows(publish_changes(all_at_once, facts, valid))
    for table in ("store_analysis", "supplier_performance", "customer_store_sales"):
        assert rows(one.read(table)) == rows(all_at_once.read(table))


def test_log_is_read_from_its_newest_snapshot(spark, scratch_dir):
    log = UpdateLog(f"{scratch_dir}/log", ["k"], snapshot_every=2)
    for batch in (0, 1, 2, 3, 3, 4):
        log.writer()(spark.createDataFrame([(batch % 3, batch), (9, batch)], "k long, v long"), batch)
    assert sorted(map(tuple, log.latest(spark).collect())) == [(0, 3), (1, 4), (2, 2), (9, 4)]
    # Batches that the snapshot covers are no longer needed.
    spark.createDataFrame([], "k long, v long").write.mode("overwrite").parquet(f"{scratch_dir}/log/batch=0")
    spark.createDataFrame([], "k long, v long").write.mode("overwrite").parquet(f"{scratch_dir}/log/batch=2")
    assert sorted(map(tuple, log.latest(spark).collect())) == [(0, 3), (1, 4), (2, 2), (9, 4)]


def test_hot_products_are_dealt_to_several_tasks(spark, sf0001, monkeypatch):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sales = read_sale_feed(spark, sf0001).filter("product_id = 7")
        products = joins.winning_product_rows(valid_product_rows(read_product_master(spark, sf0001)))
        joined = joins.join_in_parts(sales, products, "product_id", "feed_seq")
        tasks = joined.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 2 and sum(r["count"] for r in tasks) == sales.count()
        totals = jobs.stream_supplier_running_totals(spark, sf0001)
        assert_same(totals, sf0001, sql.STREAM_SUPPLIER_RUNNING_TOTALS_SQL)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
