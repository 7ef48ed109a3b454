"""Streaming jobs: final results equal the batch definitions for any batch split."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesmart.plans import jobs as batch_jobs
from salesmart.plans import reference_sql as batch_sql
from salesmart.streaming import jobs
from salesmart.streaming import reference_sql as sql
from salesmart.warehouse.store import Warehouse
from tests.compare import assert_same

SINGLE_FILE = [
    (jobs.enrich_sale_stream, sql.ENRICH_SALE_STREAM_SQL),
    (jobs.stream_arrival_throughput, sql.STREAM_ARRIVAL_THROUGHPUT_SQL),
    (jobs.stream_service_throughput, sql.STREAM_SERVICE_THROUGHPUT_SQL),
    (jobs.stream_units_per_store_hour, sql.STREAM_UNITS_PER_STORE_HOUR_SQL),
    (jobs.stream_supplier_running_totals, sql.STREAM_SUPPLIER_RUNNING_TOTALS_SQL),
    (jobs.stream_top_products_per_day, sql.STREAM_TOP_PRODUCTS_PER_DAY_SQL),
    (jobs.stream_dedupe_deliveries, sql.STREAM_DEDUPE_DELIVERIES_SQL),
    (jobs.store_daily_revenue_stream, sql.STORE_DAILY_REVENUE_STREAM_SQL),
    (jobs.enrich_sale_stream_as_of_arrival, batch_sql.ENRICH_SALES_AS_OF_ARRIVAL_SQL),
    (jobs.load_late_product_sales, sql.LOAD_LATE_PRODUCT_SALES_SQL),
    (jobs.stream_transaction_files, sql.STREAM_TRANSACTION_FILES_SQL),
]


@pytest.mark.parametrize("job,statement", SINGLE_FILE, ids=[c[0].__name__ for c in SINGLE_FILE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_matches_reference_sql(spark, folder, job, statement):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    assert_same(job(spark, base), base, statement)


def test_final_store_hours_are_closed_windows(spark, sf001):
    all_hours = jobs.stream_units_per_store_hour(spark, sf001)
    assert all_hours.count() > 0
    runs = [p for p in os.listdir(jobs.shared_dir(spark)) if p.startswith("stream_units")]
    assert runs
    latest_run = max((os.path.join(jobs.shared_dir(spark), p) for p in runs), key=os.path.getmtime)
    final = jobs.final_store_hours(spark, f"{latest_run}/output")
    # Every final window is in the complete result with the same counts.
    assert final.exceptAll(all_hours).count() == 0
    assert 0 < final.count() <= all_hours.count()


@pytest.fixture(scope="module")
def split_feed(sf001):
    """The sf0.01 feed cut into five files by feed_seq, arriving one after another."""
    folder = tempfile.mkdtemp(prefix="salesmart-feed-")
    feed = pq.read_table(f"{sf001}/sale_feed.parquet").sort_by("feed_seq")
    step = feed.num_rows // 5 + 1
    for i in range(5):
        pq.write_table(feed.slice(i * step, step), f"{folder}/sale_feed-{i}.parquet")
        os.utime(f"{folder}/sale_feed-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    shutil.copy(f"{sf001}/product_master.parquet", f"{folder}/product_master.parquet")
    # The reference SQL reads the same rows as one table.
    return folder, sf001


SPLIT = [
    (jobs.enrich_sale_stream, sql.ENRICH_SALE_STREAM_SQL),
    (jobs.stream_units_per_store_hour, sql.STREAM_UNITS_PER_STORE_HOUR_SQL),
    (jobs.stream_dedupe_deliveries, sql.STREAM_DEDUPE_DELIVERIES_SQL),
    (jobs.stream_supplier_running_totals, sql.STREAM_SUPPLIER_RUNNING_TOTALS_SQL),
    (jobs.store_daily_revenue_stream, sql.STORE_DAILY_REVENUE_STREAM_SQL),
    (jobs.enrich_sale_stream_as_of_arrival, batch_sql.ENRICH_SALES_AS_OF_ARRIVAL_SQL),
]


@pytest.mark.parametrize("job,statement", SPLIT, ids=[c[0].__name__ for c in SPLIT])
def test_split_stream_matches_reference_sql(spark, split_feed, job, statement):
    folder, whole = split_feed
    result = job(spark, folder, max_files_per_trigger=1, feed_glob="sale_feed-*.parquet")
    assert_same(result, whole, statement)


def test_split_customer_upsert_equals_dimension(spark, split_feed, sf001):
    folder, _ = split_feed
    merged = jobs.upsert_customer_dimension(
        spark, folder, max_files_per_trigger=1, feed_glob="sale_feed-*.parquet"
    )
    expected = batch_jobs.build_customer_dimension(spark, sf001)
    cols = ["customer_id", "customer_name", "gender", "age"]
    assert merged.select(cols).exceptAll(expected.select(cols)).count() == 0
    assert expected.select(cols).exceptAll(merged.select(cols)).count() == 0
    assert merged.select("dim_customers_id").distinct().count() == merged.count()


def test_split_load_equals_facts_with_unique_keys(spark, split_feed, sf001):
    folder, whole = split_feed
    facts = jobs.load_sale_stream(
        spark, folder, max_files_per_trigger=1, feed_glob="sale_feed-*.parquet"
    )
    assert facts.select("fact_sales_id").distinct().count() == facts.count()
    expected = batch_sql.MISSING_DATE_SALES_SQL.replace("WHERE order_date IS NULL", "")
    assert_same(facts.drop("fact_sales_id"), whole, expected)


def test_replayed_load_batch_adds_nothing(spark, sf0001):
    run = tempfile.mkdtemp(prefix="salesmart-replay-")
    wh = Warehouse(spark, f"{run}/warehouse")
    handle = jobs._load_batch(spark, sf0001, wh)
    feed = spark.read.parquet(f"{sf0001}/sale_feed.parquet")
    first, second = feed.filter(F.col("feed_seq") <= 1500), feed.filter(F.col("feed_seq") > 1500)
    handle(first, 0)
    handle(second, 1)
    before = spark.read.parquet(wh.path("fact_sales")).select("feed_seq", "fact_sales_id")
    snapshot = sorted(map(tuple, before.collect()))
    handle(second, 1)
    after = spark.read.parquet(wh.path("fact_sales")).select("feed_seq", "fact_sales_id")
    assert sorted(map(tuple, after.collect())) == snapshot
    ids = [k for _, k in snapshot]
    assert len(ids) == len(set(ids))


def test_restart_continues_without_loss_or_repeats(spark, sf001, scratch_dir):
    feed = pq.read_table(f"{sf001}/sale_feed.parquet").sort_by("feed_seq")
    half = feed.num_rows // 2
    folder = f"{scratch_dir}/feed"
    os.makedirs(folder)
    shutil.copy(f"{sf001}/product_master.parquet", f"{folder}/product_master.parquet")
    pq.write_table(feed.slice(0, half), f"{folder}/sale_feed-0.parquet")
    enrich_root, load_root = f"{scratch_dir}/enrich", f"{scratch_dir}/load"
    glob = "sale_feed-*.parquet"
    first = jobs.enrich_sale_stream(spark, folder, feed_glob=glob, run_root=enrich_root).count()
    jobs.load_sale_stream(spark, folder, feed_glob=glob, run_root=load_root)
    # The second file arrives after the first run stopped.
    pq.write_table(feed.slice(half), f"{folder}/sale_feed-1.parquet")
    enriched = jobs.enrich_sale_stream(spark, folder, feed_glob=glob, run_root=enrich_root)
    facts = jobs.load_sale_stream(spark, folder, feed_glob=glob, run_root=load_root)
    assert 0 < first < enriched.count()
    assert_same(enriched, sf001, sql.ENRICH_SALE_STREAM_SQL)
    assert facts.select("fact_sales_id").distinct().count() == facts.count()
    expected = batch_sql.MISSING_DATE_SALES_SQL.replace("WHERE order_date IS NULL", "")
    assert_same(facts.drop("fact_sales_id"), sf001, expected)


RESTARTED = [
    (jobs.stream_arrival_throughput, sql.STREAM_ARRIVAL_THROUGHPUT_SQL),
    (jobs.stream_service_throughput, sql.STREAM_SERVICE_THROUGHPUT_SQL),
    (jobs.stream_units_per_store_hour, sql.STREAM_UNITS_PER_STORE_HOUR_SQL),
    (jobs.stream_dedupe_deliveries, sql.STREAM_DEDUPE_DELIVERIES_SQL),
    (jobs.stream_supplier_running_totals, sql.STREAM_SUPPLIER_RUNNING_TOTALS_SQL),
    (jobs.stream_top_products_per_day, sql.STREAM_TOP_PRODUCTS_PER_DAY_SQL),
    (jobs.store_daily_revenue_stream, sql.STORE_DAILY_REVENUE_STREAM_SQL),
    (jobs.enrich_sale_stream_as_of_arrival, batch_sql.ENRICH_SALES_AS_OF_ARRIVAL_SQL),
]


@pytest.mark.parametrize("job,statement", RESTARTED, ids=[c[0].__name__ for c in RESTARTED])
def test_stopped_stream_continues_with_later_files(spark, sf0001, scratch_dir, job, statement):
    feed = pq.read_table(f"{sf0001}/sale_feed.parquet").sort_by("feed_seq")
    half = feed.num_rows // 2
    os.makedirs(f"{scratch_dir}/feed")
    shutil.copy(f"{sf0001}/product_master.parquet", f"{scratch_dir}/feed/product_master.parquet")
    for i, lines in enumerate([feed.slice(0, half), feed.slice(half)]):
        pq.write_table(lines, f"{scratch_dir}/feed/sale_feed-{i}.parquet")
        result = job(spark, f"{scratch_dir}/feed", feed_glob="sale_feed-*.parquet",
                     run_root=f"{scratch_dir}/run")
    assert_same(result, sf0001, statement)


def test_replay_after_a_master_update_keeps_facts_and_keys(spark, sf0001, scratch_dir):
    master = spark.read.parquet(f"{sf0001}/product_master.parquet")
    half = master.approxQuantile("md_row", [0.5], 0.0)[0]
    master.filter(F.col("md_row") <= half).write.parquet(f"{scratch_dir}/product_master.parquet")
    wh = Warehouse(spark, f"{scratch_dir}/warehouse")
    handle = jobs._load_batch(spark, scratch_dir, wh)
    feed = spark.read.parquet(f"{sf0001}/sale_feed.parquet")

    def stored():
        facts = spark.read.parquet(wh.path("fact_sales"))
        return sorted(map(tuple, facts.select("feed_seq", "fact_sales_id", "amount").collect()))

    handle(feed.filter(F.col("feed_seq") <= 1500), 0)
    first = stored()
    master.filter(F.col("md_row") > half).write.mode("append").parquet(
        f"{scratch_dir}/product_master.parquet"
    )
    handle(feed.filter(F.col("feed_seq") <= 1500), 0)
    assert first and stored() == first
    # The next batch sees the products delivered since.
    handle(feed.filter(F.col("feed_seq") > 1500), 1)
    keys = [key for _, key, _ in stored()]
    assert len(set(keys)) == len(keys) > len(first)


def test_feed_without_any_known_product_loads(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sale_feed.parquet")
    feed.filter("product_id IS NULL").write.parquet(f"{scratch_dir}/sale_feed.parquet")
    master = spark.read.parquet(f"{sf0001}/product_master.parquet")
    master.write.parquet(f"{scratch_dir}/product_master.parquet")
    assert jobs.load_sale_stream(spark, scratch_dir, run_root=f"{scratch_dir}/run").count() == 0


def test_feed_may_be_a_folder_of_part_files(spark, sf0001, scratch_dir):
    spark.read.parquet(f"{sf0001}/sale_feed.parquet").repartition(3).write.parquet(
        f"{scratch_dir}/sale_feed.parquet"
    )
    spark.read.parquet(f"{sf0001}/product_master.parquet").write.parquet(
        f"{scratch_dir}/product_master.parquet"
    )
    one_file, parts = (
        sorted(r.feed_seq for r in jobs.enrich_sale_stream(spark, folder).select("feed_seq").collect())
        for folder in (sf0001, scratch_dir)
    )
    assert one_file and one_file == parts
