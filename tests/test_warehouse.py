"""Warehouse loads: results, load-once behaviour and replay safety."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart.operators.cleansing import clean_sale_feed
from salesmart.plans import jobs as batch_jobs
from salesmart.plans import reference_sql as batch_sql
from salesmart.plans.inputs import SalesInputs
from salesmart.sources.tables import read_pos_file_lines, read_product_master, read_sale_feed
from salesmart.streaming import jobs as stream_jobs
from salesmart.warehouse import customers, full_load, jobs, loads
from salesmart.warehouse import reference_sql as sql
from salesmart.warehouse.erasure import erase_customers
from salesmart.warehouse.store import Warehouse
from tests.compare import assert_same

CASES = [
    (jobs.load_product_master, sql.LOAD_PRODUCT_MASTER_SQL),
    (jobs.load_warehouse_batch, sql.LOAD_WAREHOUSE_BATCH_SQL),
    (jobs.file_load_manifest, sql.FILE_LOAD_MANIFEST_SQL),
    (jobs.materialize_store_analysis, sql.MATERIALIZE_STORE_ANALYSIS_SQL),
    (jobs.materialize_supplier_performance, sql.MATERIALIZE_SUPPLIER_PERFORMANCE_SQL),
    (jobs.materialize_customer_store_sales, sql.MATERIALIZE_CUSTOMER_STORE_SALES_SQL),
    (jobs.publish_summary_changes, sql.PUBLISH_SUMMARY_CHANGES_SQL),
    (full_load.run_sales_warehouse, sql.RUN_SALES_WAREHOUSE_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_job_matches_reference_sql(spark, job, statement, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    assert_same(job(spark, base), base, statement)


def test_join_result_text_matches_reference_sql(spark, sf001):
    assert_same(batch_jobs.write_join_result_text(spark, sf001), sf001,
                batch_sql.WRITE_JOIN_RESULT_TEXT_SQL)


def test_join_result_text_files_are_small_and_hold_every_line_in_order(spark, sf0001, scratch_dir):
    from salesmart.sources.join_text import join_results, write_join_result_text

    results = join_results(batch_jobs.enrich_sales(spark, sf0001))
    write_join_result_text(results, f"{scratch_dir}/text")
    expected = "".join(line + "\n" for row in results.collect() for line in row.lines)
    files = sorted(Path(scratch_dir, "text").glob("part-*"))
    assert sum(f.stat().st_size for f in files) < len(expected.encode()) / 4
    found = [row[0] for f in files for row in spark.read.text(str(f)).collect()]
    assert sorted(found) == sorted(expected.splitlines())
    assert [line.split(":")[0] for line in found] == [line.split(":")[0] for line in expected.splitlines()]


def test_upserted_products_are_the_winning_rows(spark, sf001):
    table = jobs.upsert_product_dimension(spark, sf001)
    assert table.select("dim_products_id").distinct().count() == table.count()
    assert_same(table.drop("dim_products_id"), sf001, sql.CURRENT_PRODUCTS_SQL)


def test_second_load_changes_nothing(spark, sf0001, scratch_dir):
    lines = read_pos_file_lines(spark, sf0001)
    master = read_product_master(spark, sf0001)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    first = sorted(map(tuple, loads.load_warehouse_batch(lines, master, wh).collect()))
    dims = sorted(map(tuple, wh.read("dim_customers").collect()))
    second = sorted(map(tuple, loads.load_warehouse_batch(lines, master, wh).collect()))
    assert first == second
    assert sorted(map(tuple, wh.read("dim_customers").collect())) == dims
    assert wh.read("fact_sales").count() == len(first)


def test_existing_empty_table_is_filled_once(spark, sf0001, scratch_dir):
    master = read_product_master(spark, sf0001)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.create_schema()
    assert not wh.has_rows("dim_products")
    loaded = loads.load_product_master(master, wh).count()
    assert loaded > 0
    assert loads.load_product_master(master, wh).count() == loaded


def test_manifest_skips_recorded_files(spark, sf0001, scratch_dir):
    lines = read_pos_file_lines(spark, sf0001)
    master = read_product_master(spark, sf0001)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    first_file = lines.select(F.min("file_name")).first()[0]
    loads.incremental_file_load(lines.filter(F.col("file_name") == first_file), master, wh)
    facts_one = wh.read("file_facts").count()
    manifest = loads.incremental_file_load(lines, master, wh)
    assert manifest.count() == lines.select("file_name").distinct().count()
    facts_all = wh.read("file_facts").count()
    again = loads.incremental_file_load(lines, master, wh)
    assert again.count() == manifest.count()
    assert wh.read("file_facts").count() == facts_all > facts_one


def test_star_schema_is_created_empty(spark, scratch_dir):
    from salesmart.warehouse.store import create_star_schema

    wh = create_star_schema(spark, f"{scratch_dir}/wh", database="star_schema_case")
    for table in ("dim_products", "dim_customers", "fact_sales"):
        assert not wh.has_rows(table)
    facts = spark.table("star_schema_case.fact_sales")
    assert facts.count() == 0 and "amount" in facts.columns and "order_year" in facts.columns
    assert spark.table("star_schema_case.dim_products").count() == 0


def test_replaced_star_schema_is_empty_and_loads_again(spark, sf0001, scratch_dir):
    from salesmart.warehouse.store import create_star_schema

    wh = create_star_schema(spark, f"{scratch_dir}/wh", database="replaced_schema_case")
    master, sales = read_product_master(spark, sf0001), clean_sale_feed(read_sale_feed(spark, sf0001))

    def load() -> list[int]:
        customers.merge_customers(customers.customer_table(spark, wh.path("dim_customers")), sales, "feed")
        wh.register("dim_customers")
        products = loads.load_product_master(master, wh).count()
        return [products, spark.table("replaced_schema_case.dim_customers").count()]

    loaded = load()
    assert min(loaded) > 0
    create_star_schema(spark, wh.root, database=wh.database, replace=True)
    for table in ("dim_products", "dim_customers", "fact_sales"):
        assert not wh.has_rows(table)
        assert spark.table(f"replaced_schema_case.{table}").count() == 0
    assert load() == loaded


def test_foreign_key_check_keeps_null_keys_valid(spark):
    from salesmart.operators.joins import check_foreign_key

    # Made-up facts and customers: one known, one unknown, one NULL key.
    facts = spark.createDataFrame([(1, 100), (2, 999), (3, None)], "feed_seq long, customer_id long")
    customers = spark.createDataFrame([(100,), (100,), (101,)], "customer_id long")
    valid, orphans = check_foreign_key(facts, customers, "customer_id")
    assert sorted(r.feed_seq for r in valid.collect()) == [1, 3]
    assert [r.feed_seq for r in orphans.collect()] == [2]
    assert valid.columns == facts.columns == orphans.columns


def test_catalog_names_follow_the_latest_warehouse(spark, sf0001, scratch_dir):
    master = read_product_master(spark, sf0001)
    first = Warehouse(spark, f"{scratch_dir}/one", database="relocated_case")
    second = Warehouse(spark, f"{scratch_dir}/two", database="relocated_case")
    loads.load_product_master(master.limit(3), first)
    loads.load_product_master(master, second)
    assert spark.table("relocated_case.dim_products").count() == second.read("dim_products").count()


def test_stopped_file_load_resumes_with_its_own_files(spark, sf0001, scratch_dir, monkeypatch):
    lines, master = read_pos_file_lines(spark, sf0001), read_product_master(spark, sf0001)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    first_file = lines.select(F.min("file_name")).first()[0]
    with monkeypatch.context() as stopped:
        stopped.setattr(loads, "refresh_summaries", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            loads.incremental_file_load(lines.filter(F.col("file_name") == first_file), master, wh)
    assert wh.has_rows("file_facts") and not wh.exists("file_manifest")
    # More files have arrived by the time the load is started again.
    manifest = loads.incremental_file_load(lines, master, wh)
    assert manifest.count() == lines.select("file_name").distinct().count()
    loaded = [r.line_id for r in wh.read("file_facts").select("line_id").collect()]
    expected = jobs.load_warehouse_batch(spark, sf0001).select("line_id").collect()
    assert sorted(loaded) == sorted(r.line_id for r in expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_get_ages_and_keep_their_keys(spark, folder, scratch_dir):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    inputs = SalesInputs(spark, base)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    some = inputs.customer_master.filter("cm_row % 2 = 0")
    loads.load_customer_master(inputs.clean_feed.filter("feed_seq % 2 = 0"), some, wh)
    before = {r.customer_id: r.dim_customers_id for r in wh.read("dim_customers").collect()}
    table = loads.load_customer_master(inputs.clean_feed, inputs.customer_master, wh)
    after = {r.customer_id: r.dim_customers_id for r in table.collect()}
    assert len(set(after.values())) == len(after) > 0
    assert before.items() <= after.items()
    assert_same(table.drop("dim_customers_id"), base, sql.CUSTOMERS_WITH_AGES_SQL)


def test_ages_count_completed_years_of_real_dates(spark):
    from salesmart.operators.customer_ages import customer_ages, unreadable_birth_dates

    # Made-up customers, one birth date form each.
    texts = ["2000-06-15", " 06/16/2000 ", "2000-02-30", "1999", "", None, "2030-01-01", "2000-6-15"]
    master = spark.createDataFrame(
        [(i, i, text) for i, text in enumerate(texts)] + [(90, 0, "unknown"), (91, 3, "1990-01-01")],
        "cm_row long, customer_id long, birth_date string",
    )
    ages = {r.customer_id: r.age for r in customer_ages(master, "2020-06-15").collect()}
    assert ages == {0: 20, 1: 19, 2: None, 3: 30, 4: None, 5: None, 6: None, 7: None}
    assert sorted(r.cm_row for r in unreadable_birth_dates(master).collect()) == [2, 3, 7, 90]


def test_second_run_of_the_full_load_adds_nothing(spark, sf0001, scratch_dir):
    def run():
        rows = full_load.run_sales_warehouse(spark, sf0001, run_root=scratch_dir)
        facts = spark.table("sales_dw.fact_sales").select("fact_sales_id", "line_id", "feed_seq")
        return sorted(map(str, rows.collect())), sorted(map(str, facts.collect()))

    first = run()
    assert run() == first
    keys = spark.table("sales_dw.fact_sales").select("fact_sales_id")
    assert keys.distinct().count() == keys.count() == len(first[1])
    days = spark.table("sales_dw.dim_dates").select("calendar_date")
    undated = spark.table("sales_dw.fact_sales").filter("order_date IS NOT NULL").join(
        days, F.to_date("order_date") == F.col("calendar_date"), "left_anti"
    )
    assert undated.count() == 0


def test_full_load_writes_each_summary_once(spark, sf0001, scratch_dir):
    from salesmart.warehouse.keyed_table import KeyedTable
    from salesmart.warehouse.summaries import SUMMARIES

    wh = full_load.load_sales_warehouse(spark, sf0001, scratch_dir)
    for name in SUMMARIES:
        summary = KeyedTable(spark, wh.path(name))
        assert summary.version() == 1
        assert str(loads.FILE_BATCH) in summary.loads() and "0" in summary.loads()
    assert loads.stored_facts(wh, 0) == wh.read("fact_sales").filter("load_batch = 0").count() > 0
    assert loads.stored_facts(wh, 99) == 0


def test_one_year_questions_read_one_partition(spark, sf0001, scratch_dir):
    from salesmart.plans import reports

    wh = full_load.load_sales_warehouse(spark, sf0001, scratch_dir)
    facts = wh.read("fact_sales").filter(F.col("order_year") == 2019)
    plan = reports.top_customers(facts, 2019)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_side_tables_are_named_and_show_the_latest_run(spark, sf0001, odd):
    for folder in (sf0001, odd):
        orphans = batch_jobs.check_product_keys(spark, folder)
        named = spark.table("sales_jobs.orphan_sales").select(orphans.columns)
        assert sorted(map(tuple, named.collect())) == sorted(map(tuple, orphans.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stores_keep_their_keys_and_what_later_deliveries_leave_open(spark, folder, scratch_dir):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    inputs = SalesInputs(spark, base)
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    first = loads.load_store_master(inputs.store_master, inputs.valid_rows, wh)
    keys = sorted((r.store_id, r.dim_stores_id) for r in first.collect())
    assert len({key for _, key in keys}) == len(keys) > 0
    again = loads.load_store_master(inputs.store_master.limit(2), inputs.valid_rows.limit(0), wh)
    assert sorted((r.store_id, r.dim_stores_id) for r in again.collect()) == keys
    assert_same(first.drop("dim_stores_id"), base, batch_sql.STORES_SQL)


def test_erased_values_are_in_no_stored_file(spark, sf0001, scratch_dir):
    def run():
        return sorted(map(str, jobs.erase_inactive_customers(spark, sf0001, days=200, run_root=scratch_dir).collect()))

    rows = run()
    assert run() == rows
    erased = jobs.erase_inactive_customers(spark, sf0001, days=200, run_root=scratch_dir).filter("erased")
    ids = [r.customer_id for r in erased.collect()]
    assert ids and erased.filter("coalesce(customer_name, gender, string(age)) IS NOT NULL").count() == 0
    folder = f"{scratch_dir}/warehouse"
    for table, column in (
        ("dim_customers/rows", "customer_name"), ("customer_name_history", "customer_name"),
        ("rejects_customer_master", "birth_date"),
    ):
        stored = spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/{table}")
        assert stored.filter(F.col("customer_id").isin(ids) & F.col(column).isNotNull()).count() == 0


def test_loads_go_on_after_an_erasure(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sale_feed.parquet")
    spark.read.parquet(f"{sf0001}/product_master.parquet").write.parquet(f"{scratch_dir}/product_master.parquet")
    wh = Warehouse(spark, f"{scratch_dir}/run/warehouse")
    for half in (0, 1):
        feed.filter(F.col("feed_seq") % 2 == half).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/sale_feed.parquet"
        )
        facts = stream_jobs.load_sale_stream(spark, scratch_dir, run_root=f"{scratch_dir}/run")
        if half == 0:
            erase_customers(wh, feed.select("customer_id").distinct())
            assert wh.read("rejects_sales").filter("coalesce(customer_name, gender) IS NOT NULL").isEmpty()
    rejects = wh.read("rejects_sales")
    assert {r.batch for r in rejects.select("batch").distinct().collect()} == {0, 1}
    assert rejects.count() + facts.count() == feed.count()


def test_erased_names_are_in_no_line_outcomes(spark, sf0001, scratch_dir):
    inputs, wh = SalesInputs(spark, sf0001), Warehouse(spark, scratch_dir)
    loads.load_warehouse_batch(inputs.pos_file_lines, inputs.product_master, wh)
    named = wh.read("line_outcomes").filter("customer_id IS NOT NULL AND customer_name IS NOT NULL")
    erased = spark.createDataFrame([(named.first().customer_id,)], "customer_id long")
    before = named.count()
    own = named.join(erased, "customer_id", "left_semi").count()
    erase_customers(wh, erased)
    left = wh.read("line_outcomes").filter("customer_id IS NOT NULL AND customer_name IS NOT NULL")
    assert own > 0 and left.count() == before - own
