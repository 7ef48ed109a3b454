"""Tables changed by key: touched buckets only, atomic switches, and the loads built on them."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.cleansing import clean_sale_feed, valid_product_rows
from salesmart.operators.dimensions import product_price_history
from salesmart.sources.tables import read_product_master, read_sale_feed
from salesmart.warehouse import loads
from salesmart.warehouse.customers import customer_table, dimension_rows, merge_customers
from salesmart.warehouse.keyed_table import KeyedTable, Loads
from salesmart.warehouse.store import Warehouse
from salesmart.warehouse.summaries import SUMMARIES, refresh_summaries


def rows(df):
    return sorted(map(repr, df.collect()))


def test_one_customer_changes_one_bucket(spark, sf0001, scratch_dir):
    feed = clean_sale_feed(read_sale_feed(spark, sf0001))
    table = customer_table(spark, scratch_dir)
    merge_customers(table, feed, "all")
    before, folders = rows(table.read()), table.bucket_folders()
    assert len(folders) == table.buckets
    # A made-up later line of one customer.
    one = feed.filter("customer_id is not null and order_date is not null").limit(1).select(
        *[c for c in feed.columns if c not in ("order_date", "customer_name")],
        F.lit("2030-01-01").cast("timestamp_ntz").alias("order_date"), F.lit("New Name").alias("customer_name"),
    )
    merge_customers(table, one, "later")
    changed = [b for b, path in table.bucket_folders().items() if path != folders[b]]
    assert len(changed) == 1 and dimension_rows(table).filter("customer_name = 'New Name'").count() == 1
    after = rows(table.read())
    assert len(set(after) - set(before)) == 1 and len(after) == len(before)
    assert not merge_customers(table, one, "later") and rows(table.read()) == after


def test_stopped_merge_leaves_the_old_table(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, scratch_dir, ["k"], "id")
    new = spark.createDataFrame([(k, None) for k in range(50)], "k long, id long")

    def union(current: DataFrame | None, changes: DataFrame) -> DataFrame:
        return changes if current is None else current.unionByName(changes)

    table.merge(new, union, ["first"])
    before = rows(table.read())
    with monkeypatch.context() as stopped:
        stopped.setattr(KeyedTable, "_write_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(new.withColumn("k", F.col("k") + 50), union, ["second"])
    assert rows(table.read()) == before
    assert "first" in table.loads() and "second" not in table.loads()
    table.merge(new.withColumn("k", F.col("k") + 50), union, ["second"])
    ids = [r.id for r in table.read().collect()]
    assert len(set(ids)) == len(ids) == 100 and None not in ids


def test_numbered_loads_stay_few_entries():
    names = ["files", *(f"feed-{n}" for n in range(12)), "2020-01-09", "2020-01-10", "-1", "7", "feed-20"]
    done = Loads()
    for name in reversed(names):
        done = done.with_loads([name, name])
    assert all(name in done for name in names)
    assert not any(name in done for name in ["file", "feed-12", "feed-", "feed-01", "2020-01-1", "1", "feed-0x"])
    assert done.spans["feed-0"] == [[0, 11], [20, 20]]
    assert done.largest("feed-") == 20 and done.largest("products-") is None


def test_keyed_tables_are_named_at_their_current_version(spark, sf0001, scratch_dir):
    wh = Warehouse(spark, scratch_dir, "keyed_case")
    valid = valid_product_rows(read_product_master(spark, sf0001))
    half = valid.approxQuantile("md_row", [0.5], 0.0)[0]
    for part in ("md_row <= {}", "md_row > {}"):
        merged = loads.merge_product_delivery(wh, valid.filter(part.format(half)))
        named = spark.table("keyed_case.current_products")
        assert rows(named.select(merged.columns)) == rows(merged)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_split_gives_the_same_price_history(spark, folder, scratch_dir):
    from tests.conftest import data_root

    valid = valid_product_rows(read_product_master(spark, f"{data_root()}/{folder}"))
    wh = Warehouse(spark, scratch_dir, "price_case")
    for part in (2, 0, 1, 1):  # out of order, and one delivery twice
        history = loads.merge_price_delivery(wh, valid.filter(F.col("md_row") % 3 == part))
    want = product_price_history(valid)
    assert rows(history.select(want.columns)) == rows(want)


def test_summaries_take_in_new_loads_and_new_product_rows(spark, sf0001, scratch_dir):
    valid = valid_product_rows(read_product_master(spark, sf0001))
    half = valid.approxQuantile("md_row", [0.5], 0.0)[0]
    some = valid.filter(F.col("md_row") <= half)
    facts = clean_sale_feed(read_sale_feed(spark, sf0001)).withColumn("load_batch", F.col("feed_seq") % 3)
    wh, whole = (Warehouse(spark, f"{scratch_dir}/{name}", "summary_case") for name in ("parts", "whole"))
    first = facts.filter("load_batch = 0")
    refresh_summaries(wh, first, some)
    refresh_summaries(wh, first, some)
    refresh_summaries(wh, facts, valid)  # two more loads, and products delivered since
    refresh_summaries(wh, facts, valid)
    for name in SUMMARIES:
        expected = loads.materialize_summary(whole, name, facts, valid)
        assert rows(wh.read(name).select(expected.columns)) == rows(expected)
