"""Approximate aggregates against exact answers, and the analytic jobs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import types as T

from salesmart.plans import jobs
from salesmart.plans.inputs import SalesInputs
from salesmart.plans import reference_sql as sql
from tests.compare import assert_same, duckdb_rows

FACTS = T.StructType(
    [
        T.StructField("feed_seq", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("quantity_ordered", T.IntegerType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    approx = {
        (r[0], r[1], r[2]): r[3]
        for r in jobs.approx_distinct_customers_per_store_month(spark, base).collect()
    }
    _, exact = duckdb_rows(base, sql.EXACT_DISTINCT_CUSTOMERS_SQL)
    assert set(approx) == {(r[0], r[1], r[2]) for r in exact}
    for store, year, month, n in exact:
        assert abs(approx[(store, year, month)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_within_rank_error(spark, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    result = {r.store_id: r for r in jobs.approx_amount_quantiles_per_store(spark, base).collect()}
    _, rows = duckdb_rows(base, sql.SALE_TOTALS_BY_STORE_SQL)
    by_store: dict = {}
    for store, total in rows:
        by_store.setdefault(store, []).append(total)
    assert set(result) == set(by_store)
    for store, values in by_store.items():
        values.sort()
        n = len(values)
        assert result[store].sale_lines == n
        for q, got in ((0.5, result[store].p50), (0.9, result[store].p90), (0.99, result[store].p99)):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got <= values[hi - 1]


@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_hitters_meet_their_bounds(spark, sf001, share):
    found = {
        r.product_id: r.units_estimate
        for r in jobs.approx_heavy_hitter_products(spark, sf001, share=share).collect()
    }
    _, rows = duckdb_rows(sf001, sql.UNITS_BY_PRODUCT_SQL)
    exact = dict(rows)
    total = sum(exact.values())
    threshold = share * total
    for product, units in exact.items():
        if units >= threshold:
            assert product in found
        if units < 0.9 * threshold:
            assert product not in found
    for product, estimate in found.items():
        assert abs(estimate - exact[product]) <= 0.01 * exact[product]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_frequent_pairs_match_reference_sql(spark, folder):
    from tests.conftest import data_root

    base = f"{data_root()}/{folder}"
    assert_same(jobs.frequent_product_pairs(spark, base), base, sql.FREQUENT_PRODUCT_PAIRS_SQL)


def _facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def _at(year, month, day=1):
    return dt.datetime(year, month, day, 12, 0)


def test_recommendations_are_new_products_that_customers_go_on_to_buy(spark, sf001):
    facts = jobs.enrich_sales(spark, sf001).filter("customer_id IS NOT NULL").select(
        "customer_id", "product_id", "order_date"
    ).toPandas()
    early = facts[facts.order_date < "2020-07-01"]
    bought = early.groupby("customer_id").product_id.agg(set)
    products = early.product_id.nunique()
    found = jobs.recommend_products(spark, sf001, until="2020-07-01").toPandas()
    advice = found.sort_values("rank").groupby("customer_id")
    assert (advice.size() == (products - bought.map(len)).clip(upper=5)).all()
    assert all(rows.score.is_monotonic_decreasing for _, rows in advice)
    chosen = advice.product_id.agg(list)
    assert all(len(set(chosen[c])) == len(chosen[c]) and not bought[c] & set(chosen[c]) for c in chosen.index)

    popular = early.drop_duplicates(["customer_id", "product_id"]).product_id.value_counts().index
    later = facts[facts.order_date >= "2020-07-01"].groupby("customer_id").product_id.agg(set)
    new = {c: later[c] - bought[c] for c in chosen.index if c in later.index and later[c] - bought[c]}
    hits = sum(bool(new[c] & set(chosen[c])) for c in new)
    by_popularity = sum(bool(new[c] & set([p for p in popular if p not in bought[c]][:5])) for c in new)
    assert hits >= by_popularity / 4


def test_recommendations_are_the_exact_best(spark, sf0001):
    from salesmart.plans.inputs import SalesInputs

    bought = SalesInputs(spark, sf0001).enriched.filter("customer_id IS NOT NULL").select(
        "customer_id", "product_id", "store_id"
    ).distinct().toPandas()
    buyers = bought.product_id.value_counts()
    store = bought.drop_duplicates("product_id").set_index("product_id").store_id.fillna(-1)
    found = jobs.recommend_products(spark, sf0001).toPandas().sort_values("rank").groupby("customer_id")
    for customer, own in bought.fillna(-1).groupby("customer_id"):
        share = own.store_id.value_counts() / len(own)
        new = [p for p in buyers.index if p not in set(own.product_id)]
        scores = {p: buyers[p] * (1 + share.get(store[p], 0)) for p in new}
        best = sorted(new, key=lambda p: (-round(scores[p], 9), p))[:5]
        rows = found.get_group(customer)
        assert [round(x, 6) for x in rows.score] == [round(scores[p], 6) for p in best]


def test_tasks_of_recommendations_grow_in_number_with_the_rows(spark, sf0001, monkeypatch):
    from salesmart.plans import recommendations

    expected = sorted(jobs.recommend_products(spark, sf0001).collect())
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(recommendations, "BROADCAST_PRODUCTS", 0)
    found = jobs.recommend_products(spark, sf0001)
    assert found.rdd.getNumPartitions() > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(found.collect()) == expected


def test_returning_customers_are_ranked_and_their_share_is_met(spark, sf001):
    facts = jobs.enrich_sales(spark, sf001).filter(
        "customer_id IS NOT NULL AND order_date > '1970-01-01'"
    ).select("customer_id", "order_id", "order_date").toPandas()
    early = facts[facts.order_date < "2020-07-01"].groupby("customer_id").order_id.nunique()
    later = facts[(facts.order_date >= "2020-07-01") & (facts.order_date < "2020-09-29")]
    returns = early.index.isin(later.customer_id)
    found = jobs.predict_returning_customers(spark, sf001).toPandas().set_index("customer_id")
    assert sorted(found.index) == sorted(early.index)
    chance = found.return_probability.reindex(early.index)
    assert chance.between(0, 1).all() and abs(chance.mean() - returns.mean()) <= 0.05

    def ranked(values):  # share of pairs of a returning and another customer in the right order
        places = values.rank()
        n = returns.sum()
        return (places[returns].sum() - n * (n + 1) / 2) / (n * (len(values) - n))

    assert ranked(chance) >= ranked(early) - 0.03
