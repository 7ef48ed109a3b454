"""The shared derived inputs of the batch jobs, built lazily from one folder.

``SalesInputs`` names each derived DataFrame once (valid product rows, the
cleaned feed, enriched sales, facts, joined rows) so the jobs compose the
same plans. Nothing is computed until a job runs an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators.cleansing import clean_sale_feed, valid_product_rows
from salesmart.operators.joins import enrich_sales, sale_facts, star_join
from salesmart.sources.tables import (
    read_customer_master,
    read_pos_file_lines,
    read_product_master,
    read_sale_feed,
    read_store_master,
)


class SalesInputs:
    """Raw tables of one input folder and the DataFrames derived from them.

    Jobs that use no order time set ``order_times`` to False: the feed's
    ``order_date`` then stays unparsed text, which their scans leave out.
    """

    def __init__(self, spark: SparkSession, base_dir: str, order_times: bool = True):
        self.spark = spark
        self.base_dir = base_dir
        self.order_times = order_times

    @cached_property
    def product_master(self) -> DataFrame:
        return read_product_master(self.spark, self.base_dir)

    @cached_property
    def sale_feed(self) -> DataFrame:
        return read_sale_feed(self.spark, self.base_dir)

    @cached_property
    def pos_file_lines(self) -> DataFrame:
        return read_pos_file_lines(self.spark, self.base_dir)

    @cached_property
    def customer_master(self) -> DataFrame:
        return read_customer_master(self.spark, self.base_dir)

    @cached_property
    def store_master(self) -> DataFrame:
        return read_store_master(self.spark, self.base_dir)

    @cached_property
    def valid_rows(self) -> DataFrame:
        """Cleaned product master rows that can be stored."""
        return valid_product_rows(self.product_master)

    @cached_property
    def clean_feed(self) -> DataFrame:
        """The sale feed, with order times parsed unless the job uses none."""
        return clean_sale_feed(self.sale_feed) if self.order_times else self.sale_feed

    @cached_property
    def enriched(self) -> DataFrame:
        """Enriched sales: one row per sale with a known product."""
        return enrich_sales(self.clean_feed, self.valid_rows)

    @cached_property
    def facts(self) -> DataFrame:
        """Fact rows, as the sale stream load stores them."""
        return sale_facts(self.enriched)

    @cached_property
    def joined(self) -> DataFrame:
        """Facts joined to every valid product row of their product.

        A sale is a fact exactly when its product has a valid row, so joining
        the cleaned feed with all valid rows gives the joined rows in one
        join instead of enriching first.
        """
        sales = self.clean_feed.select(
            "feed_seq", "order_id", "order_date", "product_id", "customer_id", "quantity_ordered"
        )
        return star_join(sales, self.valid_rows)
