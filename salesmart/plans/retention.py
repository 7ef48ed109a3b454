"""Which customers are likely to buy again soon."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.order_dates import missing_order_time

FEATURES = ["orders", "silence", "tenure"]


def _histories(facts: DataFrame, until: Column) -> DataFrame:
    """Per customer with a fact before ``until``: order count, days since the last and the first order."""
    def days_since(time: Column) -> Column:
        return F.datediff(until, time)

    return (
        facts.filter(F.col("order_date") < until)
        .groupBy("customer_id")
        .agg(
            F.log1p(F.countDistinct("order_id")).alias("orders"),
            F.log1p(days_since(F.max("order_date"))).alias("silence"),
            F.log1p(days_since(F.min("order_date"))).alias("tenure"),
        )
    )


def predict_returning_customers(facts: DataFrame, until: str, days: int) -> DataFrame:
    """The probability that each earlier customer has an order in the ``days`` days from ``until`` on.

    A logistic regression learns it from the ``days`` days before ``until``, with
    what was known when they began, and is applied to what is known at
    ``until``. Nothing from then on is read. Where the earlier span shows no
    difference between customers, all get the share that returned in it.
    """
    dated = facts.filter(F.col("customer_id").isNotNull() & ~missing_order_time())
    end = F.lit(until).cast("timestamp_ntz")
    start = end - F.make_dt_interval(F.lit(days))
    known = dated.filter(F.col("order_date") < end).select("customer_id", "order_id", "order_date")
    returned = known.filter(F.col("order_date") >= start).select("customer_id").distinct()
    past = _histories(known, start).join(returned.withColumn("label", F.lit(1.0)), "customer_id", "left")
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features").transform
    past = assemble(past.fillna(0.0, ["label"])).select("features", "label").persist()
    share, both = past.agg(F.avg("label"), F.countDistinct("label") == 2).first()
    now = _histories(known, end)
    if not both:
        past.unpersist()
        return now.select("customer_id", F.lit(0.5 if share is None else share).alias("return_probability"))
    model = LogisticRegression(regParam=1e-4).fit(past)
    past.unpersist()
    probability = vector_to_array("probability")[1].alias("return_probability")
    return model.transform(assemble(now)).select("customer_id", probability)
