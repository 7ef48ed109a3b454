"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (long columns ``a`` and ``b``).

    A component is named by its smallest node. Every round a node takes the
    smallest name among its neighbours' and then the name of that name, so
    names travel ever longer ways and long chains need few rounds. Tables are
    written before they are joined, so that adaptive execution can split a node
    with very many links.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names"
    )
    total = None
    while True:
        current = names.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if current == total:
            return names
        total = current
        heard = (
            both.join(names, F.col("b") == F.col("node"))
            .select(F.col("a").alias("node"), "component")
            .union(names)
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        heard = stored(heard, "names")
        further = heard.select(F.col("node").alias("component"), F.col("component").alias("_next"))
        names = stored(
            heard.join(further, "component").select("node", F.col("_next").alias("component")), "names"
        )
