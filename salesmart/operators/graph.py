"""Connected components of the supplier id / supplier name graph.

Supplier ids and names are many-to-many: one id may be spelled two ways and
one name may belong to several ids. Linking each id to each compared name it
appears with and taking connected components gives one identity per
supplier. Components are found by label propagation with DataFrame joins:
every round moves the smallest label one hop through names and then replaces
each label by that label's own, so long chains take few rounds. Each round's
labels are checkpointed, so lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import compared_name
from salesmart.session import ensure_checkpoint_dir


def supplier_name_edges(valid_rows: DataFrame) -> DataFrame:
    """Distinct (supplier_id, compared name) links of the valid product rows."""
    return (
        valid_rows.filter(F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull())
        .select("supplier_id", compared_name("supplier_name").alias("name_key"))
        .distinct()
    )


def connected_supplier_labels(edges: DataFrame) -> DataFrame:
    """Per supplier id, the smallest supplier id reachable through shared names."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    edges = edges.checkpoint(eager=True)
    labels = edges.select("supplier_id").distinct().withColumn("group_id", F.col("supplier_id"))
    while True:
        by_name = (
            edges.join(labels, "supplier_id")
            .groupBy("name_key")
            .agg(F.min("group_id").alias("_name_group"))
        )
        moved = (
            edges.join(by_name, "name_key")
            .groupBy("supplier_id")
            .agg(F.min("_name_group").alias("group_id"))
            .checkpoint(eager=True)
        )
        further = moved.select(F.col("supplier_id").alias("group_id"), F.col("group_id").alias("_next"))
        moved = (
            moved.join(further, "group_id")
            .select("supplier_id", F.col("_next").alias("group_id"))
            .checkpoint(eager=True)
        )
        changed = (
            moved.alias("n")
            .join(labels.alias("o"), "supplier_id")
            .filter(F.col("n.group_id") != F.col("o.group_id"))
            .limit(1)
            .count()
        )
        labels = moved
        if changed == 0:
            return labels


def supplier_identity_groups(valid_rows: DataFrame) -> DataFrame:
    """Per supplier id: its group (smallest id), group size and distinct names."""
    edges = supplier_name_edges(valid_rows)
    labels = connected_supplier_labels(edges)
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).cast("int").alias("group_size"))
    names = (
        edges.join(labels, "supplier_id")
        .groupBy("group_id")
        .agg(F.countDistinct("name_key").cast("int").alias("group_names"))
    )
    return labels.join(sizes, "group_id").join(names, "group_id").select(
        "supplier_id", "group_id", "group_size", "group_names"
    )
