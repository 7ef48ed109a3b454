"""Mixing sources to target weights.

Every document gets a hash-random key. Within its source, documents are
ranged by that key and the running sum of their sizes says which of them the
source's budget reaches. A budget above the source's size repeats whole
passes ("epochs") first; the last pass is cut inside the document where the
budget ends, so each source gives exactly its budget of words.

The running sum is distributed: keys are uniform, so equal key ranges
("blocks") hold about equally many documents of a source, however large that
source is. Sums inside blocks and sums over blocks both touch about the
square root of the number of documents at a time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

# White space that separates words: space and the ASCII controls 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"
BEFORE_WORD = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: Sequence[float], max_repeats: int
) -> DataFrame:
    """Add ``target`` to one row per source with columns ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the sum of all sizes by weight. No target exceeds ``max_repeats`` times its
    source's size; what the limit cuts off is shared again by weight. That is
    one level: the words per unit of weight that every unlimited source gets.
    With sources ordered by limit / weight, the level left over after
    limiting the first k of them is highest at the right k.

    The windows run over one row per source, not over documents.
    """
    ranked = totals.withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int")
    )
    limited = ranked.withColumn("_weight", weight).withColumn(
        "_limit", F.col("source_size") * float(max_repeats)
    )
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    everything = Window.orderBy(F.lit(0)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    limited_before = F.coalesce(
        F.sum("_limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("_all", F.sum("source_size").over(everything)).withColumn(
        "_level", (F.col("_all") - limited_before) / weight_left
    )
    level = F.max("_level").over(everything)
    return levels.withColumn(
        "target", F.least("_limit", level * F.col("_weight"))
    ).select("source", "source_size", "target")


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mixture takes.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored. Returns ``doc_id, size, source_size, target, taken`` with one row
    per input row. ``taken`` counts repeats: 2.5 times the size means two whole
    copies and the first half. Null and empty texts have size 0 and give
    nothing; a null source is a source of its own. Rows that repeat a doc_id
    are counted one by one. The result depends only on the rows and ``seed``.
    """
    # Spark hashes and joins on the queue name, so that a null source is an ordinary key.
    queue = F.coalesce(F.concat(F.lit("s"), F.col("source")), F.lit(""))
    sizes = stored(
        docs.select("doc_id", "source", queue.alias("_queue"), word_count(F.col("text")).alias("size")),
        "mixture-sizes",
    )
    blocks = max(1, math.isqrt(sizes.count()))
    key = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)
    keyed = sizes.withColumn("_key", key).withColumn(
        "_block", F.least(F.lit(blocks - 1), F.floor(F.col("_key") / float(2**63) * blocks))
    )

    block_sizes = keyed.groupBy("_queue", "source", "_block").agg(F.sum("size").alias("_block_size"))
    totals = sizes.groupBy("_queue", "source").agg(F.sum("size").alias("source_size"))
    targets = totals.select("_queue", "source").join(
        source_targets(totals.select("source", "source_size"), weights, max_repeats)
        .withColumn("_queue", queue).drop("source"),
        "_queue",
    )
    earlier_blocks = Window.partitionBy("_queue").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        block_sizes.drop("source")
        .withColumn("_offset", F.coalesce(F.sum("_block_size").over(earlier_blocks), F.lit(0)))
        .join(targets.drop("source"), "_queue")
        .select("_queue", "_block", "_offset", "source_size", "target")
    )

    earlier = Window.partitionBy("_queue", "_block").orderBy("_key", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = keyed.withColumn("_inside", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(
        offsets, ["_queue", "_block"]
    )
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - F.col("_offset") - F.col("_inside")
    taken = passes * F.col("size") + F.least(F.greatest(left, F.lit(0)), F.col("size"))
    return placed.select(
        "doc_id", "size", "source_size", F.col("target").cast("double"), taken.cast("long").alias("taken")
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: the input's rows and columns, repeated and cut as planned.

    A document taken 2.5 times comes as two whole rows and one whose text ends
    after half of its words. Documents that the mixture does not reach, and
    those without words, are left out. Rows that share a doc_id, or have none, are
    taken as often as the one taken most. ``options`` go to :func:`plan_mixture`.
    """
    plan = (
        plan_mixture(docs, **options)
        .filter("taken > 0")
        .groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"))
        .agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    )
    # Packed up, the columns of documents can't clash with those of the plan.
    packed = docs.select(
        F.struct("*").alias("doc"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id")
    )
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    mixed = packed.join(plan, "id").withColumn("copy", F.explode(copies))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    beginning = F.array_join(
        F.slice(F.split("doc.text", BEFORE_WORD), F.lit(1), words.cast("int")), ""
    )
    text = F.when(words >= F.col("size"), F.col("doc.text")).otherwise(beginning)
    return mixed.select(*[(text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
