"""Grouping words that differ by one letter under their most frequent spelling.

Every word is a path in the tree of all words and, read backwards, one in the
tree of all reversed words. The nodes of both trees are numbered. Two words
differ by one letter exactly if a prefix node and a suffix node of one meet a
pair of the other with a letter skipped in one of them or in both, so near words
are found by equal pairs of integers. Nodes on the path of one word only can't
meet and are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.storage import checkpointed, stored

LETTERS = "A-Za-zÀ-ÿ"
COUNTED_AT_ONCE = 200_000
NUMBERED_AT_ONCE = 20_000


def count_words(docs: DataFrame, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: all runs of Latin letters in ``text`` of at least ``min_chars``, found ``min_count`` times.

    A to Z are lower-cased. Null texts have no words; other columns are ignored.
    """
    pattern = f"[{LETTERS}]{{{min_chars},}}"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = re.compile(pattern), Counter()

        def flushed() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # bytes.lower() changes the letters A to Z only.
                counts.update(words.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flushed()
        yield flushed()

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def number_nodes(words: DataFrame) -> DataFrame:
    """``word_id, nodes``: the tree nodes on each word's path that other words share, root first.

    ``words`` (``word_id, word``) must be checkpointed, sorted over its
    partitions. A node that words of two partitions share lies on the path of
    the last word of the first of them, so those few paths are numbered up
    front and every partition numbers the rest by itself.
    """
    lasts = words.groupBy(F.spark_partition_id()).agg(F.max("word")).collect()
    shared: dict[str, int] = {}
    for _, word in lasts:
        for end in range(len(word) + 1):
            shared.setdefault(word[:end], -1 - len(shared))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b["word_id"].to_pylist(), b["word"].to_pylist(), strict=True))
        fresh = TaskContext.get().partitionId() << 40
        ids: list[int] = []
        paths: list[list[int]] = []
        path: list[int] = []
        common = -1  # letters shared with the word before; not even the root is numbered yet
        for (word_id, word), (_, following) in pairwise(chain(rows, [(None, "")])):
            ahead = len(commonprefix([word, following]))
            depth = max(common, ahead)
            while depth < len(word) and word[: depth + 1] in shared:
                depth += 1
            path = path[: common + 1]
            for end in range(common + 1, depth + 1):
                fresh += 1
                path.append(shared.get(word[:end], fresh))
            ids.append(word_id)
            paths.append(path)
            common = ahead
            if len(ids) >= NUMBERED_AT_ONCE:
                yield _numbered(ids, paths)
                ids, paths = [], []
        yield _numbered(ids, paths)

    return words.select("word_id", "word").mapInArrow(number, "word_id long, nodes array<long>")


def _numbered(ids: list[int], paths: list[list[int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(paths, pa.list_(pa.int64()))], ["word_id", "nodes"]
    )


def _in_order(words: DataFrame) -> DataFrame:
    """``words`` checkpointed, sorted by ``word`` over all partitions."""
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return words.repartitionByRange(parts, "word").sortWithinPartitions("word")


# Pairs of a word: ``role`` is 2 for a cut between two letters, else a letter is
# skipped, 1 if it is the last of a run of equal letters. Skipping any letter of
# a run gives the same word, so only the last one may meet a cut.
PAIRS = """
inline(concat(
    transform(
        if(greatest(0, chars - size(back)) < least(chars, size(ahead)),
           sequence(greatest(0, chars - size(back)), least(chars, size(ahead)) - 1), array()),
        i -> struct(ahead[i] as prefix, back[chars - 1 - i] as suffix,
                    if(substr(word, i + 1, 1) = substr(word, i + 2, 1), 0, 1) as role)),
    transform(
        if(greatest(0, chars + 1 - size(back)) < least(chars + 1, size(ahead)),
           sequence(greatest(0, chars + 1 - size(back)), least(chars + 1, size(ahead)) - 1), array()),
        i -> struct(ahead[i] as prefix, back[chars - i] as suffix, 2 as role))))
"""

# For each word at a pair: how many others are near it there, and the most frequent.
# A pair has at most one word per letter and one without a skipped letter.
MEETINGS = """
inline(transform(words, own -> struct(
    -own.rank.minus_id as word_id,
    size(filter(words, other -> other.rank != own.rank and abs(other.role - own.role) < 2)) as n_near,
    array_max(transform(
        filter(words, other -> other.rank != own.rank and abs(other.role - own.role) < 2),
        other -> other.rank)) as best)))
"""


def group_spellings(counts: DataFrame, ratio: int = 10) -> DataFrame:
    """Lead every word of ``counts`` (distinct ``word``, and ``n``) to its usual spelling.

    Words are near if one inserted, deleted or replaced letter separates them. A
    word's form is its near word of largest ``n`` (ties: first in code-point
    order), if that is at least ``ratio`` times its own. ``root`` follows forms
    to the last; a word without form is its own root.

    Returns ``word, form, root, n, n_near, form_n`` per word. An empty table
    gives none.
    """
    # Ids rise in the order of words.
    words = checkpointed(_in_order(counts.select("word", "n")).withColumn("word_id", F.monotonically_increasing_id()))
    backwards = checkpointed(_in_order(words.select("word_id", F.reverse("word").alias("word"))))
    paths = (
        words.join(number_nodes(words).withColumnRenamed("nodes", "ahead"), "word_id")
        .join(number_nodes(backwards).withColumnRenamed("nodes", "back"), "word_id")
        .withColumn("chars", F.length("word"))
    )
    rank = F.struct("n", (-F.col("word_id")).alias("minus_id")).alias("rank")
    near = (
        paths.select(rank, F.expr(PAIRS))
        .groupBy("prefix", "suffix")
        .agg(F.collect_list(F.struct("rank", "role")).alias("words"))
        .filter(F.size("words") > 1)
        .select(F.expr(MEETINGS))
        .groupBy("word_id")
        .agg(F.sum("n_near").alias("n_near"), F.max("best").alias("best"))
    )
    found = stored(
        words.join(near, "word_id", "left").select(
            "word_id",
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best")).alias("best"),
        ),
        "near-words",
    )
    links = found.filter("best is not null").select("word_id", (-F.col("best.minus_id")).alias("form_id"))
    names = found.select(F.col("word_id").alias("form_id"), F.col("word").alias("form"))
    root_names = found.select(F.col("word_id").alias("root_id"), F.col("word").alias("root"))
    forms = links.join(names, "form_id").join(_last_forms(links), "word_id").join(root_names, "root_id")
    return found.join(forms, "word_id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n")
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """``word_id, root_id``: where following ``form_id`` ends. Each round doubles the steps taken."""
    roots = stored(links.select("word_id", F.col("form_id").alias("root_id")), "roots")
    while True:
        further = roots.select(F.col("word_id").alias("root_id"), F.col("root_id").alias("_next"))
        if roots.join(further, "root_id", "left_semi").isEmpty():
            return roots
        roots = stored(
            roots.join(further, "root_id", "left").select("word_id", F.coalesce("_next", "root_id").alias("root_id")),
            "roots",
        )
