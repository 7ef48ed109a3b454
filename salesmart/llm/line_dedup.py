"""Dropping lines that many documents share, with an index that can forget documents.

The index counts, for every line, the documents that hold it. These exact counts
are a table; the lines found often enough are also kept in cuckoo filters, one
per shard, which are small enough to send to every task. Adding documents raises
counts and inserts lines that reach the limit into the filters, removing
documents lowers counts and deletes lines that fall below it.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.cuckoo import SLOTS, CuckooFilters
from salesmart.llm.storage import stored

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NO_KEY = bytes(16)
# A shard's filter has room for about 100,000 lines in half a megabyte.
SHARD_BUCKETS = 1 << 15
SHARD_LINES = 100_000
# Filters up to this size go to every task; beyond it lines are looked up by a join.
MAX_SENT_BYTES = 64 * 1024 * 1024
COUNTED_AT_ONCE = 200_000


def line_keys(lines: list[bytes], min_chars: int) -> list[bytes]:
    """A 128-bit key per line, alike for lines equal but for outer blanks and the case of A to Z.

    Lines with fewer than ``min_chars`` characters between the blanks have no key.
    """
    keys = []
    for line in lines:
        line = line.strip(WHITE_SPACE).lower()
        long_enough = line and len(line.decode()) >= min_chars
        keys.append(hashlib.md5(line, usedforsecurity=False).digest() if long_enough else NO_KEY)
    return keys


def as_numbers(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)


def lines_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def count_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """``a, b, docs``: the key of every line and how many rows of ``docs`` hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            counts.pop(NO_KEY, None)
            keys = as_numbers(list(counts))
            columns = [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["a", "b", "docs"])

        for batch in batches:
            for text in batch["text"]:
                counts.update(set(line_keys(lines_of(text.as_py()), min_chars)))
                if len(counts) > COUNTED_AT_ONCE:
                    yield flushed()
        yield flushed()

    found = docs.select("text").mapInArrow(count, "a long, b long, docs long")
    return found.groupBy("a", "b").agg(F.sum("docs").alias("docs"))


@dataclass(frozen=True)
class LineIndex:
    """Lines of the documents added so far. Changing it gives a new index; the old one stays valid.

    ``counts`` has ``a, b, docs`` per line, ``filters`` the slots of each shard for
    the lines in at least ``min_docs`` documents. Both are stored tables.
    """

    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 10, min_chars: int = 1) -> LineIndex:
        """An index without documents. Lines under ``min_chars`` characters never count."""
        counts = spark.createDataFrame([], "a long, b long, docs long")
        return cls(counts, spark.createDataFrame([], "shard long, slots binary"), 1, min_docs, min_chars)

    def add(self, docs: DataFrame) -> LineIndex:
        """The index with the lines of ``docs`` counted; every row is a document."""
        return self._changed(docs, 1)

    def remove(self, docs: DataFrame) -> LineIndex:
        """The index as it would be had ``docs``, added before, never been added."""
        return self._changed(docs, -1)

    def repeated(self) -> DataFrame:
        """Keys of the lines in at least ``min_docs`` documents."""
        return self.counts.filter(F.col("docs") >= self.min_docs).select("a", "b")

    def _changed(self, docs: DataFrame, sign: int) -> LineIndex:
        changes = count_lines(docs, self.min_chars).select("a", "b", (sign * F.col("docs")).alias("docs"))
        merged = (
            self.counts.withColumn("before", F.col("docs"))
            .unionByName(changes.withColumn("before", F.lit(0).cast("long")))
            .groupBy("a", "b")
            .agg(F.sum("docs").alias("docs"), F.sum("before").alias("before"))
        )
        merged = stored(merged.filter("docs > 0 or before > 0"), "line-counts")
        is_in, was_in = F.col("docs") >= self.min_docs, F.col("before") >= self.min_docs
        lines = merged.filter(is_in).count()
        shards = max(self.shards, 1 << max(0, (lines // SHARD_LINES).bit_length()))
        moved, filters = merged.filter(is_in != was_in), self.filters
        if shards > self.shards:  # more shards: fill new filters with all lines
            moved, filters = merged.filter(is_in), filters.limit(0)
        filters = stored(_update_filters(filters, moved.select("a", "b", is_in.alias("enters")), shards), "line-filters")
        return replace(self, counts=merged.filter("docs > 0").drop("before"), filters=filters, shards=shards)


def _update_filters(filters: DataFrame, changes: DataFrame, shards: int) -> DataFrame:
    """Filters after inserting the lines that enter and deleting those that leave."""

    def update(changes: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
        shape = (1, SHARD_BUCKETS, SLOTS)
        slots = np.frombuffer(before["slots"][0], np.uint32) if len(before) else np.zeros(shape, np.uint32)
        own = CuckooFilters(slots.reshape(shape).copy())
        keys, enters = changes[["a", "b"]].to_numpy(np.int64), changes["enters"].to_numpy(bool)
        own.delete(np.ascontiguousarray(keys[~enters]))
        if not own.insert(np.ascontiguousarray(keys[enters])):
            raise ValueError("a shard has more lines than its filter can hold")
        shard = (before if len(before) else changes)["shard"][0]
        return pd.DataFrame({"shard": [shard], "slots": [own.slots.tobytes()]})

    changes = changes.withColumn("shard", F.col("a").bitwiseAND(F.lit(shards - 1).cast("long")))
    return (
        changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(update, "shard long, slots binary")
    )


def _false_finds(index: LineIndex, filters: CuckooFilters) -> set[bytes]:
    """Keys of counted lines that the filters hold by mistake: about 2 in a billion lines."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            yield batch.filter(pa.array(filters.contains(keys)))

    rare = index.counts.filter(F.col("docs") < index.min_docs).select("a", "b")
    return {np.array(row, np.int64).tobytes() for row in rare.mapInArrow(find, "a long, b long").collect()}


def _cut(
    batches: Iterator[pa.RecordBatch], min_chars: int, repeated: Callable[[pa.RecordBatch, list[list[bytes]]], list]
) -> Iterator[pa.RecordBatch]:
    """Texts without the lines for which ``repeated`` gives true, and how many there were."""
    for batch in batches:
        texts = [lines_of(text.as_py()) for text in batch["text"]]
        drops = repeated(batch, [line_keys(lines, min_chars) for lines in texts])
        kept = [
            b"\n".join(line for line, drop in zip(lines, own, strict=True) if not drop)
            for lines, own in zip(texts, drops, strict=True)
        ]
        yield pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(kept, pa.string()),
                pa.array([len(lines) for lines in texts], pa.int64()),
                pa.array([int(np.count_nonzero(own)) for own in drops], pa.int64()),
            ],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )


CUT_SCHEMA = "doc_id long, text string, n_lines long, n_dropped long"


def drop_repeated_lines(docs: DataFrame, index: LineIndex, max_sent_bytes: int = MAX_SENT_BYTES) -> DataFrame:
    """The texts of ``docs`` without the lines that ``index`` has in many documents.

    All occurrences go; the other lines stay as they are, joined by line breaks.
    Exact for documents that the index has counted. A null or empty text is one
    empty line. Rows with a null or repeated ``doc_id`` are documents like any
    other, and further columns are ignored. While the filters are within
    ``max_sent_bytes`` they go to every task; else a join finds the lines.

    Returns ``doc_id, text, n_lines, n_dropped`` per row, lines counted before dropping.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = index.filters.agg(F.sum(F.length("slots"))).first()[0] or 0
    if size > max_sent_bytes:
        return _cut_by_join(docs, index)
    slots = np.zeros((index.shards, SHARD_BUCKETS, SLOTS), np.uint32)
    for row in index.filters.collect():
        slots[row.shard] = np.frombuffer(row.slots, np.uint32).reshape(slots.shape[1:])
    filters = CuckooFilters(slots)
    sent = docs.sparkSession.sparkContext.broadcast((filters, _false_finds(index, filters)))
    min_chars = index.min_chars

    def look_up(batch: pa.RecordBatch, keys: list[list[bytes]]) -> list:
        filters, mistakes = sent.value
        flat = [key for own in keys for key in own]
        found = filters.contains(as_numbers(flat))
        for at in np.flatnonzero(found):
            found[at] = flat[at] != NO_KEY and flat[at] not in mistakes
        return np.split(found, np.cumsum([len(own) for own in keys])[:-1])

    return docs.mapInArrow(lambda batches: _cut(batches, min_chars, look_up), CUT_SCHEMA)


def _cut_by_join(docs: DataFrame, index: LineIndex) -> DataFrame:
    """:func:`drop_repeated_lines` for any number of repeated lines."""
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    min_chars = index.min_chars

    def keys_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["_row"].to_pylist(), batch["text"], strict=True):
                keys = as_numbers(sorted(set(line_keys(lines_of(text.as_py()), min_chars))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row] * len(keys), pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1])], ["_row", "a", "b"]
                )

    found = docs.select("_row", "text").mapInArrow(keys_of, "_row long, a long, b long")
    listed = (
        found.join(index.repeated(), ["a", "b"], "left_semi")
        .groupBy("_row")
        .agg(F.collect_list(F.struct("a", "b")).alias("_listed"))
    )

    def look_up(batch: pa.RecordBatch, keys: list[list[bytes]]) -> list:
        drops = []
        for own, found in zip(keys, batch["_listed"].to_pylist(), strict=True):
            drop = {np.array([k["a"], k["b"]], np.int64).tobytes() for k in found or []}
            drops.append([key in drop for key in own])
        return drops

    return (
        docs.join(listed, "_row", "left")
        .select("doc_id", "text", "_listed")
        .mapInArrow(lambda batches: _cut(batches, min_chars, look_up), CUT_SCHEMA)
    )
