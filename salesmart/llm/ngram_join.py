"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

The join is exact. Equal sets are reduced to one first. Then a size-aware
heavy-light join finds candidates:

* A set of n shingles can differ from a similar one in at most a fifth of
  them (at a similarity of 0.8). Sets with more shingles that occur nowhere
  else drop out. To see that, it suffices to count part of all shingles.
* Light sets list all subsets that they could share with a similar set. Two
  similar light sets have one in common.
* Heavy sets scan the inverted lists of their rarest shingles, as many as
  they can lack plus one. Two similar sets meet in one of these lists.
* The boundary between both is where the estimated number of listed subsets
  and scanned list entries is least.

Where only two or three sets meet, each pair is tested by small sketches that
tell how much two sets differ at least, so weak candidates don't chain up. The
candidates left, directly or through others, form a family. Families are
compared in blocks, each pair by its exact overlap, and similar documents are
linked into components. Copies and families of any size are spread over tasks;
only the links that hold a component together leave them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.hashing import WHITE_SPACE, TokenHasher, mix, text_chunks
from salesmart.llm.storage import stored
from salesmart.operators.joins import broadcast_if_small

NGRAM = 5
PERCENT = 80
# Share of all shingles whose occurrences are counted to find sets without a partner.
COUNTED = 0.3
# Upper bounds of what one comparison task holds of a family, twice.
BLOCK_SETS = 512
BLOCK_SHINGLES = 400_000
LIGHT_LIMITS = (5, 10, 15)


class Shingler:
    """Sets of word n-grams as sorted arrays of 64-bit hashes."""

    def __init__(self):
        self.upper = np.arange(256)
        self.upper[65:91] += 32  # A to Z as a to z
        self.upper = self.upper.astype(np.uint8)
        self.hasher = TokenHasher(~WHITE_SPACE)
        self.factors = mix(np.arange(1, NGRAM + 1, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_chunks(texts):
            words, places = self.hasher(self.upper[data], offsets)
            count = max(len(words) - NGRAM + 1, 0)
            sums = np.zeros(count, np.uint64)
            for place, factor in enumerate(self.factors):
                sums += words[place : place + count] * factor
            shingles = mix(sums)
            for begin, end in zip(places[:-1], places[1:], strict=True):
                if end - begin >= NGRAM:
                    yield np.unique(shingles[begin : end - NGRAM + 1])
                elif end > begin:
                    short = words[begin:end] * self.factors[: end - begin]
                    yield mix(short.sum(keepdims=True) + np.uint64(end - begin))
                else:
                    yield np.zeros(0, np.uint64)


def _counted(hashes: np.ndarray) -> np.ndarray:
    return hashes[hashes < np.uint64(COUNTED * 2**64)]


def _set_key(hashes: np.ndarray) -> int:
    """A hash of the whole set as a signed number."""
    return int(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64))


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, set_key, n_shingles`` of each row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            rows = [(_set_key(s), len(s)) for s in shingler(batch["text"])]
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "set_key", "n_shingles"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, set_key long, n_shingles long")


def count_alone(docs: DataFrame) -> DataFrame:
    """``set_key, n_alone``: how many of a set's counted shingles no other set has.

    A shingle is in one set only if the smallest and the largest key of its
    sets are equal. Every task sends these two per shingle, however many
    documents have it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = {_set_key(s): _counted(s) for s in shingler(batch["text"])}
            hashes = np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            keys = np.repeat(np.array(list(sets), np.int64), [len(s) for s in sets.values()])
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(keys)], ["hash", "set_key"]
            )

    shingles = docs.select("text").mapInArrow(run, "hash long, set_key long")
    return (
        shingles.groupBy("hash")
        .agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("_last"))
        .filter("set_key = _last")
        .groupBy("set_key")
        .agg(F.count(F.lit(1)).alias("n_alone"))
    )


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of hashes fall on them, at least two bits a hash.

    Each shingle that only one of two sets has flips one bit, so sets differ in
    at least as many shingles as their sketches in bits.
    """
    bits = 64 << (max(len(hashes) // 16, 1).bit_length() - 1)
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``doc_id, n, hashes, sketch`` with the whole set of each row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            sets = list(shingler(batch["text"]))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.view(np.int64) for s in sets], longs),
                    pa.array([parity_sketch(s) for s in sets], longs),
                ],
                ["doc_id", "n", "hashes", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n long, hashes array<long>, sketch array<long>"
    )


def spare(n: int) -> int:
    """How many of its n shingles a set can lack in a similar one."""
    return n * (100 - PERCENT) // 100


def subset_count(n: int) -> int:
    """Number of subsets that a set of n shingles lists."""
    return sum(math.comb(n, k) for k in range(spare(n) + 1))


def light_limit(sizes: dict[int, int], list_length: float) -> int:
    """Sets smaller than this are light, by the least cost over ``sizes`` (sets per size).

    Heavy sets, and light ones that a heavy set could resemble, read lists of
    ``list_length`` entries on average.
    """

    def cost(limit: int) -> float:
        listed = sum(c * subset_count(n) for n, c in sizes.items() if n < limit)
        scanned = sum(c * (spare(n) + 1) for n, c in sizes.items() if 100 * n >= PERCENT * limit)
        return listed + scanned * list_length

    return min(LIGHT_LIMITS, key=cost)


def list_subsets(sets: DataFrame) -> DataFrame:
    """``doc_id, signature`` for every subset that a light set could share with a similar one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, signatures = [], []
            for doc_id, hashes in zip(batch["doc_id"].to_pylist(), batch["hashes"], strict=True):
                parts = mix(np.asarray(hashes.values).view(np.uint64))
                whole = parts.sum(dtype=np.uint64)
                for lacking in range(spare(len(parts)) + 1):
                    for left_out in combinations(parts, lacking):
                        rest = whole - np.array(left_out, np.uint64).sum(dtype=np.uint64)
                        docs.append(doc_id)
                        signatures.append(int(rest.astype(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(signatures, pa.int64())], ["doc_id", "signature"]
            )

    return sets.select("doc_id", "hashes").mapInArrow(run, "doc_id long, signature long")


def could_be_similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sizes and sketches allow the required similarity."""
    for end in ("a", "b"):
        described = sets.select(F.col("doc_id").alias(end), F.struct("n", "sketch").alias(f"_{end}"))
        pairs = pairs.join(described, end)
    small, large = F.least("_a", "_b"), F.greatest("_a", "_b")
    pairs = pairs.select("a", "b", small.alias("_small"), large.alias("_large")).filter(
        f"100 * _small.n >= {PERCENT} * _large.n"
    )
    # Sizes this close have sketches of the same length or twice that, which folds into one.
    half = F.size("_small.sketch")
    differing = F.aggregate(
        F.transform(
            "_small.sketch",
            lambda bits, i: F.bit_count(
                bits.bitwiseXOR(F.get("_large.sketch", i)).bitwiseXOR(
                    F.coalesce(F.get("_large.sketch", i + half), F.lit(0).cast("long"))
                )
            ),
        ),
        F.lit(0),
        lambda total, n: total + n,
    )
    # Similar sets have at most this part of their shingles, added up, on one side only.
    most = (F.col("_small.n") + F.col("_large.n")) * (100 - PERCENT)
    return pairs.filter(differing * (100 + PERCENT) <= most).select("a", "b")


def candidate_families(sets: DataFrame) -> DataFrame:
    """``node, component``: sets that could be similar, directly or through others."""
    shingles = sets.select("doc_id", "n", F.explode("hashes").alias("signature"))
    shared = stored(
        shingles.groupBy("signature").agg(F.count(F.lit(1)).alias("df")).filter("df > 1"), "shingle-counts"
    )
    small = sets.filter(F.col("n") < 2 * max(LIGHT_LIMITS)).groupBy("n").count().collect()
    length = shared.agg(F.avg("df")).first()[0] or 1.0
    limit = light_limit({r["n"]: r["count"] for r in small}, length)

    may_lack = F.floor(F.col("n") * (100 - PERCENT) / 100)
    # Shingles without a list come first in order of rarity; they use up part of what may lack.
    rarest = (
        shingles.filter(F.col("n") * 100 >= PERCENT * limit)
        .join(shared, "signature")
        .groupBy("doc_id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("df", "signature"))).alias("_lists"))
        .withColumn("_scan", may_lack + 1 - (F.col("n") - F.size("_lists")))
        .filter("_scan > 0")
        .select("doc_id", F.explode(F.slice("_lists", F.lit(1), F.col("_scan").cast("int"))).alias("_list"))
        .select("doc_id", F.col("_list.signature").alias("signature"))
    )
    meetings = stored(list_subsets(sets.filter(F.col("n") < limit)).union(rarest), "meetings")
    ends = stored(
        meetings.groupBy("signature")
        .agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.count(F.lit(1)).alias("_met"))
        .filter("_met > 1"),
        "first-and-last-met",
    )
    # Among up to three sets, the first and the last one meet in every pair that there is.
    few = F.col("_met") <= 3
    partners = F.when(few, F.array("_first", "_last")).otherwise(F.array("_first"))
    met = stored(
        meetings.join(ends, "signature")
        .select("doc_id", F.explode(partners).alias("_other"), few.alias("_few"))
        .filter("doc_id != _other")
        .groupBy(F.greatest("doc_id", "_other").alias("a"), F.least("doc_id", "_other").alias("b"))
        .agg(F.bool_and("_few").alias("_few")),
        "met",
    )
    weak = could_be_similar(met.filter("_few").select("a", "b"), sets)
    return connected_components(met.filter("NOT _few").select("a", "b").union(weak))


def similar(sets: list[np.ndarray]) -> np.ndarray:
    """Whether each pair of sets has at least the required similarity."""
    sizes = np.array([len(s) for s in sets])
    found, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), counts > 1
    number = np.cumsum(common) - 1
    row, column = row[common[column]], number[column[common[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)))
    for start in range(0, int(common.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sets), min(4096, int(common.sum()) - start)), np.float32)
        part[row[low:high], column[low:high] - start] = 1
        overlap += part @ part.T
    np.fill_diagonal(overlap, sizes)
    return 100 * overlap >= PERCENT * (sizes[:, None] + sizes - overlap)


def compare_families(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect exactly the similar sets of each family.

    A large family is dealt into blocks, and every two blocks meet in one group.
    """
    sizes = sets.select("doc_id", "n").join(families, F.col("doc_id") == F.col("node"))
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    split = stored(sizes.groupBy("component").agg(blocks.cast("int").alias("blocks")), "families")
    members = families.join(split, "component").withColumn(
        "_own", F.pmod(F.xxhash64("node"), "blocks").cast("int")
    )
    dealt = (
        members.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("doc_id"),
            F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("family"),
            "blocks",
        )
    )
    # Small families share groups of about two thousand members.
    groups = max(1, members.count() // 2000)
    group = F.when(F.col("blocks") > 1, F.col("family")).otherwise(F.pmod("family", F.lit(groups)))

    def compare(table: pa.Table) -> pa.Table:
        family = table["family"].to_numpy()
        order = np.argsort(family, kind="stable")
        table = table.take(pa.array(order))
        ids = table["doc_id"].to_numpy()
        sets = [np.asarray(s.values) for s in table["hashes"]]
        ends = np.append(np.flatnonzero(np.diff(family[order])) + 1, len(ids))
        links, begin = [], 0
        for end in ends:
            if end - begin > 1:
                near, own = similar(sets[begin:end]), ids[begin:end]
                names, before = own, None
                while before is None or (names != before).any():
                    before = names
                    names = np.where(near, names, np.iinfo(np.int64).max).min(axis=1)
                links += [(a, b) for a, b in zip(own.tolist(), names.tolist(), strict=True) if a != b]
            begin = end
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return (
        dealt.withColumn("group", group)
        .join(sets.select("doc_id", "hashes"), "doc_id")
        .select("group", "family", "doc_id", "hashes")
        .groupBy("group")
        .applyInArrow(compare, "a long, b long")
    )


def join_similar(docs: DataFrame) -> DataFrame:
    """Link all rows of ``docs`` whose texts' shingle sets are similar.

    Letters A to Z are lower-cased; words are what ASCII white space separates;
    a set holds the distinct runs of five words, or a shorter text's whole word
    sequence. Two rows are linked when ``100 * intersection >= 80 * union``.
    Texts without words, and null, have an empty set and no links. ``docs``
    needs ``doc_id`` and ``text``; other columns are ignored.

    Returns ``doc_id, n_shingles, component_id`` per row, where
    ``component_id`` is the smallest doc_id reachable over links.
    """
    described = stored(describe_sets(docs), "shingle-sets")
    distinct = (
        described.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    may_lack = F.floor(F.col("n_shingles") * (100 - PERCENT) / 100)
    distinct = stored(
        distinct.join(count_alone(docs), "set_key", "left").select(
            *distinct.columns, (F.coalesce("n_alone", F.lit(0)) <= may_lack).alias("_open")
        ),
        "distinct-sets",
    )
    candidates = stored(distinct.filter("_open").select("doc_id"), "candidates")
    sets = stored(shingle_sets(docs.join(broadcast_if_small(candidates), "doc_id", "left_semi")), "candidate-sets")
    sets = sets.dropDuplicates(["doc_id"])
    links = compare_families(sets, candidate_families(sets))
    names = connected_components(links)
    components = stored(
        distinct.join(names, F.col("doc_id") == F.col("node"), "left").select(
            "set_key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
        ),
        "components",
    )
    linked = described.filter("n_shingles > 0").join(components, ["set_key", "n_shingles"])
    empty = described.filter("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.select("doc_id", "n_shingles", "component_id").union(
        empty.select("doc_id", "n_shingles", "component_id")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that name their component: one document of each group of similar ones.

    Rows without doc_id can't name one and all stay; rows that repeat a doc_id
    share its fate.
    """
    kept = join_similar(docs).filter("doc_id = component_id").select(F.col("doc_id").alias("_id"))
    named = docs.join(kept, docs["doc_id"] == kept["_id"], "left_semi")
    return named.union(docs.filter(docs["doc_id"].isNull()))
