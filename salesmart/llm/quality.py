"""Text quality classifier on random-indexing word vectors.

Random indexing: every word has a fixed sparse random index vector, and its
word vector is the sum of the index vectors of the words next to it, over all
documents. Words share a fixed number of hash buckets, so the table of vectors
has one size for any vocabulary. A document is the mean and the spread of its
words' vectors; a two-layer network with a temperature set on documents that
it has not learned from turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.hashing import WHITE_SPACE, TokenHasher, mix, text_chunks

BUCKETS = 1 << 14
DIMENSIONS = 64
BUCKETS_PER_ROW = 128
# Three rounds add up the sums of a million tasks.
ADDED_AT_ONCE = 100
ROUNDS = 3
# Letters, digits and all non-ASCII characters make words; other characters make words of their own.
_LETTER = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
TOKEN_KINDS = np.where(WHITE_SPACE, 0, np.where(_LETTER, 1, 2))


def index_vectors() -> np.ndarray:
    """Per bucket, two places of its index vector with their signs, as ``place * 2 + sign``."""
    seeds = mix(np.arange(1, 2 * BUCKETS + 1, dtype=np.uint64)).reshape(BUCKETS, 2)
    return (seeds % np.uint64(2 * DIMENSIONS)).astype(np.int64)


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all word buckets, learned from every text of ``docs``.

    Tasks add up their own neighbour counts; Spark sums them by rows of buckets, in
    rounds over at most ``ADDED_AT_ONCE`` tasks, so that no group grows with the
    number of tasks.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, index = TokenHasher(TOKEN_KINDS), index_vectors()
        sums = np.zeros(BUCKETS * DIMENSIONS)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0)):
                hashes, places = hasher(data, offsets)
                words = (hashes % np.uint64(BUCKETS)).astype(np.int64)
                joined = np.ones(max(len(words) - 1, 0), bool)
                inner = places[(places > 0) & (places < len(words))]
                joined[inner - 1] = False  # the last word of a text and the first of the next
                left, right = words[:-1][joined], words[1:][joined]
                for word, neighbour in ((left, right), (right, left)):
                    for part in index[neighbour].T:
                        cell = word * DIMENSIONS + (part >> 1)
                        sums += np.bincount(cell, 1.0 - 2.0 * (part & 1), minlength=len(sums))
        rows = sums.reshape(-1, BUCKETS_PER_ROW * DIMENSIONS)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(len(rows))), pa.array([TaskContext.get().partitionId()] * len(rows), pa.int64()),
                pa.array(list(rows), pa.list_(pa.float64())),
            ],
            ["row", "part", "sums"],
        )

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.asarray(s.values) for s in table["sums"]], axis=0)
        return pa.table(
            {"row": table["row"][:1], "part": table["part"][:1], "sums": pa.array([total], pa.list_(pa.float64()))}
        )

    schema = "row long, part long, sums array<double>"
    summed = docs.select("text").mapInArrow(count, schema)
    for _ in range(ROUNDS):
        summed = summed.withColumn("part", F.floor(F.col("part") / ADDED_AT_ONCE))
        summed = summed.groupBy("row", "part").applyInArrow(add, schema)
    rows = summed.orderBy("row").toArrow()["sums"]
    vectors = np.concatenate([np.asarray(r.values) for r in rows]) if len(rows) else np.zeros(BUCKETS * DIMENSIONS)
    vectors = vectors.reshape(BUCKETS, DIMENSIONS)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1e-9)).astype(np.float32)


class Pooler:
    """Features of texts: mean and standard deviation of their word vectors, and their length."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.hasher = vectors, TokenHasher(TOKEN_KINDS)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pooled = np.zeros((len(texts), 2 * DIMENSIONS + 1), np.float32)
        for first, data, offsets in text_chunks(texts):
            hashes, places = self.hasher(data, offsets)
            words = (hashes % np.uint64(BUCKETS)).astype(np.int64)
            for i, (begin, end) in enumerate(zip(places[:-1], places[1:], strict=True), first):
                if end > begin:
                    # Each bucket once, weighted by its count.
                    found, counts = np.unique(words[begin:end], return_counts=True)
                    share = (counts / (end - begin)).astype(np.float32)
                    rows = self.vectors[found]
                    mean = share @ rows
                    spread = np.sqrt(np.maximum(share @ (rows * rows) - mean * mean, 0))
                    pooled[i] = np.concatenate([mean, spread, [np.log1p(end - begin) / 10]])
        return pooled


@dataclass
class Network:
    """Two dense layers on standardized features; ``temperature`` calibrates the output."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((features - self.centre) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def fit_network(
    features: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 40, seed: int = 7
) -> Network:
    """Train on four fifths of the rows by Adam, set the temperature on the last fifth.

    With labels of one class only, or none, the network stays near that
    class's share.
    """
    random = np.random.default_rng(seed)
    order = random.permutation(len(labels))
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]
    width = features.shape[1]
    centre = features[learned].mean(axis=0) if len(learned) else np.zeros(width)
    scale = features[learned].std(axis=0) + 1e-3 if len(learned) else np.ones(width)
    layers = [
        random.normal(0, width**-0.5, (width, hidden)), np.zeros(hidden),
        random.normal(0, hidden**-0.5, hidden), np.zeros(1),
    ]
    model = Network(centre, scale, layers)
    x, y = (features[learned] - centre) / scale, labels[learned]
    first, second, step = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)):
            if not len(rows):
                continue
            w1, b1, w2, b2 = layers
            active = np.tanh(x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(active @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (1 - active**2)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(0), active.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            step += 1
            for p, g, m, v in zip(layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, truth = model.logits(features[held]), labels[held]
        choices = np.geomspace(0.25, 8, 61)
        losses = [np.mean(np.logaddexp(0, logits / t) - truth * logits / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(losses))])
    return model


@dataclass
class QualityClassifier:
    """Scores texts from 0 to 1: the probability that their quality label is 1."""

    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Score of a text column; null counts as empty."""
        vectors, network = self.vectors, self.network

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pool = Pooler(vectors)
            for texts in batches:
                yield pa.array(network.probabilities(pool(texts)).astype(np.float64))

        return scored(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: a quarter of all, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000
) -> QualityClassifier:
    """Learn word vectors from all of ``docs`` and the network from labelled ones.

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null). At most
    ``max_labelled`` labels are used, chosen by hash, never those of held-out
    documents. ``docs`` needs ``doc_id`` and ``text``.
    """
    vectors = word_vectors(docs)
    chosen = (
        labels.filter(F.col("quality").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pooler = Pooler(vectors)
        for batch in batches:
            features = pa.array([row.tobytes() for row in pooler(batch["text"])], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], features, batch["_quality"]], ["doc_id", "features", "quality"]
            )

    # The labels are at most max_labelled small rows, so every task can hold them.
    learned = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInArrow(pool, "doc_id long, features binary, quality double")
        .toPandas()
        .sort_values("doc_id")
    )
    features = np.frombuffer(b"".join(learned["features"]), np.float32).reshape(-1, 2 * DIMENSIONS + 1)
    return QualityClassifier(vectors, fit_network(features, learned["quality"].to_numpy(float)))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``predicted`` is 1 from ``threshold`` on. Null and empty texts are scored
    as texts without words; columns other than ``doc_id`` and ``text`` are
    ignored; a repeated row is scored each time.
    """
    classifier = fit_quality_classifier(docs, labels)
    scored = docs.select("doc_id", held_out().alias("held_out"), classifier.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
