"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams of one to three
letters, by rank, counted over all its documents. A document's own list is
compared with each profile by out-of-place distance: how many places each
n-gram has moved, with a fixed penalty for one that the profile lacks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.quality import held_out

PROFILE_SIZE = 300
UNKNOWN = "und"


def letter_codes() -> np.ndarray:
    """Per code point a number from 1 to 1023 for letters, else 0. Latin letters don't collide."""
    letters = np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])
    return np.where(letters, np.arange(len(letters)) % 1023 + 1, 0).astype(np.uint32)


def ngrams(text: str, letters: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of one to three letters in lower case; empty without letters.

    ``letters`` comes from :func:`letter_codes`. Words are padded with one blank
    on each side. The two highest bits hold the
    length less one, ten bits each letter.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = letters[points]
    # Keep one blank between words.
    codes = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    one = codes[codes > 0]
    if not len(one):
        return one
    pairs = codes[:-1] << np.uint32(10) | codes[1:]
    triples = pairs[:-1] << np.uint32(10) | codes[2:]
    return np.concatenate(
        [one, pairs | np.uint32(1 << 30), triples[codes[1:-1] > 0] | np.uint32(2 << 30)]
    )


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every language in column ``lang``, by rank.

    Counts cover all rows of ``docs`` with a language and a text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_codes()
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(*batch.to_pydict().values(), strict=True):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for at in range(0, len(own), 500):
                    found = ngrams("\n".join(own[at : at + 500]), letters)
                    codes, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(counts)],
                        ["lang", "ngram", "n"],
                    )

    counts = (
        docs.filter("lang is not null and text is not null")
        .select("lang", "text")
        .mapInArrow(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "ngram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank")
    profiles: dict[str, list[int]] = {}
    for row in top.collect():
        profiles.setdefault(row.lang, []).append(row.ngram)
    return {lang: np.array(codes, np.uint32) for lang, codes in profiles.items()}


def distances(found: np.ndarray, profiles: list[np.ndarray], size: int = PROFILE_SIZE) -> np.ndarray:
    """Mean out-of-place distance of a document's n-grams to each profile, from 0 to 1."""
    codes, counts = np.unique(found, return_counts=True)
    own = codes[np.lexsort((codes, -counts))][:size]
    result = []
    for profile in profiles:
        order = np.argsort(profile)
        at = np.minimum(np.searchsorted(profile, own, sorter=order), len(profile) - 1)
        rank = order[at]
        moved = np.where(profile[rank] == own, np.abs(rank - np.arange(len(own))), size)
        result.append(moved.mean() / size)
    return np.array(result)


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``lang_pred`` is the language with the nearest profile (the first by name
    if equally near), or ``und`` for a null text, a text without letters, or
    when no profile was learned. ``score`` compares the nearest profile with
    the second: 0.5 means as near, towards 1 much nearer; ``und`` scores 0.
    """
    names = sorted(profiles)
    known = [profiles[name] for name in names]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_codes()
        for batch in batches:
            langs, scores = [], []
            for text in batch["text"]:
                found = ngrams(text.as_py() or "", letters)
                if not known or not len(found):
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                far = distances(found, known)
                best = int(far.argmin())
                second = np.delete(far, best).min() if len(far) > 1 else 1.0
                langs.append(names[best])
                scores.append(float(second / (second + far[best])) if second else 0.5)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def predict_languages(docs: DataFrame) -> DataFrame:
    """Learn profiles from the documents that are not held out and label all of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; other columns are ignored.
    Returns ``doc_id, held_out, lang_pred, score``.
    """
    predicted = identify_languages(docs, learn_profiles(docs.filter(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
