"""The whole corpus pipeline on made-up documents with copies, odd rows and extra columns."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from salesmart.llm import exact_dedup, ngram_join

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id int, _copy int, _size int, digest int, place int"


def documents(spark, texts):
    rows = [(i, t, "en", "web", 0, n, n, n, n, n) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_one_row_of_each_text_stays(spark):
    texts = [(1, "a"), (1, "a"), (1, "b"), (2, "A"), (None, "c"), (None, "c"), (None, "a"), (3, None), (4, "")]
    docs = documents(spark, texts)
    kept = exact_dedup.distinct_documents(docs)
    assert kept.columns == docs.columns
    found = sorted((str(r.doc_id), r.text) for r in kept.collect())
    assert found == [("1", "b"), ("2", "A"), ("4", ""), ("None", "c")]
    assert {r.text for r in ngram_join.one_of_each(docs).collect() if r.doc_id is None} == {"a", "c"}


def test_pipeline_keeps_one_of_each_good_text(spark, scratch_dir):
    draw = random.Random(9)
    good = [" ".join(draw.choices([f"word{n}" for n in range(300)], k=60)) for _ in range(40)]
    bad = ["$$ click !! " * 20 + str(n) for n in range(40)]
    near = [f"{text} end" for text in good[:10]]
    texts = list(enumerate([*good, *bad, *good[:10], *near])) + [(None, good[0]), (5, good[5])]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(n, int(n < 40), 0) for n in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    text_of = dict(texts[:-2])
    families = [text_of[i].removesuffix(" end") for i in kept]
    # A single source is mixed as it is, so every good text is there once.
    assert sorted(families) == sorted(good)
    lengths = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()
    assert all(r.n == 2048 for r in lengths[:-1])
