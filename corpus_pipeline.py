"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents left
by the step before and the folder of the input tables, and returns a DataFrame;
all but the last return the columns of ``documents``. ``run`` writes the result
of each step as Parquet under the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import exact_dedup, jobs, mixing, ngram_join, packing, quality
from salesmart.llm.storage import read_table, stored

MIN_QUALITY = 0.7


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under ``MIN_QUALITY``."""
    classifier = quality.fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score(F.col("text")) >= MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return ngram_join.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that each source has its target size."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences; one row per piece, with its token ids."""
    return packing.pack_documents(
        docs, jobs.tokenizer_file(), jobs.END_OF_DOCUMENT, jobs.SEQUENCE_LENGTH
    )


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("n-gram join", drop_near_copies),
    ("mixing sources", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
