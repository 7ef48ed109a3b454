"""One job per operator, over the text tables of an input folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``, reads whole tables and returns the
operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    exact_dedup,
    fill_in_middle,
    fingerprints,
    html_text,
    language_id,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality,
    spelling,
    surrogates,
    warc,
)
from salesmart.llm.storage import read_table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level BPE model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, likened to an edited version and to the next document."""
    return fingerprints.compare_with_spliced(read_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture with target weights by source takes."""
    return mixing.plan_mixture(read_table(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of deduplicated web archives of all pages, after reading them back."""
    return warc.archive_pages(read_table(spark, folder, "pages"))


def pack_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents packed into sequences, with a checksum of their token ids."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"),
        tokenizer_file(tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_LENGTH,
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar sets of word 5-grams."""
    return ngram_join.join_similar(read_table(spark, folder, "documents"))


def replace_personal_data(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """All documents with personal data replaced by surrogates. Set ``key`` to a secret in production."""
    replaced = surrogates.replace_personal_data(read_table(spark, folder, "documents"), key)
    return replaced.select("doc_id", "text", "n_entities")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.score_quality(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_articles(read_table(spark, folder, "pages"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document."""
    return language_id.predict_languages(read_table(spark, folder, "documents"))


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return exact_dedup.deduplicate_once(read_table(spark, folder, "documents"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses when lines that ten documents share go, and what stays."""
    docs = read_table(spark, folder, "documents")
    index = line_dedup.LineIndex.empty(spark, min_docs=10).add(docs)
    return line_dedup.drop_repeated_lines(docs, index).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, with digests of output and round trip."""
    rows = fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"))
    return rows.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def group_spellings(docs: DataFrame) -> DataFrame:
    """The usual spelling of every longer word of ``docs``."""
    return spelling.group_spellings(spelling.count_words(docs))
