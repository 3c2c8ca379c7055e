"""Queries that run the operators on a directory of corpus tables. Each takes ``(spark, data_dir)``.

They run on full tables with production parameters and return digests instead of long texts, so
that results are easy to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from assaymill.llm.corpus import read_corpus_table
from assaymill.llm.decontamination import find_contamination
from assaymill.llm.expressions import spans_or_empty, total_span_length
from assaymill.llm.jaccard_join import join_similar
from assaymill.llm.language import count_features, identify_languages
from assaymill.llm.mixing import assign_round_robin_weights, plan_mix
from assaymill.llm.quality import quality_score, train_quality_model
from assaymill.llm.substring_dedup import remove_repeated_windows
from assaymill.llm.suffix_dedup import remove_repeated_bytes, find_repeated_word_spans
from assaymill.llm.warc_reader import describe_captures, read_index, read_records
from assaymill.llm.warc_writer import write_packages
from assaymill.sources.scratch import create_scratch_folder

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is held out of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, n_folds=4)
    predictions = identify_languages(docs, count_features(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP packages, read them back and return each page's capture metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    packages = write_packages(pages, create_scratch_folder(spark, "web-archive"))
    return describe_captures(read_records(read_index(packages))).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third is held out of training to measure accuracy."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, n_folds=3)
    score = quality_score(
        col("text"), train_quality_model(docs, labels.filter(~held_out))
    )
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 400-byte substrings that occur more than once.

    A long passage of short words can be under 400 bytes and is then retained. ``n_repeated_words``
    counts the words in all repeated passages of at least 50 words, whether removed or not.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    digests = remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    with_spans = find_repeated_word_spans(docs).attach(
        digests, ["doc_id"], "doc_id", "left"
    )
    n_repeated = total_span_length(spans_or_empty("spans"))
    return with_spans.select(*digests.columns, n_repeated.alias("n_repeated_words"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return join_similar(read_corpus_table(spark, data_dir, "documents"))


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing 13-word windows that occur in an earlier document."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the document belongs to ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
