"""Five-stage pipeline that turns raw documents into a training mix.

Every stage is a function ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage,
and ``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Each stage preserves its input columns, regardless of their names, and returns an empty table for
empty input. See :mod:`assaymill.llm.corpus` for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from assaymill.llm.corpus import read_corpus_table
from assaymill.llm.decontamination import drop_contaminated
from assaymill.llm.jaccard_join import drop_near_duplicates
from assaymill.llm.mixing import assign_round_robin_weights, mix_sources
from assaymill.llm.quality import filter_by_quality, train_quality_model
from assaymill.llm.queries import SOURCE_WEIGHTS
from assaymill.llm.suffix_dedup import ShardingConfig, remove_repeated_passages
from assaymill.sources.scratch import keeping_last_table, materialize

# Approximate lower bound on the size of fifty words of prose, even if the words are short.
MIN_PASSAGE_BYTES = 250
# Executors have less free memory after the earlier stages, so make the sorter spill sooner.
_SHARDING = ShardingConfig(memory_rows=2**16)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on ``labels``. Without labels, keep all rows.

    Null text is scored as empty text, and duplicate rows are scored individually.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts never count as duplicates. After this stage, ids are non-null and unique.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of at least ``MIN_PASSAGE_BYTES`` and update ``n_chars``.

    A document is dropped if only whitespace remains. Null and empty texts pass through unchanged.
    """
    deduplicated_df = remove_repeated_passages(docs, MIN_PASSAGE_BYTES, _SHARDING)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire ``benchmark`` item or ten consecutive words of one.

    Null and empty texts never count as contaminated.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, at most twice each, to match the target source weights.

    A null source is treated as its own source, and null text counts as zero words.
    """
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality", filter_quality),
    ("near_copies", remove_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to the shared directory as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with keeping_last_table(spark):
        for name, stage in STAGES:
            with keeping_last_table(spark):
                docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
