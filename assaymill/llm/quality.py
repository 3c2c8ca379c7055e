"""A quality classifier based on a small, interpretable set of rules over text statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from assaymill.llm.arrays import limit_arrow_batch_size
from assaymill.llm.corpus import select_document_texts
from assaymill.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from assaymill.llm.text_statistics import STATISTICS, text_statistics


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> RuleEnsemble:
    """Train a model to predict the 0/1 ``quality`` label of each ``doc_id`` from its full ``text``.

    The model is fitted on the statistics of at most ``max_training_rows`` labelled documents, those
    with the lowest id hashes. Nothing else is collected to the driver. Labels that are null, not 0
    or 1, conflicting or without a matching document are ignored. Null and duplicate document ids
    are handled by :func:`~assaymill.llm.corpus.deduplicate_by_id`. With no labels, every text
    scores 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_document_texts(docs)
    quality = col("quality")
    training_labels = (
        labels.filter(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(avg(quality).alias("quality"))
        .filter(quality.isin(0, 1))
        .join(texts.select("doc_id").hint("merge"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_training_rows)
    )
    training_data = (
        texts.join(broadcast(training_labels), "doc_id")
        .select("doc_id", "quality", text_statistics(col("text")).alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: training_data[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, training_data["quality"].to_numpy())


def quality_score(text: Column, model: RuleEnsemble) -> Column:
    """Return the probability that the full ``text`` is high quality. Null scores as empty text."""
    return model.probability(text_statistics(text))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = 0.5
) -> DataFrame:
    """Keep rows scoring at least ``threshold``, with all columns. Rows are scored independently."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(col("text"), model) >= threshold)
