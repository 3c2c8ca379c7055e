"""Language identification that tries whole words first and backs off to character n-grams.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for Language
Identification" (2016). A feature's cost in a language is its negative log relative frequency, or a
fixed penalty if the language lacks it. A word in any language's vocabulary is scored directly. An
out-of-vocabulary word gets the mean cost of its known n-grams, at the highest order with a match.
The language with the lowest mean cost per word is predicted.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
)

from assaymill.errors import UsageError
from assaymill.llm.arrays import (
    RollingHash,
    iter_chunks,
    expand_counts,
    find_runs,
    counts_to_offsets,
)
from assaymill.llm.expressions import LETTER_TOKEN_PATTERN, find_all
from assaymill.operators.joins import Lookup
from assaymill.sources.scratch import keeping_last_table, materialize

UNDETERMINED = "und"
# In a model, features of this order are whole words; those of order n are n-grams.
WORD_ORDER = 0


def count_features(
    docs: DataFrame, max_order: int = 4, min_frequency: float = 2e-6
) -> DataFrame:
    """Train a model on the ``text`` and ``lang`` of ``docs``, ignoring rows where either is null.

    The model is a table of ``lang``, ``order``, ``feature``, ``n`` and relative ``frequency``.
    Features below ``min_frequency`` are pruned and later scored with the penalty, so a language has
    at most 1 / ``min_frequency`` features per order regardless of corpus size. N-grams are
    extracted once per distinct word, padded with a space on each side, not from the running text.
    """
    with keeping_last_table(docs.sparkSession):
        labelled = docs.where(isnotnull("lang"))
        tokens = labelled.select("lang", explode(_tokenize(col("text"))).alias("word"))
        word_counts = tokens.groupBy("lang", "word").agg(count("*").alias("n"))

        padded = concat(lit(" "), "word", lit(" "))
        ngrams = [
            regexp_extract_all(padded, lit(f"(?=(.{{{order}}}))"))
            for order in range(1, max_order + 1)
        ]
        by_order = posexplode(array(array("word"), *ngrams)).alias("order", "features")
        counts = materialize(
            word_counts.select("lang", "n", by_order)
            .select("lang", "order", explode("features").alias("feature"), "n")
            .groupBy("lang", "order", "feature")
            .agg(F.sum("n").alias("n")),
            "feature-counts",
        )
        totals = Lookup.of(
            counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        frequencies = totals.attach(counts, ["lang", "order"], "feature").select(
            *counts.columns, (col("n") / col("total")).alias("frequency")
        )
        return materialize(
            frequencies.where(col("frequency") >= min_frequency), "language-model"
        )


def identify_languages(
    docs: DataFrame, model: DataFrame, penalty: float = 7.0, max_cells: int = 50_000_000
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full ``text``.

    ``score`` is the predicted language's normalised per-word likelihood. Ties are broken by most
    training words, then by language name. A text that is null or has no letters gets ``und`` and 0,
    as does every text if ``model`` is empty. Every task holds the model in memory, so
    ``UsageError`` is raised if features times languages exceeds ``max_cells``.
    """
    n_languages, n_features = model.agg(
        count_distinct("lang"), count_distinct("order", "feature")
    ).first()
    if n_languages * n_features > max_cells:
        raise UsageError(
            f"{n_features} features in {n_languages} languages; raise min_frequency"
        )
    scorer = _load_scorer(
        model.select("lang", "order", "feature", "n", "frequency").toArrow(), penalty
    )

    padded_text = concat(lit(" "), array_join(_tokenize(col("text")), " "), lit(" "))
    texts = docs.select(col("doc_id").cast("long"), padded_text.alias("text"))
    return texts.mapInArrow(
        partial(_predict, scorer), "doc_id long, lang_pred string, score double"
    )


def _tokenize(text: Column) -> Column:
    return find_all(lower(text), LETTER_TOKEN_PATTERN)


class _BackoffLevel(NamedTuple):
    """The feature hashes of one order and their cost matrix, with one row per language."""

    order: int
    hashes: pd.Index
    costs: np.ndarray


class _Scorer(NamedTuple):
    """Languages by descending training word count, and feature levels in backoff order."""

    languages: list[str]
    levels: list[_BackoffLevel]


def _load_scorer(model: pa.Table, penalty: float) -> _Scorer:
    totals = (
        model.filter(pc.field("order") == WORD_ORDER)
        .group_by("lang")
        .aggregate([("n", "sum")])
    )
    n_words = dict(zip(totals["lang"].to_pylist(), totals["n_sum"].to_pylist()))
    names = model["lang"].unique().to_pylist()
    languages = sorted(names, key=lambda name: (-n_words.get(name, 0), name))

    levels = []
    for order in sorted(
        model["order"].unique().to_pylist(), key=lambda n: -(n or math.inf)
    ):
        rows = model.filter(pc.field("order") == order)
        codes, bounds = _code_points(rows["feature"].to_pylist())
        hasher = RollingHash(len(codes))
        feature_indices, hashes = pd.factorize(
            hasher.between(hasher.prefixes(codes), bounds[:-1], bounds[1:])
        )
        costs = np.full((len(languages), len(hashes)), penalty, np.float32)
        lang_indices = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
        costs[lang_indices, feature_indices] = -np.log10(rows["frequency"].to_numpy())
        levels.append(_BackoffLevel(order, pd.Index(hashes), costs))
    return _Scorer(languages, levels)


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return codes, counts_to_offsets([len(text) for text in texts])


def _mean_costs(scorer: _Scorer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean cost per word by language and text, and a mask of texts that have words."""
    codes, bounds = _code_points(texts)
    hasher = RollingHash(len(codes))
    prefixes = hasher.prefixes(codes)
    starts, stops, word_bounds = find_runs(codes != ord(" "), bounds)
    n_words = np.diff(word_bounds)
    text_indices, _ = expand_counts(n_words)

    totals = np.zeros((len(scorer.languages), len(texts)))
    for level in scorer.levels:
        if level.order == WORD_ORDER:
            word_indices = np.arange(len(starts))
            feature_starts = starts
            feature_stops = stops
        else:
            word_indices, offsets = expand_counts(
                np.maximum(stops - starts + 3 - level.order, 0)
            )
            feature_starts = starts[word_indices] - 1 + offsets
            feature_stops = feature_starts + level.order
        features = level.hashes.get_indexer(
            hasher.between(prefixes, feature_starts, feature_stops)
        )
        word_indices = word_indices[features >= 0]
        features = features[features >= 0]
        n_known = np.bincount(word_indices, minlength=len(starts))
        feature_text_indices = text_indices[word_indices]
        weights = 1 / n_known[word_indices]
        for total, costs in zip(totals, level.costs):
            total += np.bincount(
                feature_text_indices, costs[features] * weights, len(texts)
            )
        starts, stops, text_indices = (
            column[n_known == 0] for column in (starts, stops, text_indices)
        )
    return totals / np.maximum(n_words, 1), n_words > 0


def _predict(
    scorer: _Scorer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    labels = pa.array([*scorer.languages, UNDETERMINED])
    for chunk in iter_chunks(batches):
        predictions = np.full(len(chunk), len(scorer.languages))
        scores = np.zeros(len(chunk))
        if scorer.languages:
            costs, has_words = _mean_costs(scorer, chunk["text"].to_pylist())
            costs = costs[:, has_words]
            predictions[has_words] = costs.argmin(axis=0)
            scores[has_words] = 1 / (10 ** (costs.min(axis=0) - costs)).sum(axis=0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": labels.take(predictions),
                "score": scores,
            }
        )
