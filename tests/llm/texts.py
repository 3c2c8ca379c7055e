"""Helpers for building small test corpora. All texts, languages and URLs are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.compare import assert_same_rows, collect_tuples
from tests.tables import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id row count size start stop length spans words grams marks score copies rate target weight "
    "digest payload host path rule verdict canonical node class_id fingerprint quality _block"
).split()

# Stop words and syllables for three synthetic languages.
LANGUAGES = {
    "en": ("the of and to a in is".split(), "th ing er st wh ou ble ea nd ly".split()),
    "de": ("der die und von zu mit".split(), "sch ung keit ä ß pf ei tz ach ü".split()),
    "el": ("και το να με".split(), "λο γος θε ια ου ψη μα κι ρω δε".split()),
}


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long passage."""
    rng, (stop_words, syllables) = random.Random(seed), LANGUAGES[lang]

    def generate_word(position: int) -> str:
        if position % 3 == 1:
            return rng.choice(stop_words)
        word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return word + ("." if rng.random() < 0.1 else "")

    return " ".join(map(generate_word, range(n_words)))


def with_words_changed(text: str, *positions: int) -> str:
    """Return ``text`` with an "x" appended to the words at ``positions``."""
    return " ".join(
        word + "x" * (i in positions) for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Build a documents DataFrame from texts keyed by id or rows that may omit trailing columns."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return make_df(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns(
        {name: lit("mine") for name in CLASHING_COLUMNS if name not in rows.columns}
    )


def assert_equals_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result for ``sql`` on the ``data_dir`` tables."""
    spark = result_df.sparkSession
    with duckdb.connect() as connection:
        for name in set(re.findall(r"FROM (documents|benchmark|pages)\b", sql)):
            connection.register(
                name, spark.read.parquet(f"{data_dir}/{name}.parquet").toArrow()
            )
        expected = connection.sql(sql).to_arrow_table()
    actual = result_df.toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(collect_tuples(actual), collect_tuples(expected))
