"""Fixtures for corpus data directories. All rows, including the low-quality ones, are synthetic."""

import pytest

from tests.llm.texts import (
    documents,
    generate_prose,
    with_clashing_columns,
    with_words_changed,
)
from tests.tables import make_df


def _build_edge_case_tables(spark) -> dict:
    passage = generate_prose(1000, 90)
    question = generate_prose(1001, 30)
    texts = [
        generate_prose(seed, 40 + 9 * seed, ("en", "de", "el")[seed % 3])
        for seed in range(24)
    ]
    texts += [texts[9], texts[9], with_words_changed(texts[20], 50)]
    texts += [
        f"{generate_prose(seed, 60)}\n{passage}\t{generate_prose(-seed - 50, 9)}"
        for seed in (30, 31, 32)
    ]
    texts += [
        f"{generate_prose(40, 50)} {question.upper()}",
        "Who, me?",
        generate_prose(41, 30_000),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "1234 !!!",
        "a" * 900,
        "ha " * 300,
        "nul\x00 \U0001f600 Σ",
    ]
    rows = [
        (
            7 * n - 20,
            text,
            ("en", "de", "el", None)[n % 3 if n < 24 else 3],
            (None, "a", "B")[n % 3],
        )
        for n, text in enumerate(texts)
    ]
    benchmark_items = [
        (2, question),
        (10, question[40:]),
        (3, "who me"),
        (4, "?"),
        (5, None),
        (2, "ha " * 11),
    ]
    urls = [
        None,
        "",
        "no scheme",
        "http://a.example.net/en/x y\r\n",
        "HTTP://Example.COM?q#f",
    ]
    pages = [(n, urls[n % len(urls)], text) for n, text in enumerate(texts * 2)]
    labels = [(row[0], int(n < 33)) for n, row in enumerate(rows)] + [
        (99_999, 1),
        (-20, None),
    ]
    return {
        "documents": documents(spark, rows),
        "benchmark": make_df(spark, "item_id long, text string", benchmark_items),
        "pages": make_df(spark, "page_id long, url string, html string", pages),
        "labels": make_df(spark, "doc_id long, quality int", labels),
    }


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write a corpus with nulls, empty and very long texts, duplicates and clashing column names."""
    data_dir = tmp_path_factory.mktemp("odd corpus")
    for name, df in _build_edge_case_tables(spark).items():
        with_clashing_columns(df).repartition(3).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty corpus")
    for name, df in _build_edge_case_tables(spark).items():
        df.limit(0).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
