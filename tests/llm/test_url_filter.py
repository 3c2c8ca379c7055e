"""Test URL rules, canonicalization and the Bloom filter. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, expr

from assaymill.llm.bloom import BlockedBloomFilter
from assaymill.llm.url_filter import Rule, canonical_url, classify_urls
from tests.compare import assert_same_rows, get_physical_plan, collect_tuples
from tests.llm.texts import with_clashing_columns
from tests.tables import make_df

PAGE_SCHEMA = "page_id long, url string"


def test_url_variants_normalize_to_canonical_form(spark):
    expected = {
        "HTTPS://guest@WWW.Ex.org.:443//a///B/?z=1&utm_source=x&&a=2#top": "ex.org/a/B?a=2&z=1",
        "http://example.org/?ref=x": "example.org",
        "http://example.org:8080/a?referee=1": "example.org:8080/a?referee=1",
        "http:///path": None,
        "example.org/a": None,
        None: None,
    }
    urls_df = make_df(spark, PAGE_SCHEMA, enumerate(expected))
    assert (
        dict(collect_tuples(urls_df.select("url", canonical_url(col("url")))))
        == expected
    )


def test_applies_longest_matching_rule_then_falls_back_to_blocklist(any_scale):
    rules = [Rule("block", "net"), Rule("allow", "good.net", "/en/")]
    rules += [Rule("allow", "a.tie.io", "/"), Rule("block", "tie.io", "/xy")]
    long_path = "/" + "x" * 100_000
    expected = {
        "http://Sub.GOOD.net/en/x?q=/#f": (
            "sub.good.net",
            "/en/x",
            "good.net/en/",
            "allow",
            True,
        ),
        "http://nogood.net/en/": ("nogood.net", "/en/", "net/", "block", False),
        "http://good.net/EN/": ("good.net", "/EN/", "net/", "block", False),
        "http://good.net?u=http://x.net/": ("good.net", "", None, "allow", False),
        "http://a.tie.io/xyz": ("a.tie.io", "/xyz", "tie.io/xy", "block", False),
        "ftp://www.spam.org/1/#x": ("www.spam.org", "/1/", None, "block", True),
        f"http://ÉX.org{long_path}": ("Éx.org", long_path, None, "allow", False),
        **dict.fromkeys(["spam.org/1", "", None], ("", "", None, "allow", False)),
    }
    blocklist = [
        "http://spam.org/1",
        "https://spam.org/1",
        "http://sub.good.net/en/x?q=/",
        "",
        None,
    ]
    rows = [*enumerate(expected), *[(None, "ftp://www.spam.org/1/#x")] * 9]
    pages_df, blocklist = (
        with_clashing_columns(make_df(any_scale, PAGE_SCHEMA, x))
        for x in (rows, enumerate(blocklist))
    )

    assert_same_rows(
        classify_urls(pages_df, blocklist, rules),
        [(n, *expected[url]) for n, url in rows],
    )
    assert classify_urls(pages_df, blocklist.limit(0)).filter(
        "verdict = 'allow'"
    ).count() == len(rows)
    assert classify_urls(pages_df.limit(0), blocklist, rules).isEmpty()


@pytest.mark.parametrize(("bits_per_key", "low", "high"), [(16, 0, 0.003), (2, 0.5, 1)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, bits_per_key, low, high
):
    keys_df = spark.range(50_000).withColumn("key", col("id").cast("string"))
    bloom = BlockedBloomFilter.of(keys_df.filter("id < 5000"), "key", bits_per_key)
    probed_df = bloom.probe(keys_df, "key", "passes", "id")
    hit_rates = dict(
        collect_tuples(
            probed_df.groupBy(col("id") < 5000).agg(expr("avg(int(passes))"))
        )
    )
    assert hit_rates[True] == 1 and low < hit_rates[False] < high


def test_hash_join_removes_false_positives_of_saturated_bloom_filter(at_scale):
    pages_df = at_scale.range(2000).selectExpr(
        "id AS page_id", "'http://a.org/' || id AS url"
    )
    classified_df = classify_urls(
        pages_df, pages_df.filter("page_id % 4 = 0"), bits_per_key=0.5
    )
    blocked_df = classified_df.filter("verdict = 'block'").select("page_id")
    assert_same_rows(blocked_df, [(n,) for n in range(0, 2000, 4)])
    plan = get_physical_plan(classified_df)
    assert "ShuffledHashJoin" in plan and not re.search("Python|Arrow", plan)
