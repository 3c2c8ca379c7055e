"""URL-based page filtering using only built-in Spark functions.

A small set of host and path rules takes precedence. Any other URL is blocked if its canonical form
is on a blocklist, which may hold billions of entries. A blocked Bloom filter rules out nearly all
pages without a shuffle; only possible matches go on to an exact hash join with the blocklist.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)

from assaymill.llm.bloom import BlockedBloomFilter
from assaymill.llm.expressions import ascii_lower
from assaymill.operators.joins import Lookup

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|\z)"


class Rule(NamedTuple):
    """An allow or block rule for a lowercase ``host``, its subdomains and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, leading ``www.``, trailing dot of the host, repeated
    and trailing slashes, tracking parameters and fragment, and sorts the remaining parameters.
    """
    host = regexp_replace(
        extract_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = array_join(sort_array(array_remove(parameters, "")), "&")
    return when(host != "", concat_ws("?", concat(host, path), nullif(query, lit(""))))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Allow or block each page's ``url`` using ``rules`` and the ``url`` column of ``blocklist``.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` or null, ``verdict`` and
    ``is_listed``. The longest matching rule takes precedence, with ties going to block rules. A URL
    that is null or lacks ``://`` has an empty host and path, never matches the blocklist and is
    allowed. Duplicate rows are preserved, and other columns are ignored. ``bits_per_key`` trades
    Bloom filter size against join cost; it never changes a verdict.
    """
    canonical = canonical_url(col("url")).alias("canonical")
    entries = blocklist.select(canonical).dropna().distinct()
    blocklist_lookup = Lookup.of(entries.withColumn("is_listed", lit(True)))
    bloom = BlockedBloomFilter.of(blocklist_lookup.rows, "canonical", bits_per_key)

    urls = pages.select("page_id", "url", canonical)
    probed = bloom.probe(urls, "canonical", "may_be_listed", "page_id")
    bloom_misses = probed.filter(~col("may_be_listed"))
    checked_hits = blocklist_lookup.attach(
        probed.filter("may_be_listed"),
        ["canonical"],
        "page_id",
        "left",
        strategy="shuffle_hash",
    )
    parsed = checked_hits.unionByName(bloom_misses, allowMissingColumns=True).select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        isnotnull("is_listed").alias("is_listed"),
    )
    matched_rule = col("fit")
    blocklist_verdict = when(col("is_listed"), BLOCK).otherwise(ALLOW)
    return parsed.withColumn(
        "fit", _best_matching_rule(rules, col("host"), col("path"))
    ).select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(matched_rule["verdict"], blocklist_verdict).alias("verdict"),
        "is_listed",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _best_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def precedence(rule: Rule) -> tuple:
        return -len(rule.host + rule.path), rule.verdict != BLOCK, rule

    def match_rule(rule: Rule) -> Column:
        in_domain = (host == rule.host) | host.endswith(f".{rule.host}")
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(in_domain & path.startswith(rule.path), result)

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted(rules, key=precedence)), no_match)
