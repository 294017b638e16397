"""URL filtering against site rules and a blocklist of any size.

Each URL is expanded into a few lookup keys: its canonical form, and its host suffixes paired with
its path prefixes. A blocked Bloom filter of all entries discards nearly every key before the join.
The remaining candidates go through an exact hash join, which removes false positives. The lookup
table itself is broadcast only if it is small.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from reelreport.llm.corpus import Corpus, settle
from reelreport.operators.sizes import is_broadcastable

MAX_RULE_SHAPES = 10_000

# Query parameters that track a visitor and don't change the page.
TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the path, or empty if none."""
    return _ascii_lower(_extract_url_part(url, 1))


def path_of(url: Column) -> Column:
    """Return the URL path without the query or fragment, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", ""
    )
    path = F.rtrim(path_of(url), F.lit("/"))
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Label each page ``(page_id, url)`` with the verdict 'allow' or 'block'.

    A rule ``(host, path, verdict)`` matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest rule takes precedence, then the longer host, then 'block'. If
    no rule matches, a page is blocked if its canonical URL equals that of a blocklist ``url``.

    Adds ``host``, ``path``, ``rule`` (null if none matches), ``listed`` and ``verdict``. A null or
    malformed URL has an empty host and path and is allowed. URLs of any length, duplicate rows and
    null ids are handled normally. Rules without a host or verdict are ignored, and a null path is
    treated as empty. Existing columns with the output names are overwritten, and empty input yields
    empty output.
    """
    entries = settle(_build_verdict_lookup(rules, blocklist), "url-entries")
    fingerprint = F.xxhash64("site", "rest")
    bloom = BlockedBloomFilter(entries.select(fingerprint), max_blocks)

    corpus = Corpus(pages, "page_id")
    candidates = _build_lookup_keys(
        corpus.select("url"), _collect_rule_shapes(entries)
    ).filter(bloom.passes(fingerprint))
    hinted_entries = entries.hint(
        "broadcast" if is_broadcastable(entries) else "shuffle_hash"
    )
    ranked_rule = (
        "struct(length(site || rest), length(site), site || rest AS rule, verdict)"
    )
    matches = (
        candidates.join(hinted_entries, ["site", "rest"])
        .groupBy("doc")
        .agg(
            F.expr(f"max({ranked_rule}) FILTER (WHERE site != '') AS best"),
            F.expr("bool_or(site = '') AS listed"),
        )
        .select("doc", "best.rule", "listed", "best.verdict")
    )
    return corpus.annotate(settle(matches, "url-hits")).withColumns(
        {
            "host": extract_host(F.col("url")),
            "path": path_of(F.col("url")),
            "listed": F.expr("listed IS TRUE"),
            "verdict": F.expr("coalesce(verdict, IF(listed, 'block', 'allow'))"),
        }
    )


def _build_verdict_lookup(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build a lookup table with one verdict per join key ``(site, rest)``.

    Rules are keyed by host and path, and blocklist entries by an empty site and the canonical URL.
    """
    rule_entries = rules.select(
        _ascii_lower(F.col("host")).alias("site"),
        F.expr("nvl(path, '') AS rest"),
        "verdict",
    ).filter("site != '' AND verdict IN ('allow', 'block')")
    blocklist_entries = blocklist.select(
        F.lit(""), canonicalize_url(F.col("url")), F.lit("block")
    )
    entries = rule_entries.union(blocklist_entries).filter("rest IS NOT NULL")
    return entries.groupBy("site", "rest").agg(F.max("verdict").alias("verdict"))


def _collect_rule_shapes(entries: DataFrame) -> list[list[int]]:
    """Collect the rules' distinct (host label count, path length) pairs. URLs get a key per pair."""
    shapes = entries.filter("site != ''").selectExpr(
        "size(split(site, '[.]'))", "length(rest)"
    )
    rows = shapes.distinct().take(MAX_RULE_SHAPES + 1)
    if len(rows) > MAX_RULE_SHAPES:
        raise ValueError(
            f"the rules come in over {MAX_RULE_SHAPES} lengths; list URLs instead"
        )
    return sorted(map(list, rows))


def _build_lookup_keys(urls: DataFrame, shapes: list[list[int]]) -> DataFrame:
    def build_key(site: Column, rest: Column) -> Column:
        return F.struct(site.alias("site"), rest.alias("rest"))

    def build_rule_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return build_key(host_suffix, F.left("path", shape[1]))

    url = F.col("url")
    url_parts = {
        "host": extract_host(url),
        "path": path_of(url),
        "canonical": canonicalize_url(url),
    }
    rule_keys = F.array_distinct(
        F.transform(F.lit(shapes).cast("array<array<int>>"), build_rule_key)
    )
    keys = F.concat(rule_keys, F.array(build_key(F.lit(""), F.col("canonical"))))
    return (
        urls.withColumns(url_parts).filter("host != ''").select("doc", F.inline(keys))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
