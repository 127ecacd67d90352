"""Allow or block pages by URL. No Python runs on the executors, and the pages are neither joined nor shuffled.

Each rule or blocked domain becomes a lookup key: a host followed by a path prefix. Each list gets a `bloom_cascade`
whose universe is every key that a URL in the corpus could match, and each URL's keys are looked up in those cascades.
If a list's cascade would be too large for a task, the filter falls back to a join, which gives the same verdicts.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatworth.functions.missing import quoted
from flatworth.llm.bloom_cascade import (
    MAX_CASCADE_BYTES,
    CascadeTooLarge,
    build_cascade,
)
from flatworth.llm.scratch import materialize
from flatworth.llm.spans import let
from flatworth.llm.tasks import text_or_empty
from flatworth.runtime import map_concurrently

RULES_SCHEMA = "verdict string, host string, path string"
URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)"
# Hostname keywords that indicate gambling, pills, pornography, spam or tracking.
BLOCKLIST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Tests whether one of a URL's lookup keys is in a list.
MembershipPredicate = Callable[[Column], Column]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased `host` and the `path` parsed from `url`; both are empty if it has no "://"."""
    host, path = (
        F.regexp_extract(text_or_empty("url"), URL_PARTS_PATTERN, group)
        for group in (1, 2)
    )
    return pages.withColumns({"host": _lower_ascii(host), "path": path})


def build_keyword_blocklist(
    pages: DataFrame, keywords: Sequence[str] = BLOCKLIST_KEYWORDS
) -> DataFrame:
    """Return each distinct `host` in the corpus that has a keyword as a dot- or hyphen-delimited token."""
    hosts = with_host_and_path(pages).select("host")
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[.-]"), F.lit(list(keywords)))
    ).distinct()


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule` or null, and the `verdict`, "allow" or "block".

    A rule (`RULES_SCHEMA`) matches URLs on its host or any subdomain whose path starts with the rule's path, which must
    be null, empty or start with a slash. The longest rule takes precedence; ties go to the longer host, then to "block".
    If no rule matches, a page is blocked when it is on a blocklisted `host` or a subdomain of one, so null or malformed
    URLs are allowed. Rules and blocklist entries without a host, and rules with any other verdict, are ignored.
    """
    rules = _with_lookup_key(rules, text_or_empty("path"))
    blocklist = materialize(_with_lookup_key(blocklist.select("host"), F.lit("")))
    key_shapes = (
        rules.unionByName(blocklist, allowMissingColumns=True)
        .select("labels", "path_length")
        .distinct()
        .collect()
    )
    keys = _build_lookup_keys(
        F.col("host"), F.col("path"), sorted(key_shapes, reverse=True)
    )

    parsed_pages = with_host_and_path(pages)
    universe = materialize(parsed_pages.select(F.explode(keys).alias("key")).distinct())
    key_lists = [
        rules.filter(F.col("verdict") == "allow"),
        rules.filter(F.col("verdict") == "block"),
        blocklist,
    ]
    try:
        build = partial(build_cascade, universe=universe, max_bytes=max_cascade_bytes)
        in_allow_rules, in_block_rules, in_blocklist = map_concurrently(
            pages.sparkSession, lambda df: build(df).contains, key_lists
        )
    except CascadeTooLarge:
        parsed_pages, (in_allow_rules, in_block_rules, in_blocklist) = _join_with_lists(
            parsed_pages, keys, key_lists
        )

    def keep_longest(longest: Column, key: Column) -> Column:
        return F.when(F.length(longest) >= F.length(key), longest).otherwise(key)

    matching_keys = F.filter(
        keys, lambda key: in_allow_rules(key) | in_block_rules(key)
    )
    rule = F.col("rule")
    is_blocked = F.when(rule.isNull(), F.exists(keys, in_blocklist)).otherwise(
        in_block_rules(rule)
    )
    pages_with_rule = parsed_pages.withColumn(
        "rule", F.aggregate(matching_keys, F.lit(None).cast("string"), keep_longest)
    )
    return pages_with_rule.withColumn(
        "verdict", F.when(is_blocked, "block").otherwise("allow")
    )


def _join_with_lists(
    pages: DataFrame, keys: Column, key_lists: list[DataFrame]
) -> tuple[DataFrame, list[MembershipPredicate]]:
    """Return the pages joined with their matching keys, and a membership predicate for each list.

    `rule` and `verdict` are reused as temporary columns. Each distinct set of keys is looked up once. Every join input
    comes from a scan, so adaptive query execution can split the partitions skewed by hot sites.
    """
    tagged_lists = (
        df.select("key", F.lit(list_index).alias("list"))
        for list_index, df in enumerate(key_lists)
    )
    entries = reduce(DataFrame.union, tagged_lists).distinct()
    key_sets = pages.select(keys.alias("rule")).distinct()
    hits = (
        materialize(key_sets)
        .withColumn("key", F.explode("rule"))
        .join(materialize(entries), "key")
    )
    grouped_hits = materialize(
        hits.groupBy("rule").agg(
            F.collect_list(F.struct("key", "list")).alias("verdict")
        )
    )
    joined = (
        pages.drop("verdict")
        .withColumn("rule", keys)
        .join(grouped_hits, "rule", "left")
    )

    def make_predicate(list_index: int) -> MembershipPredicate:
        return lambda key: F.exists(
            "verdict", lambda hit: (hit.key == key) & (hit.list == list_index)
        ).eqNullSafe(True)

    columns = dict.fromkeys([*pages.columns, "rule", "verdict"])
    return joined.select(*map(quoted, columns)), [
        make_predicate(list_index) for list_index in range(len(key_lists))
    ]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_lookup_key(entries: DataFrame, path: Column) -> DataFrame:
    """Add each entry's lookup `key` and the key's shape: the number of `labels` in its host, and its `path_length`."""
    shape_columns = {
        "labels": F.size(F.split("host", r"\.")),
        "path_length": F.length(path),
    }
    return entries.filter(F.col("host") != "").withColumns(
        {"key": F.concat(_lower_ascii(F.col("host")), path), **shape_columns}
    )


def _build_lookup_keys(
    host: Column, path: Column, key_shapes: Sequence[tuple[int, int]]
) -> Column:
    """Build one lookup key for each (host label count, path length) shape that the URL is long enough for."""

    def build_key(labels: Column, shape: Column) -> Column:
        key = F.concat(
            F.array_join(F.slice(labels, -shape[0], shape[0]), "."),
            F.left(path, shape[1]),
        )
        return F.when((F.size(labels) >= shape[0]) & (F.length(path) >= shape[1]), key)

    shapes_array = F.lit([list(shape) for shape in key_shapes]).cast(
        "array<array<int>>"
    )
    keys = let(
        F.split(host, r"\."),
        lambda labels: F.transform(
            shapes_array, lambda shape: build_key(labels, shape)
        ),
    )
    return F.array_compact(keys)
