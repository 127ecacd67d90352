"""Tests for URL rule and blocklist lookups using Bloom filter cascades."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from flatworth.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from flatworth.llm.queries import URL_RULES, judge_urls
from flatworth.llm.url_filter import RULES_SCHEMA, with_url_verdicts
from flatworth.runtime import create_local_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import find_plan_lines

parametrize_cascade_and_join = pytest.mark.parametrize(
    "max_bytes", [MAX_CASCADE_BYTES, 0]
)


def reference_verdict(host, path, rules, blocked_hosts):
    def matches_domain(domain):
        return host == domain or host.endswith(f".{domain}")

    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if matches_domain(domain) and path.startswith(prefix)
    ]
    fallback = (None, "block" if any(map(matches_domain, blocked_hosts)) else "allow")
    return max(matching_rules, key=lambda rule: len(rule[0]), default=fallback)


def run_url_filter(spark, max_bytes, urls, rules, blocked_hosts=()):
    pages = with_conflicting_columns(
        create_local_table(spark, [(url,) for url in urls], "url string"),
        "key",
        "rule",
        "host",
        "labels",
    )
    blocklist = create_local_table(
        spark, [(host,) for host in blocked_hosts], "host string"
    )
    result = with_url_verdicts(
        pages, create_local_table(spark, rules, RULES_SCHEMA), blocklist, max_bytes
    )
    assert result.columns == [*pages.columns, "path", "verdict"]
    return [
        tuple(row) for row in result.select("host", "path", "rule", "verdict").collect()
    ]


def test_cascade_eliminates_first_level_false_positives(spark):
    universe = spark.range(20_000).select("id", F.col("id").cast("string").alias("key"))
    cascade = build_cascade(universe.filter("id % 20 = 0"), universe, shrinkage=0.25)
    assert len(cascade.levels) >= 4
    assert universe.filter(cascade.levels[0].passes(F.col("key"))).count() > 1000
    assert (
        universe.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 20 == 0)
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="over 100 bytes"):
        build_cascade(universe, universe, max_bytes=100)


@parametrize_cascade_and_join
def test_verdicts_match_reference(spark, max_bytes):
    hosts = [
        "com",
        "example.com",
        "notexample.com",
        "a.www.example.com",
        "x.net",
        "bad.net",
        "a.bad.org",
        "notbad.org",
    ]
    hosts += ["example.com:80", "example.com.", ".com", "", "a." * 5000 + "net"]
    host_paths = list(
        product(hosts, ["", "/", "/en", "/en/", "/EN/1", "/es/é", "/fr/" + "x" * 9000])
    )
    blocked_hosts = ["bad.net", "bad.org", "example.com"]
    expected = [
        (host, path, *reference_verdict(host, path, URL_RULES, blocked_hosts))
        for host, path in host_paths
    ]
    urls = [f"http://{host}{path}?a=/en/#b" for host, path in host_paths]
    assert run_url_filter(spark, max_bytes, urls, URL_RULES, blocked_hosts) == expected


@parametrize_cascade_and_join
def test_handles_edge_case_urls_and_rules(spark, max_bytes):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        ("block", None, "/"),
        (None, "b.org", "/"),
    ]
    urls = [
        None,
        "",
        "a.org/x",
        "x://ÉA.Org#/y",
        "x://A.ORG/P\nq?r://s",
        "x://A.ORG/P\nq",
        "x://b.org/",
    ]
    assert run_url_filter(spark, max_bytes, urls, rules, [None, ""]) == [
        *[("", "", None, "allow")] * 3,
        ("Éa.org", "", None, "allow"),
        *[("a.org", "/P\nq", "a.org", "block")] * 2,
        ("b.org", "/", None, "allow"),
    ]
    assert run_url_filter(spark, max_bytes, ["x://a.org/"], []) == [
        ("a.org", "/", None, "allow")
    ]
    assert run_url_filter(spark, max_bytes, [], URL_RULES) == []


def test_query_plan_has_no_join_shuffle_or_python_udf(spark, medium_dir):
    result = judge_urls(spark, medium_dir)
    assert not [
        line
        for keyword in ("Join", "Exchange", "Python", "html")
        for line in find_plan_lines(result, keyword)
    ]
    rows = result.collect()
    blocked_keywords = "casino bets pills adult spam ads-".split()
    blocked_hosts = {
        row.host
        for row in rows
        if any(keyword in row.host for keyword in blocked_keywords)
    }
    assert all(
        (row.rule, row.verdict)
        == reference_verdict(row.host, row.path, URL_RULES, blocked_hosts)
        for row in rows
    )
    assert any(row.rule is None and row.verdict == "block" for row in rows)
