import re

import pytest
from pyspark.sql import functions as F

from reviewprep.llm import queries, queries_sql, recipe
from reviewprep.llm.bloom import BlockedBloomFilter
from reviewprep.llm.url_filter import canonical_url, apply_url_rules
from reviewprep.operators.joins import BROADCAST_LIMIT_SETTING
from reviewprep.session import session_settings
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_dir,
    frame,
    physical_plan,
    read_rows,
    collect_tuples,
)

RULE_SCHEMA = "host string, path string, verdict string"


def _expected_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), F.col("id"))
    candidates, non_members = bloom.split(spark.range(120_000), F.col("id"))
    assert non_members.filter("id < 20000").count() == 0
    assert 20_000 < candidates.count() < 21_500
    assert candidates.count() + non_members.count() == 120_000


def test_edge_case_urls_use_longest_matching_rule(spark, either_join):
    rules = [*recipe.URL_RULES, ("org", "/ab", "allow"), ("org", "/ab", "block")]
    rules += [("a.org", "/", "allow"), ("io", "", "block")]
    hosts = [
        "com",
        "Example.COM",
        "www.example.com",
        "x.www.example.com",
        "badexample.com",
        "",
    ]
    hosts += [
        "example.com:80",
        "example.com.",
        "É.net",
        ".net",
        "a.org",
        "b.org",
        "io",
        "a\n.net",
    ]
    suffixes = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/1?a=/fr/",
        "?/en/",
        "#/en/",
        "/abc",
        "/fr/://x",
    ]
    urls = [f"https://{host}{suffix}" for host in hosts for suffix in suffixes]
    urls += [
        None,
        None,
        "",
        "example.com/en/",
        "://a.net/fr/",
        f"x://{'a.' * 90_000}net/es/",
    ]
    pages = frame(
        spark, "url string, rule int, _best int", [(url, 1, 2) for url in urls]
    )
    incomplete_rules = [(None, "/", "block"), ("io", "/", None)]
    verdicts = apply_url_rules(
        pages, frame(spark, RULE_SCHEMA, rules + incomplete_rules)
    )
    expected = [(url, 2, *_expected_verdict(url, rules)) for url in urls]
    assert_same_rows(
        verdicts.select("url", "_best", "host", "path", "rule", "verdict"), expected
    )


def test_rule_matching_many_hosts_does_not_shuffle_pages(spark):
    pages = spark.range(20_000).selectExpr(
        "concat('https://site', id, '.com/en/') AS url"
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        verdicts = apply_url_rules(pages, frame(spark, RULE_SCHEMA, recipe.URL_RULES))
    assert "SortMergeJoin" not in physical_plan(verdicts)
    assert collect_tuples(verdicts.groupBy("rule", "verdict").count()) == [
        ("com/", "allow", 20_000)
    ]


@pytest.mark.parametrize("bits_per_key", [12, 0.01])
def test_bloom_false_positives_do_not_change_host_verdicts(spark, bits_per_key):
    rules = [(f"{n}.org", "/", "block") for n in range(0, 900, 2)] + [
        ("org", "/a", "allow")
    ]
    rules += [(f"www.{n}.org", "/", "allow") for n in range(0, 900, 3)]
    urls = [
        f"http://{sub}{n}.org/{'ab'[n % 5 > 2]}"
        for n in range(90)
        for sub in ("", "x.www.")
    ]
    pages = frame(spark, "url string", zip(urls))
    verdicts = apply_url_rules(
        pages, frame(spark, RULE_SCHEMA, rules), bits_per_key=bits_per_key
    )
    assert_same_rows(verdicts, [(url, *_expected_verdict(url, rules)) for url in urls])


def test_canonical_url_strips_only_insignificant_components(spark):
    # These are dummy credentials for the test.
    expected = {
        "HTTP://me:secret@A.org.:80?utm_source=x#top": "a.org/",
        "https://a.org:8080/P?b=2&&a=1&gclid=3": "a.org:8080/P?a=1&b=2",
        "a.org/": None,
    }
    urls = frame(spark, "url string", zip(expected))
    assert (
        dict(collect_tuples(urls.select("url", canonical_url(F.col("url")))))
        == expected
    )


@pytest.mark.parametrize("bits_per_key", [12, 0.01])
def test_blocklist_is_exact_regardless_of_bloom_false_positive_rate(
    spark, either_join, bits_per_key
):
    pages = spark.range(3000).selectExpr(
        "id", "concat('https://A.org/', id, '#top') AS url"
    )
    blocklist = spark.range(0, 9000, 3).selectExpr("concat('http://a.org/', id) AS url")
    rules = frame(spark, RULE_SCHEMA, [("a.org", "/9", "allow")])
    verdicts = apply_url_rules(
        pages, rules, blocklist.union(blocklist), bits_per_key=bits_per_key
    )
    expected = [
        (n, "block" if n % 3 == 0 and str(n)[0] != "9" else "allow")
        for n in range(3000)
    ]
    assert_same_rows(verdicts.select("id", "verdict"), expected)


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages = frame(spark, "url string", [("http://a.net/fr/",)])
    verdicts = apply_url_rules(pages, frame(spark, RULE_SCHEMA, []), pages.limit(0))
    assert collect_tuples(verdicts) == [
        ("http://a.net/fr/", "a.net", "/fr/", None, "allow")
    ]
    assert (
        apply_url_rules(
            pages.limit(0), frame(spark, RULE_SCHEMA, recipe.URL_RULES)
        ).count()
        == 0
    )


def test_query_matches_brute_force_without_python_udfs(spark):
    tables = data_dir("sf0.01")
    pages = read_rows(tables, "pages")
    verdicts = queries.url_verdicts(spark, tables)
    expected = [
        (page["page_id"], *_expected_verdict(page["url"], recipe.URL_RULES))
        for page in pages
    ]
    assert_same_rows(verdicts, expected)
    assert_matches_sql(verdicts, queries_sql.URL_VERDICTS_SQL, tables)
    assert "Python" not in physical_plan(verdicts)
