"""Tests comparing URL verdicts with a brute-force reference implementation. All hosts are synthetic."""

import random
import re

import pytest

from playlens.llm.urls import apply_url_rules, create_rule_table
from tests.llm import corpus
from tests.support import assert_same_rows, records, collect_sorted_tuples

EDGE_CASE_URLS = [
    None,
    "",
    "a.com/x",
    "://",
    "http://",
    "http://A.B.COM",
    "http://com?x=/a",
    "http://b.com#/a",
    "x://É.com/",
]
EDGE_CASE_URLS += [
    "http://a.com:80/a",
    "http://.a.com/a",
    "http://a.com./a",
    "a://b.com/a://a.net/",
    "http://a.com/a\nb",
]
EDGE_CASE_URLS += [
    "http://" + "a." * 3000 + "com/" + "a/" * 20_000,
    "http://a.com/é\U0010ffff",
    "http://xa.com/a",
]


def reference_url_verdict(url, rules, default):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    valid_rules = [
        (verdict, (rule_host or "").lower(), prefix or "")
        for verdict, rule_host, prefix in rules
        if verdict
    ]
    matching_rules = [
        (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
        for verdict, rule_host, prefix in valid_rules
        if (not rule_host or f".{host}".endswith(f".{rule_host}"))
        and path.startswith(prefix)
    ]
    *_, rule, verdict = max(matching_rules, default=(None, default))
    return dict(url=url, host=host, path=path, rule=rule, verdict=verdict)


def test_verdicts_match_brute_force_reference(spark, as_if_large):
    rng = random.Random(1)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "b", "a-b", "ab"], k=rng.randrange(4)),
                rng.choice(["com", "net", "co"]),
            ]
        )

    def generate_path():
        return "/" + "".join(rng.choices(["a", "b", "/", "é"], k=rng.randrange(6)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            generate_host(),
            generate_path()[: rng.randrange(1, 5)],
        )
        for _ in range(250)
    ]
    rules += [
        ("block", None, "/bbb"),
        ("allow", "AB.CO", None),
        (None, "net", ""),
        *rules[:9],
    ]
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(['', '?q=1', '#top'])}"
        for _ in range(1500)
    ]
    urls += [urls[0]] * 700 + EDGE_CASE_URLS
    pages_df = corpus.with_clashing_columns(
        spark.createDataFrame([(url,) for url in urls], "url string"), "host", "Rule"
    )
    rules_df = spark.createDataFrame(rules, "verdict string, host string, path string")
    actual = records(apply_url_rules(pages_df, rules_df, default="review"))
    expected = [reference_url_verdict(url, rules, "review") for url in urls]
    assert_same_rows(corpus.only(actual, *expected[0]), expected)
    assert {row["verdict"] for row in actual} == {"allow", "block", "review"}
    corpus.assert_clashing_columns_preserved(actual)


@pytest.mark.parametrize("urls", [[], ["http://a.com/"]], ids=["no_pages", "one_page"])
def test_empty_rule_table_allows_all_urls(spark, urls):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    assert collect_sorted_tuples(
        apply_url_rules(pages_df, create_rule_table(spark, []))
    ) == [(url, "a.com", "/", None, "allow") for url in urls]
