"""Tests that URL rule matching and precedence work as documented."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from rooftree.errors import ConfigError
from rooftree.llm import queries
from rooftree.llm.url_filter import classify_urls
from tests.helpers import collect_multiset
from tests.statements import assert_matches_sql, connect_duckdb

RULES_SCHEMA = "host string, path string, verdict string"

LONG_HOST = "a." * 20_000 + "com"
LONG_PATH = "/fr/" + "b/" * 20_000

CASES = [
    (
        "http://A.Example.ORG/es/x?q#f",
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/?1", "example.org", "/en/", "org/", "allow"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
    ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
    (f"http://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "com/fr/", "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_edge_case_and_duplicate_urls(frame, at_either_size):
    cases = CASES + CASES[:1] * 30
    pages_df = frame("url string", [case[:1] for case in cases]).withColumns(
        {"site": lit(1), "Rule": lit(2)}
    )
    classified_df = classify_urls(pages_df, frame(RULES_SCHEMA, queries.URL_RULES * 2))
    assert collect_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict", "site")
    ) == Counter((*c, 1) for c in cases)


def test_full_digest_resolves_hash_prefix_collisions(frame):
    rules_df = frame(
        RULES_SCHEMA,
        [(f"h{number}.test", None, "block") for number in range(0, 2000, 2)],
    )
    pages_df = frame(
        "number int, url string",
        [(number, f"http://www.h{number}.test") for number in range(2000)],
    )
    classified_df = classify_urls(pages_df, rules_df, prefix_bytes=1)
    assert collect_multiset(classified_df.select(col("number") % 2, "verdict")) == {
        (0, "block"): 1000,
        (1, "allow"): 1000,
    }


def test_rule_precedence_matches_brute_force(frame):
    hosts = ["t", "a.t", "b.t", "b.a.t"]
    paths = ["", "/", "/x", "/xy", "/y/"]
    rules = [
        (*pair, ("allow", "block")[i % 2])
        for i, pair in enumerate(product(hosts, paths))
        if i % 3
    ]
    rules.append(("a.t", "/x", "allow"))
    expected = Counter()
    for host, path in product([*hosts, "c.b.a.t", "u"], [*paths, "/xyz"]):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2], len(rule[0])),
            default=None,
        )
        expected[
            f"ftp://{host}{path}",
            host,
            path,
            best_rule and best_rule[0] + best_rule[1],
            best_rule[2] if best_rule else "block",
        ] += 1
    pages_df = frame("url string", [row[:1] for row in expected])
    assert (
        collect_multiset(
            classify_urls(pages_df, frame(RULES_SCHEMA, rules), default="block")
        )
        == expected
    )


def test_handles_empty_rules_and_empty_input(frame):
    pages_df = frame("url string", [("http://a.org/",)])
    assert collect_multiset(
        classify_urls(pages_df, frame(RULES_SCHEMA, [])).select("rule", "verdict")
    ) == {(None, "allow"): 1}
    assert (
        classify_urls(
            pages_df.limit(0), frame(RULES_SCHEMA, queries.URL_RULES)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "rule",
    [
        (None, "/", "block"),
        ("org", "x", "block"),
        ("org", "/", None),
        ("a/", "", "allow"),
    ],
)
def test_rejects_invalid_rules(frame, rule):
    with pytest.raises(ConfigError):
        classify_urls(frame("url string", []), frame(RULES_SCHEMA, [rule]))


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir),
        connect_duckdb(sample_dir),
        queries.URL_VERDICTS_SQL,
    )
