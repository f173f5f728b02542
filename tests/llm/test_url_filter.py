"""Tests for URL filtering rules and the underlying Bloom filter cascades."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tabforest.llm import bloom_cascade
from tabforest.llm.bloom_cascade import BloomCascade
from tabforest.llm.queries import URL_RULES
from tabforest.llm.url_filter import ALLOW, BLOCK, apply_url_rules, build_rule_table
from tabforest.sources.tables import create_local_df
from tests.duck import assert_same_rows
from tests.llm import made_up

ADDED_COLUMNS = ["host", "path", "rule", "verdict"]

URL_CASES = [
    (None, "", "", None, ALLOW),
    ("example.org/es/", "", "", None, ALLOW),
    ("http://example.org", "example.org", "", None, ALLOW),
    (
        "http://WWW.Example.ORG/es/x?q=/en/1#f",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        BLOCK,
    ),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("x://example.org/en/12", "example.org", "/en/12", "example.org/en/1", BLOCK),
    ("http://example.org?/es/", "example.org", "", None, ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("http://É.com/de/\nx://org/", "É.com", "/de/\nx://org/", "com/de/", BLOCK),
    ("://com/fr/" + "a" * 99_999, "com", "/fr/" + "a" * 99_999, "com/fr/", ALLOW),
]


def run_url_filter(spark, urls, rules, **options):
    pages = create_local_df(spark, [(url,) for url in urls], "url string")
    return apply_url_rules(
        made_up.with_clashing_columns(pages), build_rule_table(spark, rules), **options
    )


def test_example_urls_match_expected_rules(spark):
    expected = [*URL_CASES, URL_CASES[3]]
    actual = run_url_filter(spark, [row[0] for row in expected], URL_RULES)
    assert_same_rows(actual.select("url", *ADDED_COLUMNS).collect(), expected)
    assert actual.select("key", "`a.b`").distinct().collect() == [("key", "a.b")]
    assert not re.search(
        "Join|Exchange|Python|Arrow", made_up.get_physical_plan(actual)
    )


def test_random_rules_match_brute_force_reference(spark):
    rng = random.Random(3)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    rules = [(*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(60)]
    expected = []
    for host, path in (generate_host_and_path() for _ in range(600)):
        matching_rules = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, BLOCK))[2:])
        )
    urls = [f"http://{host}{path}" for host, path, *_ in expected]
    assert_same_rows(
        run_url_filter(spark, urls, rules, default=BLOCK)
        .select(ADDED_COLUMNS)
        .collect(),
        expected,
    )


def test_deep_cascade_eliminates_first_level_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom_cascade, "MAX_LEVEL_BITS", 2_048)
    universe = spark.range(5_000).selectExpr(
        "string(id) AS key", "id % 17 = 0 AS listed"
    )
    cascade = BloomCascade.of(universe.filter("listed"), universe.union(universe))
    key, listed = F.col("key"), F.col("listed")
    assert len(cascade.levels) > 2
    assert universe.filter(cascade.levels[0].may_contain(key) != listed).count() > 0
    assert universe.filter(cascade.contains(key) != listed).count() == 0


def test_empty_urls_or_rules(spark):
    assert run_url_filter(spark, [], URL_RULES).count() == 0
    assert run_url_filter(spark, ["a://b/c"], []).select(ADDED_COLUMNS).collect() == [
        ("b", "/c", None, ALLOW)
    ]


@pytest.mark.parametrize(
    "rule", [("a", "/", None), ("a", "b", BLOCK), ("a/b", "", ALLOW)]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError, match="a rule needs"):
        run_url_filter(spark, [], [rule])
