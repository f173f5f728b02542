"""Apply URL allow and block rules using Bloom filter cascades instead of joins."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.llm.bloom_cascade import BloomCascade
from tabforest.llm.columns import let, sanitize_text
from tabforest.operators.projections import with_pushdown_barrier
from tabforest.sources.scratch import materialize, short_lived_scratch

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame of ``host``, ``path`` and ``verdict`` from in-memory rules."""
    rule_array = F.from_json(F.lit(json.dumps(list(rules))), "array<array<string>>")
    rows = spark.range(1, numPartitions=1).select(F.explode(rule_array).alias("rule"))
    return rows.selectExpr("rule[0] AS host", "rule[1] AS path", "rule[2] AS verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best-matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path runs from there to ``?`` or ``#``. A rule has a ``host``, ``path`` and ``verdict``.
    It matches URLs on its host or any subdomain whose path starts with the rule's path. The longest
    rule takes precedence, with ties going to the longer host. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A URL's candidate keys combine its host suffixes with its path prefixes. One cascade, built over
    the keys of all pages, identifies exactly which keys are rules, and a second identifies the
    block rules. Evaluation is then a projection, so pages are never shuffled, even for hot hosts.

    All rows are preserved, including duplicates, and existing columns with the output names are
    replaced. A URL that is null or lacks ``://`` has an empty host and path. A null host or path in
    a rule is treated as empty, and a rule listed with both verdicts blocks. Either input may be
    empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    url = sanitize_text(url_col)
    parsed_url = F.struct(
        _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    with short_lived_scratch():
        rules = _validate_rules(rules)
        shapes = _collect_rule_shapes(rules)
        keys = let(parsed_url, lambda parts: _candidate_join_keys(parts, shapes))
        rule_filter = BloomCascade.of(rules, pages.select(F.explode(keys).alias("key")))
        block_filter = BloomCascade.of(rules.filter(F.col("verdict") == BLOCK), rules)

    def get_verdict(rule: Column) -> Column:
        return (
            F.when(rule.isNull(), default)
            .when(block_filter.contains(rule), BLOCK)
            .otherwise(ALLOW)
        )

    def evaluate_rules(parts: Column) -> Column:
        matching_keys = F.filter(
            _candidate_join_keys(parts, shapes), rule_filter.contains
        )
        return let(
            F.array_max(F.transform(matching_keys, _precedence))["key"],
            lambda rule: parts.withField("rule", rule).withField(
                "verdict", get_verdict(rule)
            ),
        )

    evaluated = with_pushdown_barrier(pages, "host", let(parsed_url, evaluate_rules))
    output_cols = ("host", "path", "rule", "verdict")
    return evaluated.withColumns({name: F.col("host")[name] for name in output_cols})


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _validate_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    key = F.concat(host, path).alias("key")
    rules = materialize(
        rules.select(host.alias("host"), path.alias("path"), "verdict", key)
    )
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & path.rlike(r"\A(/|\z)")
    )
    if invalid_rule := rules.filter(~is_valid.eqNullSafe(True)).drop("key").first():
        raise ValueError(
            f"a rule needs a host, a path from '/' on and a verdict: {invalid_rule}"
        )
    return rules


def _collect_rule_shapes(rules: DataFrame) -> Column:
    """Collect the rules' distinct (host label count, path length) pairs into a constant array."""
    n_labels = F.size(F.split("host", r"\."))
    shape = F.struct(n_labels.alias("labels"), F.length("path").alias("chars"))
    shapes = sorted(
        row[0] for row in rules.select(F.to_json(shape)).distinct().collect()
    )
    return F.from_json(
        F.lit(f"[{','.join(shapes)}]"), "array<struct<labels: int, chars: int>>"
    )


def _candidate_join_keys(parsed_url: Column, shapes: Column) -> Column:
    def build_key(shape: Column) -> Column:
        suffix = F.call_function(
            "substring_index", parsed_url["host"], F.lit("."), -shape["labels"]
        )
        return F.concat(suffix, F.substring(parsed_url["path"], 1, shape["chars"]))

    return F.transform(shapes, build_key)


def _precedence(key: Column) -> Column:
    host_length = F.length(F.substring_index(key, "/", 1))
    return F.struct(
        F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )
