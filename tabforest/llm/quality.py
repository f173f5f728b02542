"""Quality rules with adaptive thresholds per language and source.

Words are delimited by ASCII whitespace. Two base rules apply to every document: it needs at least
50 words, and at most half of them may be in repeated word trigrams. The other rules compare a ratio
with interquartile range (IQR) fences for the document's language and source, so that long words are
accepted in German and symbols in a code corpus. The quartiles are estimated from mergeable sketches
over all documents.

A null text has no words and fails the base rules. A null language or source forms its own group.
Duplicate rows are each counted and get the same result. Fences are inclusive. Texts are processed
without truncation, in O(n log n) time. An empty input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.llm import quantile_sketch
from tabforest.llm.columns import column, let, sanitize_text
from tabforest.operators.joins import skew_safe_join
from tabforest.operators.parallelism import repartition_if_small
from tabforest.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document if the ratio ``part / whole`` is an outlier in its group.

    ``margin`` is the minimum distance from a quartile to its fence. It matters when most documents
    have the same ratio, for example when they contain no symbols.
    """

    name: str
    part: str
    whole: str
    margin: float
    two_sided: bool = False

    def ratio(self) -> Column:
        """Compute the ratio from the ``counts`` struct column, or null if the denominator is 0."""
        return F.try_divide(F.col("counts")[self.part], F.col("counts")[self.whole])


RULES = (
    QualityRule("word_length", "word_chars", "n_words", margin=1.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", margin=0.1),
    QualityRule("non_letters", "n_non_letters", "word_chars", margin=0.25),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", margin=0.4),
    QualityRule("repeated_words", "n_repeat_words", "n_words", margin=0.45),
)


@dataclass(frozen=True)
class QualityPolicy:
    """Quality rules and the parameters for computing their fences.

    A fence lies ``reach`` IQRs beyond its quartile. Group quartiles are smoothed towards those of
    the language, and those towards the corpus, with the prior weighted as ``prior_docs`` documents.
    This keeps a small group of low-quality documents from determining its own thresholds.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    prior_docs: int = 50


def evaluate_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return ``doc_id``, text counts, ``base_failed``, ``kept`` and ``failed_rules`` for each row.

    The texts are scanned once. Other input columns are ignored.
    """
    doc_id = column(id_col).alias("doc_id")
    stats_df = _compute_text_stats(docs, doc_id, text_col, lang_col, source_col)
    output_counts = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return _with_verdicts(stats_df, policy).select(
        "doc_id",
        *(f"counts.{name}" for name in output_counts),
        "base_failed",
        "kept",
        "failed_rules",
    )


def filter_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, keeping all columns regardless of name.

    Rows are materialized with their counts, which is much cheaper than recomputing the counts.
    """
    stats_df = _compute_text_stats(
        docs, F.struct("*").alias("row"), text_col, lang_col, source_col
    )
    return _with_verdicts(stats_df, policy).filter("kept").select("row.*")


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. ``text`` must not be null."""

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def split_and_count(text: Column) -> Column:
        all_words = F.regexp_extract_all(text, F.lit(r"\S+"), 0)
        non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        return let(
            all_words,
            lambda words: let(
                non_blank_lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return let(text, split_and_count)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting to make duplicates adjacent."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i]["window"] == sorted_trigrams[i - 1]["window"],
        )
        starts = F.flatten(
            F.transform(
                duplicate_indices,
                lambda i: F.array(
                    sorted_trigrams[i - 1]["at"], sorted_trigrams[i]["at"]
                ),
            )
        )
        positions = F.flatten(
            F.transform(starts, lambda start: F.sequence(start, start + 2))
        )
        return F.size(F.array_distinct(positions))

    def count_repeats(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams, lambda t, pos: F.struct(t.alias("window"), pos.alias("at"))
        )
        all_distinct = F.size(F.array_distinct(trigrams)) == F.size(trigrams)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(indexed), count_covered_words)
        )

    trigrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda pos: F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]),
    )
    return let(trigrams, count_repeats)


def _compute_text_stats(
    docs: DataFrame, passthrough: Column, text_col: str, lang_col: str, source_col: str
) -> DataFrame:
    group = F.struct(
        column(lang_col).cast("string").alias("lang"),
        column(source_col).cast("string").alias("source"),
    )
    counts = text_counts(sanitize_text(text_col))
    return materialize(
        repartition_if_small(docs).select(
            passthrough, group.alias("group"), counts.alias("counts")
        )
    )


def _compute_iqr_bounds(stats_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Return ``n_docs`` and ``fences`` (each rule's ``low`` and ``high``) for each ``group``."""
    ratios = F.array(*(rule.ratio() for rule in policy.rules))
    ratios_df = stats_df.select("group", F.posexplode(ratios).alias("rule_no", "ratio"))
    sketches = materialize(
        quantile_sketch.build_sketch(ratios_df, ["group", "rule_no"], F.col("ratio"))
    )
    sketches = sketches.withColumn("language", F.struct("group.lang"))

    def estimate_quartiles(keys: list[str]) -> DataFrame:
        """Estimate quartiles by ``keys``, smoothed towards the parent level ``keys[:-1]``."""
        quartiles_df = quantile_sketch.estimate_quantiles(
            sketches, keys, {"q1": 0.25, "q3": 0.75}
        )
        if not (parent_keys := keys[:-1]):
            return quartiles_df
        parent_df = estimate_quartiles(parent_keys).select(
            *parent_keys, F.struct("q1", "q3").alias("wider")
        )
        weight = F.col("count") / (F.col("count") + policy.prior_docs)
        smoothed = {
            q: weight * F.col(q) + (1 - weight) * F.col("wider")[q]
            for q in ("q1", "q3")
        }
        return quartiles_df.join(parent_df, parent_keys).withColumns(smoothed)

    def build_fence(rule_index: int, rule: QualityRule) -> Column:
        q1, q3 = (
            F.max(F.when(F.col("rule_no") == rule_index, F.col(q)))
            for q in ("q1", "q3")
        )
        distance = F.greatest(policy.reach * (q3 - q1), F.lit(rule.margin))
        low = q1 - distance if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + distance).alias("high")).alias(
            rule.name
        )

    fences = F.struct(
        *(build_fence(*indexed_rule) for indexed_rule in enumerate(policy.rules))
    )
    by_group = estimate_quartiles(["rule_no", "language", "group"]).groupBy("group")
    return materialize(
        by_group.agg(F.max("count").alias("n_docs"), fences.alias("fences"))
    )


def _with_verdicts(stats_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    def flag_violation(rule: QualityRule) -> Column:
        fence = F.col("fences")[rule.name]
        return F.when(~rule.ratio().between(fence["low"], fence["high"]), rule.name)

    n_words = F.col("counts.n_words")
    n_repeats = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    failed_rules = F.concat_ws(",", *map(flag_violation, policy.rules))
    return skew_safe_join(
        stats_df, _compute_iqr_bounds(stats_df, policy), "group", "n_docs", "left"
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (failed_rules == ""),
            "failed_rules": failed_rules,
        }
    )
