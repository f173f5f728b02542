"""Tests for quality metrics, base rules and adaptive thresholds per language and source."""

import re
from collections import Counter

from tabforest.llm.quality import filter_quality, evaluate_quality
from tests.duck import assert_same_rows
from tests.llm import made_up


def reference_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall("[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "| ")


def corpus() -> tuple[list[tuple], set[int]]:
    """Return test rows and the IDs expected to be rejected.

    Symbol-heavy text is typical only for the ``code`` source.
    """
    rows = [(i, made_up.generate_text(120, i), "en", "news") for i in range(600)]
    rows += [
        (i, with_symbols(made_up.generate_text(120, i)), "en", "code")
        for i in range(600, 1_600)
    ]
    rows += [
        (i, made_up.generate_text(120, i, "de"), "de", None)
        for i in range(1_600, 1_700)
    ]
    repetitive_text = (
        "\n".join(f"word{i} more{i}\nclick" for i in range(30)) + "\nclick" * 9
    )
    invalid_rows = [
        (-1, with_symbols(made_up.generate_text(120, -1)), "en", "news"),
        (
            -2,
            " ".join(
                f"{word}{word}{word}" for word in made_up.generate_text(99, -2).split()
            ),
            "de",
            None,
        ),
        (-3, " ".join(str(7_919 * i) for i in range(2, 99)), "en", "news"),
        (-4, repetitive_text, "en", "news"),
        (-5, made_up.generate_text(49, -5), "en", "news"),
        (-6, None, None, None),
        (
            -7,
            " ".join(word + "$" * 8 for word in made_up.generate_text(99, -7).split()),
            None,
            "alone",
        ),
    ]
    valid_rows = [(2_000, made_up.generate_text(50, 0), None, None), rows[0]]
    return [*rows, *invalid_rows, *valid_rows], {row[0] for row in invalid_rows}


def test_metrics_match_python_reference(spark):
    phrase = "a b c d e f g h i j k l m"
    filler = " ".join(f"w{i}" for i in range(26))
    texts = ["a a a", "a a a a", "a b c x a b c", "x\n \nx\n \nx \ny\r\ny"]
    texts += [
        f"{phrase} {filler} {phrase}",
        f"{phrase} {filler[3:]} {phrase}",
        "spam " * 30_000,
    ]
    rows = [*made_up.make_edge_case_rows(), *enumerate(texts, start=100)]
    actual = evaluate_quality(
        made_up.with_clashing_columns(made_up.documents(spark, rows))
    ).collect()
    assert_same_rows(
        [row[:7] for row in actual],
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )
    assert {(104, False), (105, True)} < {
        (row.doc_id, row.base_failed) for row in actual
    }
    assert not any(row.kept for row in actual if row.base_failed)


def test_thresholds_adapt_to_source(spark):
    rows, rejected_ids = corpus()
    quality_df = evaluate_quality(made_up.documents(spark, rows))
    failed_rules = dict(
        quality_df.where("NOT kept").select("doc_id", "failed_rules").collect()
    )
    assert failed_rules.keys() == rejected_ids
    for i, rule in enumerate(
        ["symbols", "word_length", "non_letters", "repeated_lines"], start=1
    ):
        assert rule in failed_rules[-i]
    assert not re.search("Python|Arrow|Pandas", made_up.get_physical_plan(quality_df))


def test_filter_preserves_schema_and_valid_rows(spark, large_scale_joins):
    rows, rejected_ids = corpus()
    docs = made_up.with_clashing_columns(made_up.documents(spark, rows))
    filtered_docs = filter_quality(docs)
    assert filtered_docs.dtypes == docs.dtypes
    assert_same_rows(
        filtered_docs.collect(),
        [row for row in docs.collect() if row.doc_id not in rejected_ids],
    )


def test_empty_input(spark):
    assert evaluate_quality(made_up.documents(spark, [])).collect() == []
