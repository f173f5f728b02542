"""Parsing and scoring of row batches and request payloads. The malformed payloads are synthetic."""

import ast
import json
import logging
import random
from contextlib import suppress

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tabforest import SchemaError, StoredTable, answer, from_rows, score_rows
from tabforest.plans.ingest import ingest_valid_batches
from tabforest.plans.serving import normalize_literal_payloads
from tabforest.presets import SCORING_SCHEMA
from tabforest.queries.serving import answer_literal_requests
from tabforest.sources.catalog import ModelCatalog
from tabforest.sources.payloads import parse_payloads
from tabforest.sources.row_batches import (
    get_accepted_rows,
    parse_batches,
    get_rejected_batches,
)
from tabforest.sources.tables import read_table, create_local_df
from tests import by_hand, made_up
from tests.duck import assert_same_rows

SCHEMA = (
    StructType()
    .add("size", IntegerType())
    .add("role", StringType())
    .add("id", LongType())
)

ROLES = ("", "s", "end", '"', "\\", '\\"', "],[", "é\U0001f600")
PAYLOADS = [
    *(None, "", " \t\r\n", "[]", " [\n] ", "\f", "null", "7", '"[]"', "{}"),
    *("[", "]", "[]]", "[],[]"),
    *("[[]]", "[null]", "[1, 2, 3]", '["[1, 2, 3]"]', '[{"size": 1}]', "[[[1, 2, 3]]]"),
    *(
        "[[1, 2, 3]] x",
        "[[1, 2, 3]],",
        "[[1, 2, 3],]",
        '[[1, 2, 3]], [["end"]]',
        "[[1, 2, 3], 4]",
    ),
    *(
        "[[1, 'a', 3]]",
        "[(1, 2, 3)]",
        "[[1, None, 3]]",
        "[[1, NaN, 3]]",
        "[[1, 2, 3]] // note",
    ),
    *(
        '[[1, "a\nb", 3]]',
        '[[1, "\\x", 3]]',
        "\ufeff[[1, 2, 3]]",
        '[[1,"a",3]],[["end"]]]',
    ),
    *(
        f"[[{size}, null, null]]"
        for size in ("01", "+1", "1.0", "1e2", '"1"', "true", "[1]", "-0")
    ),
    *(
        f"[[{size}, null, {key}]]"
        for size, key in ((2**31, 0), (-(2**31), 2**63 - 1), (0, 2**63))
    ),
    *(json.dumps([[1, role, 2]]) for role in ROLES),
]


def make_corrupted_payloads(count: int) -> list[str]:
    rng, payloads = random.Random(1), []
    for _ in range(count):
        chars = list('[[12, "a\\"b", -7], [null, "\\u00e9\\\\", 0]]')
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(chars) + 1)
            replacement = rng.choices('[]{}",:\\ \n-.e019s', k=rng.randint(0, 2))
            chars[offset : offset + rng.randint(0, 2)] = replacement
        payloads.append("".join(chars))
    return payloads


def bind(spark, payloads):
    return parse_payloads(
        create_local_df(spark, enumerate(payloads), "no int, payload string"), SCHEMA
    )


def test_payload_parsing_matches_standard_json_parser(spark):
    payloads = PAYLOADS + make_corrupted_payloads(5_000)
    parsed_df = bind(spark, payloads)
    reasons = dict(get_rejected_batches(parsed_df, ["no"]).collect())
    for i, payload in enumerate(payloads):
        assert reasons.get(i) == by_hand.get_payload_error(payload, SCHEMA), payload
    assert set(reasons.values()) == {"empty", "unreadable", "shape", "type"}

    rows = {row[:2]: row[2:] for row in get_accepted_rows(parsed_df, ["no"]).collect()}
    for i in set(range(len(payloads))) - set(reasons):
        for position, (size, role, key) in enumerate(json.loads(payloads[i])):
            actual = rows.pop((i, position))
            expected_role = role if role is None or isinstance(role, str) else actual[1]
            assert actual == (size, expected_role, key), payloads[i]
    assert not rows


def test_string_column_coerces_other_types_to_json_text(spark):
    texts = ["18", "-4", "1.5", "true", '["a","s"]', '{"s":"a\\"b"}']
    df = get_accepted_rows(bind(spark, [f"[[1, {text}, 2]]" for text in texts]), ["no"])
    assert [row.role for row in df.collect()] == texts


def test_string_coercion_normalizes_json_formatting(spark):
    cases = {"1.50": "1.5", "1e2": "100.0", "[1, 2]": "[1,2]", '"1.50"': "1.50"}
    df = get_accepted_rows(bind(spark, [f"[[1, {text}, 2]]" for text in cases]), ["no"])
    assert [row.role for row in df.collect()] == list(cases.values())


def test_large_payload_with_long_strings_is_not_truncated(spark):
    rows = [[i, '\\"' * (50_000 if i == 0 else 1), i] for i in range(20_000)]
    actual = (
        get_accepted_rows(bind(spark, [json.dumps(rows)]), []).drop("row_pos").collect()
    )
    assert list(map(list, actual)) == rows


def test_rejected_batches_are_reported_with_their_reason(spark, tmp_path, caplog):
    valid = ["+1", " a", None]
    batches = [
        [valid, valid],
        None,
        [],
        [valid, None],
        [valid[:2]],
        [["1 ", "a", "2"], valid],
    ]
    df = create_local_df(
        spark, enumerate(batches), "no int, batch_rows array<array<string>>"
    )
    with caplog.at_level(logging.INFO, "tabforest"):
        accepted_df = ingest_valid_batches(
            parse_batches(df, SCHEMA), ["no"], str(tmp_path)
        )
    assert accepted_df.collect() == [(0, 0, 1, " a", None), (0, 1, 1, " a", None)]
    report = dict(StoredTable(spark, str(tmp_path)).read().collect())
    assert report == {1: "empty", 2: "empty", 3: "shape", 4: "shape", 5: "type"}
    assert "rejected 2 batches as shape" in caplog.text


@pytest.mark.parametrize(
    "rows", [[], [[1, "a"]], [[1.5, "a", 2]], [["1", "a", 2]], [None]]
)
def test_in_memory_rows_must_match_schema(spark, rows):
    with pytest.raises(SchemaError):
        from_rows(spark, rows, SCHEMA)


def test_score_rows_preserves_input_order(spark, model):
    rng = random.Random(1)
    people = [
        *(made_up.person(rng) for _ in range(20)),
        made_up.person(rng, gender="?"),
    ]
    expected = [
        by_hand.score(model.forest, by_hand.vector(row, model.codes)) for row in people
    ]
    assert (
        score_rows(spark, model, list(map(made_up.inputs, people)), SCORING_SCHEMA)
        == expected
    )


def test_non_empty_requests_fail_without_model(spark):
    payloads = ["[]", "[[1, 2, 3]]", "?"]
    requests_df = create_local_df(
        spark, enumerate(payloads), "request_id long, payload string"
    )
    responses = answer(requests_df, None, SCHEMA).collect()
    assert_same_rows(
        responses, [(0, "empty", None), (1, "error", None), (2, "error", None)]
    )


def collect_parsed_payloads(spark, payloads) -> list:
    df = normalize_literal_payloads(
        create_local_df(spark, zip(payloads), "payload string")
    )
    return [by_hand.parse_payload(row.payload) for row in df.collect()]


def test_python_literal_and_json_payloads_round_trip(spark):
    rng = random.Random(2)
    tokens = [
        "'",
        '"',
        "\\",
        "x41",
        "(",
        ")",
        ",]",
        "None",
        "\n",
        "\x07",
        "\xa0",
        "é",
        "\U0001f600",
    ]

    def make_value():
        text = "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        return rng.choice([text, text, -7, 2.5, None, True, False])

    batches = [
        [
            [make_value() for _ in range(rng.randint(0, 4))]
            for _ in range(rng.randint(0, 3))
        ]
        for _ in range(2_000)
    ]
    for serialize in (repr, lambda rows: repr(tuple(map(tuple, rows))), json.dumps):
        assert collect_parsed_payloads(spark, list(map(serialize, batches))) == batches


def test_malformed_or_unsupported_literals_remain_unparseable(spark):
    invalid = [
        "[(1, 'a)]",
        "[(1, 'a'",
        "[,]",
        "[(1,, 2)]",
        "[(1, a)]",
        "[(1, 'a\")]",
        "print('a')",
    ]
    invalid.append(repr([(1, "\U000e0001")]))
    assert collect_parsed_payloads(spark, invalid) == [None] * len(invalid)


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_literal_request_responses_match_literal_eval_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    model = ModelCatalog(spark, data_dir).current_model()
    forest = model.forest
    codes = model.codes
    expected = {}
    literal_ids = set()
    for request_id, _, _, payload in read_table(
        spark, data_dir, "score_requests"
    ).collect():
        if by_hand.parse_payload(payload) is None:
            with suppress(SyntaxError, ValueError):
                payload = json.dumps(ast.literal_eval(payload))
                literal_ids.add(request_id)
        error = by_hand.get_payload_error(payload, SCORING_SCHEMA)
        scores = [None]
        if not error:
            rows = (dict(zip(SCORING_SCHEMA.names, row)) for row in json.loads(payload))
            scores = [by_hand.score(forest, by_hand.vector(row, codes)) for row in rows]
        failure_status = "empty" if error == "empty" else "error"
        expected[request_id] = (
            (failure_status, None) if None in scores else ("ok", scores)
        )
    assert any(expected[request_id][0] == "ok" for request_id in literal_ids)
    responses = answer_literal_requests(spark, data_dir).collect()
    assert_same_rows(
        responses, [(key, *response) for key, response in expected.items()]
    )
