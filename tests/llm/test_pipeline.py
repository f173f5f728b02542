"""End-to-end tests for the five pipeline stages. The documents and email address are synthetic."""

from itertools import chain

import pytest

import corpus_pipeline
from tabforest.sources.scratch import materialize
from tabforest.sources.tables import table_path
from tests.llm import made_up

EMAIL_ADDRESS = "jo.smith@example.org"
CLEAN_DOCS = [
    (i, made_up.generate_text(150, i, lang), lang, "web")
    for i, lang in enumerate(["en", "de"] * 20)
]
VALID_EDGE_CASE_DOCS = [
    (50, made_up.generate_text(20_000, "long"), None, None),
    (None, made_up.generate_text(90, "no id"), "en", "web"),
    (51, f"{made_up.generate_text(90, 'private')} {EMAIL_ADDRESS}", "en", "web"),
]
LOW_QUALITY_DOCS = [
    (60, None, "en", "web"),
    (61, "", None, None),
    (62, "buy now " * 99, "en", "web"),
]
UNKNOWN_LANGUAGE_DOCS = [
    (70, " ".join(chr(0x4E00 + 97 * i) * 5 for i in range(60)), None, "web")
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (80, *CLEAN_DOCS[1][1:]),
    (81, f"{CLEAN_DOCS[2][1]} and more", "en", "web"),
]


def test_each_stage_processes_previous_stage_output(spark, library_ids):
    rows = [
        *DUPLICATE_DOCS,
        *UNKNOWN_LANGUAGE_DOCS,
        *LOW_QUALITY_DOCS,
        *VALID_EDGE_CASE_DOCS,
        *CLEAN_DOCS,
    ]
    docs = made_up.documents(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs = docs.selectExpr(
        "*", "map('id', doc_id) AS tags", "array(struct(lang)) AS nested"
    )
    docs = input_docs = made_up.with_clashing_columns(docs)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(
        filters,
        (LOW_QUALITY_DOCS, UNKNOWN_LANGUAGE_DOCS, DUPLICATE_DOCS, []),
        strict=True,
    ):
        docs = materialize(stage(spark, docs, "unused"))
        for row in dropped_rows:
            rows.remove(row)
        assert docs.dtypes == input_docs.dtypes
        assert sorted(str(row[0]) for row in docs.collect()) == sorted(
            str(row[0]) for row in rows
        )

    output_rows = docs.collect()
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in output_rows
    )
    assert [row.doc_id for row in output_rows if row[:4] not in rows] == [51]
    chunks = pack(spark, docs, "unused").orderBy("sequence_id", "offset").collect()
    stream = made_up.ids_of(b"".join(chunk.token_ids for chunk in chunks))
    assert stream == list(
        chain.from_iterable(library_ids(row.text) for row in output_rows)
    )


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], set()),
        ([*CLEAN_DOCS[:4], *LOW_QUALITY_DOCS, *DUPLICATE_DOCS], {0, 1, 2, 3}),
    ],
)
def test_cli_processes_input_directory(spark, tmp_path, rows, kept):
    made_up.documents(spark, rows).write.parquet(table_path(str(tmp_path), "documents"))
    corpus_pipeline.main([f"--data={tmp_path}", f"--output={tmp_path}/sequences"])
    sequences = spark.read.parquet(f"{tmp_path}/sequences").collect()
    assert {boundary.doc_id for row in sequences for boundary in row.boundaries} == kept
