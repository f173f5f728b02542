"""Test that packing concatenates document token IDs and splits them into sequences."""

import zlib
from itertools import chain

import pytest

from tabforest.llm.packing import assemble_sequences, pack_documents
from tabforest.llm.queries import END_ID, WORD_TOKENIZER
from tests.llm import made_up


@pytest.mark.parametrize("length", [7, 2_048])
def test_chunks_match_reference_packing(spark, library_ids, length):
    rows = [
        *made_up.make_edge_case_rows(),
        *((i, made_up.generate_text(i, i)) for i in range(100, 130)),
    ]
    docs = made_up.with_clashing_columns(made_up.documents(spark, rows))
    assert docs.rdd.getNumPartitions() > 1

    expected, position = [], 0
    for doc_id, text in rows:
        ids, start = library_ids(text), 0
        while start < len(ids):
            chunk = ids[start : start + length - position % length]
            expected.append(
                (doc_id, start, len(chunk), len(ids), *divmod(position, length), chunk)
            )
            start = start + len(chunk)
            position = position + len(chunk)

    chunks = pack_documents(docs, WORD_TOKENIZER, END_ID, length)
    assert "Exchange hashpartitioning" not in made_up.get_physical_plan(chunks)
    actual = chunks.orderBy("sequence_id", "offset").collect()
    assert [
        (*row[:3], *row[4:7], made_up.ids_of(row.token_ids)) for row in actual
    ] == expected
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in actual)


@pytest.mark.parametrize("last_text, padding", [("d", []), ("d e", [9, 9])])
def test_pads_last_sequence_unless_length_is_power_of_two(
    spark, library_ids, last_text, padding
):
    rows = [(1, "a b"), (2, None), (3, None), (4, last_text)]
    chunks = pack_documents(made_up.documents(spark, rows), WORD_TOKENIZER, END_ID, 5)
    first, last = (
        assemble_sequences(chunks, 5, pad_id=9).orderBy("sequence_id").collect()
    )
    stream = list(chain.from_iterable(library_ids(text) for _, text in rows))
    assert made_up.ids_of(first.token_ids + last.token_ids) == stream + padding
    assert first.boundaries == [(0, 1, 0, 3), (3, 2, 0, 1), (4, 3, 0, 1)]


def test_empty_input(spark):
    assert (
        pack_documents(made_up.documents(spark, []), WORD_TOKENIZER, END_ID).collect()
        == []
    )
