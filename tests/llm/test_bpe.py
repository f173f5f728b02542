"""Test that forced-boundary BPE encoding and decoding match the tokenizers library."""

import json
import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabforest.llm.bpe import BytePairCodec, decode_ids, encode_texts
from tabforest.llm.queries import WORD_TOKENIZER
from tabforest.llm.token_stream import TextEncoder, id_array, load_tokenizer
from tabforest.llm.workers import read_vocabulary
from tests.duck import assert_same_rows
from tests.llm import made_up

TOKENIZERS = [WORD_TOKENIZER, "byte_bpe_50k.json"]
PIECES = st.sampled_from([" ", "\n", "'s", "the", "aa", "É", "<|endoftext|>", "1", "!"])
TEXTS = st.lists(PIECES | st.text(max_size=4), max_size=30).map("".join)


@cache
def loaded(file_name: str):
    config = read_vocabulary(file_name)
    return load_tokenizer(config), BytePairCodec(config), TextEncoder(config)


def reference_round_trip(file_name: str, text: str | None) -> tuple[list[int], str]:
    tokenizer = loaded(file_name)[0]
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("file_name", TOKENIZERS)
def test_edge_case_rows_match_reference(spark, file_name):
    docs = made_up.with_clashing_columns(
        made_up.documents(spark, made_up.make_edge_case_rows())
    )
    actual = encode_texts(docs, file_name, with_decoded=True).collect()
    expected = [
        (doc_id, *reference_round_trip(file_name, text))
        for doc_id, text in made_up.make_edge_case_rows()
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_tokens, made_up.ids_of(row.token_ids), row.decoded)
            for row in actual
        ],
        [(doc_id, len(ids), ids, decoded) for doc_id, ids, decoded in expected],
    )


@pytest.mark.parametrize("file_name", TOKENIZERS)
@settings(deadline=None, max_examples=200, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_arbitrary_texts_match_reference(file_name, texts):
    _, codec, text_encoder = loaded(file_name)
    encoded = codec.encode(pa.array(texts))
    actual = zip(map(made_up.ids_of, encoded.tolist()), codec.decode(encoded).tolist())
    assert list(actual) == [reference_round_trip(file_name, text) for text in texts]
    assert text_encoder.encode(pa.array(texts)) == encoded


@pytest.mark.parametrize("length", [63, 64, 65, 200_000])
def test_long_words_match_reference(length):
    text = "".join(random.Random(length).choices("aeinrst", k=length))
    (actual,) = loaded(WORD_TOKENIZER)[1].encode(pa.array([text])).tolist()
    assert made_up.ids_of(actual) == reference_round_trip(WORD_TOKENIZER, text)[0]


def test_byte_pair_absent_from_all_tokens_forces_boundary():
    joinable = loaded(WORD_TOKENIZER)[1].joinable
    assert joinable[ord("t"), ord("h")] and not joinable[ord("q"), ord("x")]


def test_stored_ids_decode_to_original_texts(spark):
    rows = [(1, "Grüße,\n  world 😀"), (2, "")]
    encoded = encode_texts(made_up.documents(spark, rows), TOKENIZERS[1])
    null_ids_df = spark.sql("SELECT 3L, 0L, binary(NULL)")
    decoded = decode_ids(encoded.union(null_ids_df), TOKENIZERS[1]).select(
        "doc_id", "decoded"
    )
    assert_same_rows(decoded.collect(), [*rows, (3, "")])
    for packed, unpacked in encoded.select(
        "token_ids", id_array(encoded.token_ids)
    ).collect():
        assert made_up.ids_of(packed) == unpacked


def test_empty_input(spark):
    assert encode_texts(made_up.documents(spark, []), WORD_TOKENIZER).collect() == []


def test_rejects_non_byte_level_tokenizer(spark, tmp_path):
    config = json.loads(read_vocabulary(WORD_TOKENIZER)) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    (path := tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        encode_texts(made_up.documents(spark, []), str(path))
