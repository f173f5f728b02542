"""Test that count-only Viterbi matches the tokenizers library's unigram model."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tabforest.llm.queries import PIECE_VOCABULARY
from tabforest.llm.token_counts import PieceCounter, with_token_counts
from tabforest.llm.workers import read_vocabulary
from tests.duck import assert_same_rows
from tests.llm import made_up

BYTE_PIECES = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters(byte_fallback):
    rng = random.Random(5)
    for _ in range(150):
        # Small integer scores make many paths tie, and single characters are often out of vocabulary.
        pieces = {"".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(12)}
        scores = {
            piece: -float(rng.randint(1, len(piece) + 1)) for piece in sorted(pieces)
        }
        reference = Unigram(
            [("<unk>", 0.0), *BYTE_PIECES, *scores.items()], 0, byte_fallback
        )
        counter = PieceCounter(scores, byte_fallback)
        for text in ("".join(rng.choices("aaabbé😀", k=size)) for size in range(25)):
            assert counter.count(text) == len(reference.tokenize(text)), (scores, text)


def test_tie_break_prefers_longer_last_piece():
    assert PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.0}, False).count("ab") == 1
    assert PieceCounter({"a": -1.0, "b": -1.0, "ab": -2.5}, False).count("ab") == 2


def test_edge_case_rows_match_reference(spark):
    model = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_VOCABULARY))
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    reference = Unigram(vocabulary, model.unk_id(), byte_fallback=True)
    # Exclude literal control tokens, which the reference would match instead of treating as text.
    rows = [row for row in made_up.make_edge_case_rows() if "<s>" not in (row[1] or "")]
    docs = made_up.with_clashing_columns(made_up.documents(spark, rows))
    counts_df = with_token_counts(docs, PIECE_VOCABULARY)
    assert counts_df.columns == docs.columns
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens").collect(),
        [
            (doc_id, len(reference.tokenize(model.normalize(text or ""))))
            for doc_id, text in rows
        ],
    )


def test_treats_literal_control_token_as_plain_text(spark):
    docs = made_up.documents(spark, [(1, "<s>"), (2, "<t>")])
    counts_df = with_token_counts(docs, PIECE_VOCABULARY)
    assert [row.n_tokens for row in counts_df.collect()] == [3, 3]


def test_empty_input(spark):
    assert (
        with_token_counts(made_up.documents(spark, []), PIECE_VOCABULARY).collect()
        == []
    )
