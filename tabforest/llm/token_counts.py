"""Count tokens for a unigram vocabulary using a Viterbi search that never materializes them.

An Aho-Corasick automaton finds the matching pieces. Each position stores only the best score for
the prefix ending there and the number of pieces on that path. The rules follow the unigram model
of the ``tokenizers`` library:

- scores are summed in double precision, and ties go to the path with the longer last piece;
- an out-of-vocabulary character scores 10 less than the lowest-scoring piece;
- such a character counts as one token per UTF-8 byte if the vocabulary has byte pieces; otherwise
  consecutive unknown characters count as a single token.

Byte pieces and control pieces such as ``<s>`` never match their literal text.
"""

from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabforest.llm.columns import sanitize_text
from tabforest.llm.workers import (
    WorkerSingleton,
    WordCache,
    byte_lengths,
    pack,
    read_vocabulary,
    slice_by_size,
    sum_runs,
    unpack,
)
from tabforest.operators.parallelism import repartition_if_small

SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def with_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the best segmentation of each full text.

    ``model_path`` points to a SentencePiece model, which supplies the normalisation, pieces and
    scores. Scores are treated as unigram scores regardless of the training algorithm.

    This is a projection that preserves all rows, including duplicates, and all other columns. Null
    or empty texts have zero tokens. Time and memory scale with text length.
    """
    counter = WorkerSingleton(
        docs.sparkSession, TextTokenCounter, read_vocabulary(model_path)
    )

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        chunks = slice_by_size(byte_lengths(texts))
        return pa.array(
            np.concatenate([counter.get().count(texts[chunk]) for chunk in chunks])
        )

    return repartition_if_small(docs).withColumn(
        "n_tokens", count_tokens(sanitize_text(text_col))
    )


def piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Map each non-special piece to its score, replacing the space marker with a literal space."""
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    return {
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
            piece_id
        )
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    }


class PieceCounter:
    """Counts tokens in already normalised text using a Viterbi search."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool) -> None:
        self._matcher = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1))
        self._matcher.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback

    def count(self, text: str) -> int:
        """Return the number of tokens on the highest-scoring path."""
        # Matches are ordered by end position, then longest first, with unknown characters last.
        matches = self._matcher.iter(text)
        if not self._characters.issuperset(text):
            matches = sorted(
                [*matches, *self._unknown(text)], key=lambda match: match[0]
            )

        # Entry i covers the prefix through character i; the last entry covers the empty prefix.
        best_scores = [-np.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        last_tokens = [1] * len(best_scores)
        for end, (length, score, n_tokens) in matches:
            prev_end = end - length
            if (path_score := best_scores[prev_end] + score) > best_scores[end]:
                best_scores[end], last_tokens[end] = path_score, n_tokens
                counts[end] = counts[prev_end] + (n_tokens or last_tokens[prev_end])
        return counts[len(text) - 1]

    def _unknown(self, text: str) -> list[tuple]:
        """Return matches for unknown characters. Consecutive 0-token matches count as one token."""
        return [
            (
                pos,
                (1, self._unknown_score, len(character.encode()) * self._byte_fallback),
            )
            for pos, character in enumerate(text)
            if character not in self._characters
        ]


class TextTokenCounter:
    """Normalises texts and counts tokens, caching counts per word if no piece spans two words."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=model_proto)
        scores = piece_scores(self._model)
        self._pieces = PieceCounter(
            scores, any(map(self._model.is_byte, range(len(self._model))))
        )
        self._by_word = " " in scores and not any(
            " " in piece.lstrip(" ") for piece in scores
        )
        self._memo = WordCache(self._count_each)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        normalised = pa.array(
            [self._model.normalize(text) for text in texts.tolist()], pa.string()
        )
        data, offsets = unpack(
            pc.replace_substring(normalised, SPACE_MARKER, " "), np.uint8
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        text_offsets = np.searchsorted(boundaries, offsets)
        words = pa.ListArray.from_arrays(
            text_offsets, pack(data, boundaries).view(pa.string())
        )
        return sum_runs(unpack(self._memo(words).values, np.int32)[0], text_offsets)

    def _count_each(self, words: pa.Array) -> pa.BinaryArray:
        counts = map(self._pieces.count, words.to_numpy(zero_copy_only=False))
        return pack(
            np.fromiter(counts, np.int32, len(words)), np.arange(len(words) + 1)
        )
