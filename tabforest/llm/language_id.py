"""Language identification with unigram models that sum over all segmentations of a text.

All languages share the pieces of one public vocabulary, plus the single bytes, and each has its own
piece probabilities, learned by expectation maximisation (Kudo 2018). A text's likelihood under a
language is summed over all segmentations with the forward algorithm. No piece spans two words, so
the likelihood factorises over words, and each word is scored only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tabforest.llm.columns import column, sanitize_text
from tabforest.llm.lattice import Lattice, PieceTrie
from tabforest.llm.token_counts import piece_scores
from tabforest.llm.workers import (
    SLICE_BYTES,
    WorkerSingleton,
    WordCache,
    byte_lengths,
    split_batches,
    pack,
    read_vocabulary,
    slice_by_size,
    split_words,
    sum_runs,
    unpack,
)
from tabforest.operators.parallelism import repartition_if_small
from tabforest.sources.scratch import materialize, short_lived_scratch
from tabforest.sources.tables import StoredTable

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_UNIFORM_SMOOTHING_WEIGHT = 0.01
_LATTICE_CELLS = 2**18


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has shape ``(n_pieces, n_languages)``."""

    languages: Sequence[str]
    pieces: Sequence[bytes]
    log_probs: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with one row per piece, overwriting any existing one."""
        by_language = (
            list(zip(self.languages, row)) for row in self.log_probs.tolist()
        )
        log_probs = pa.array(by_language, pa.map_(pa.string(), pa.float64()))
        table = pa.table({"piece": self.pieces, "log_probs": log_probs})
        StoredTable(spark, path).replace(spark.createDataFrame(table))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        table = StoredTable(spark, path).read().toArrow().sort_by("piece")
        log_prob_maps = table["log_probs"].combine_chunks()
        languages = [name for name, _ in log_prob_maps[0].as_py()]
        log_probs = log_prob_maps.items.to_numpy().reshape(len(table), len(languages))
        return cls(languages, table["piece"].to_pylist(), log_probs)

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace ``lang_pred`` and ``score``, based only on each row's full text.

        The score is the language's posterior probability from the mean per-word log-likelihood,
        normalised over all languages and a uniform baseline. Regardless of text length, it is near
        1 for one known language, lower for a mixture, and near 0 for a text unlike any of them.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model has no languages. Ties go to the first language in code point order. All other columns
        and all rows are preserved, including duplicates.
        """
        pred = self._guess(docs.sparkSession, sanitize_text(text_col))
        return repartition_if_small(docs).withColumns(
            {"lang_pred": pred["lang"], "score": pred["score"]}
        )

    def filter(
        self, docs: DataFrame, min_score: float = 0.25, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows, unchanged, whose language is identified with at least ``min_score``.

        The default keeps texts that mix two or three known languages, and drops unknown languages.
        A model with no languages has no basis for filtering, so it keeps all rows.
        """
        if not self.languages:
            return docs
        score = self._guess(docs.sparkSession, sanitize_text(text_col))["score"]
        return repartition_if_small(docs).filter((score > 0) & (score >= min_score))

    def _guess(self, spark: SparkSession, text: Column) -> Column:
        scorer = WorkerSingleton(
            spark, TextScorer, self.languages, self.pieces, self.log_probs
        )

        @F.arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            chunks = slice_by_size(byte_lengths(texts), scorer.get().slice_bytes)
            return pa.concat_arrays(
                [scorer.get().guess(texts[chunk]) for chunk in chunks]
            )

        return predict_language(text)


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 10_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities on the labelled rows whose text contains at least one letter.

    ``vocabulary_path`` points to a SentencePiece file, of which only the pieces are used.
    ``docs_per_language`` limits the training sample: languages with more rows are downsampled by
    text hash to that many on average. Texts are deduplicated. With no usable rows the model has no
    languages; more than ``MAX_LANGUAGES`` labels raise a ``ValueError``.
    """
    vocabulary = SentencePieceProcessor(model_proto=read_vocabulary(vocabulary_path))
    single_bytes = (bytes([byte]) for byte in range(256))
    pieces = sorted({*map(str.encode, piece_scores(vocabulary)), *single_bytes})

    lang = column(lang_col).cast("string").alias("lang")
    labelled = docs.select(lang, sanitize_text(text_col).alias("text")).filter(
        "lang IS NOT NULL"
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")

    counts = np.zeros((len(pieces), len(doc_counts)))
    if doc_counts:
        with short_lived_scratch():
            words = _word_counts(labelled, doc_counts, docs_per_language)
            for _ in range(iterations):
                counts = _expected_counts(words, pieces, _log_probs(counts))
    trained_mask = counts.any(axis=0)
    languages = [
        name for name, is_trained in zip(doc_counts, trained_mask) if is_trained
    ]
    return LanguageModel(languages, pieces, _log_probs(counts[:, trained_mask]))


def _log_probs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log probabilities, smoothing all languages equally regardless of size."""
    smoothed = counts / np.maximum(
        counts.sum(axis=0), 1
    ) + _UNIFORM_SMOOTHING_WEIGHT / len(counts)
    return np.log(smoothed / smoothed.sum(axis=0))


def _word_counts(
    labelled: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Count each ``word`` by ``lang_no`` in a sample, materialized as one file per CPU core."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            for lang_idx, rows in _group_by_language(batch):
                words, counts = (
                    split_words(rows["text"]).values.value_counts().flatten()
                )
                lang_indices = np.full(len(words), lang_idx)
                yield pa.record_batch(
                    {"lang_no": lang_indices, "word": words, "n": counts}
                )

    lang_idx = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    n_docs = F.get(F.lit(list(doc_counts.values())), lang_idx.cast("int"))
    is_sampled = F.pmod(F.xxhash64("text"), n_docs) < sample_size
    sample = labelled.filter(is_sampled & F.col("text").rlike(r"\p{L}"))
    texts = sample.select(lang_idx.alias("lang_no"), "text").distinct()
    partial_counts = texts.mapInArrow(count_words, "lang_no long, word string, n long")
    return materialize(
        partial_counts.groupBy("lang_no", "word").agg(F.sum("n").alias("count"))
    )


def _expected_counts(
    words: DataFrame, pieces: list[bytes], log_probs: np.ndarray
) -> np.ndarray:
    """Run the E-step, collecting at most one row per piece and language to the driver."""
    trie = WorkerSingleton(words.sparkSession, PieceTrie, pieces)
    log_probs_bc = words.sparkSession.sparkContext.broadcast(log_probs)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probs_bc.value)
        for batch in batches:
            for lang_idx, rows in _group_by_language(batch):
                lang_log_probs = log_probs_bc.value[:, lang_idx]
                weights = rows["count"].to_numpy()
                for chunk in slice_by_size(byte_lengths(rows["word"]), _LATTICE_CELLS):
                    lattice = _build_lattice(trie.get(), rows["word"][chunk])
                    counts[:, lang_idx] += lattice.expected_counts(
                        lang_log_probs, weights[chunk]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.ravel()[flat_indices]})

    totals = (
        words.mapInArrow(accumulate_counts, "cell long, n double")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(log_probs.size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts.reshape(log_probs.shape)


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    for lang_idx in batch["lang_no"].unique().tolist():
        yield lang_idx, batch.filter(pc.equal(batch["lang_no"], lang_idx))


def _build_lattice(trie: PieceTrie, words: pa.Array) -> Lattice:
    """Build a lattice, prefixing each word with a space to match word-initial pieces."""
    return Lattice(trie, *unpack(pc.binary_join_element_wise(" ", words, ""), np.uint8))


class TextScorer:
    """Applies a language model to Arrow arrays of texts."""

    def __init__(
        self, languages: Sequence[str], pieces: Sequence[bytes], log_probs: np.ndarray
    ):
        self._names = pa.array([*languages, UNDETERMINED])
        baseline = _log_probs(np.zeros((len(pieces), 1)))
        self._log_probs = np.hstack([log_probs, baseline])
        self._width = len(languages) + 1
        self._trie = PieceTrie(pieces)
        self._memo = WordCache(self._score_words)
        # Each word holds one score per language, so use smaller slices with more languages.
        self.slice_bytes = SLICE_BYTES * 8 // max(self._width, 8)

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang`` and ``score`` for each text."""
        lang_indices = np.full(len(texts), self._width - 1)
        scores = np.zeros(len(texts))
        valid_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, r"\pL")
        ).to_numpy()
        if self._width > 1 and len(valid_rows):
            means = self.mean_log_likelihoods(texts.take(valid_rows))
            lang_indices[valid_rows] = means[:, :-1].argmax(axis=1)
            scores[valid_rows] = np.exp(
                means[:, :-1].max(axis=1) - np.logaddexp.reduce(means, 1)
            )
        return pa.StructArray.from_arrays(
            [self._names.take(lang_indices), scores], ["lang", "score"]
        )

    def mean_log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean word log-likelihood per text and language. Each text must have a word."""
        word_scores = self._memo(split_words(texts))
        values = unpack(word_scores.values, np.float32)[0]
        offsets = word_scores.offsets.to_numpy()
        return (
            sum_runs(values.reshape(-1, self._width), offsets)
            / np.diff(offsets)[:, None]
        )

    def _score_words(self, words: pa.Array) -> pa.BinaryArray:
        chunks = slice_by_size(byte_lengths(words), _LATTICE_CELLS // self._width)
        scores = [
            _build_lattice(self._trie, words[c]).log_likelihoods(self._log_probs)
            for c in chunks
        ]
        values = np.concatenate(scores, dtype=np.float32)
        return pack(values.ravel(), np.arange(len(words) + 1) * self._width)
