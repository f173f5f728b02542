"""Byte-level BPE encoding and decoding, splitting text at boundaries that no merge can cross.

Every merge produces a vocabulary token, so two bytes that are never adjacent within a token can
never be merged. The text can be split between them, the fragments encoded independently, and their
ids concatenated. Merges are vectorised across all short fragments.

Token ids and decoded text match the ``tokenizers`` library, which is used only for normalisation
and pre-tokenization. Ids are packed as little-endian unsigned 32-bit integers.
"""

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm.columns import column, sanitize_text
from tabforest.llm.token_stream import drops_white_space, load_tokenizer
from tabforest.llm.workers import (
    TOKEN_ID_DTYPE,
    WorkerSingleton,
    WordCache,
    byte_lengths,
    split_batches,
    sizes_to_offsets,
    pack,
    read_vocabulary,
    slice_by_size,
    split_words,
    unpack,
)
from tabforest.operators.parallelism import repartition_if_small

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = dict(enumerate(sorted({*range(256)} - {*_PRINTABLE}), start=0x100))

_MERGED_SENTINEL = -1
_LONG_FRAGMENT_THRESHOLD = 64
_MERGE_BYTES = 2**18


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    No special tokens are added, but any that appear in the text are mapped to their ids.
    ``with_decoded`` adds a ``decoded`` column in the same pass, equivalent to :func:`decode_ids`.

    Null text is treated as empty and yields no ids. Encoding a word of length n takes O(n log n),
    and merge ties resolve to the leftmost pair. Duplicate rows and null document ids are preserved,
    other columns are ignored, and empty input gives an empty result.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids = codec.get().encode(batch["text"])
            token_counts = byte_lengths(ids) // TOKEN_ID_DTYPE.itemsize
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": token_counts,
                "token_ids": ids,
            }
            if with_decoded:
                columns["decoded"] = codec.get().decode(ids)
            yield pa.record_batch(columns)

    texts_df = repartition_if_small(docs).select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    schema = f"doc_id {texts_df.dtypes[0][1]}, n_tokens long, token_ids binary"
    return texts_df.mapInArrow(
        encode_batches, f"{schema}, decoded string" if with_decoded else schema
    )


def decode_ids(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from packed ids, including special tokens.

    Null input decodes to an empty string. An out-of-vocabulary id fails the job.
    """
    codec = _broadcast_codec(df, tokenizer_path)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            codec.get().decode(ids[row_slice])
            for row_slice in slice_by_size(byte_lengths(ids))
        )

    return df.withColumn("decoded", decode(F.coalesce(column(ids_col), F.lit(b""))))


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> WorkerSingleton:
    config = read_vocabulary(tokenizer_path)
    parsed = json.loads(config)
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        parsed["model"]["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(parsed["pre_tokenizer"])
        or (parsed["decoder"] and parsed["decoder"]["type"] != "ByteLevel")
        or any(map(parsed["model"].get, unsupported_model_options))
        or any(
            token[option]
            for token in parsed["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return WorkerSingleton(df.sparkSession, BytePairCodec, config)


def _token_to_bytes(spelling: str) -> bytes:
    return spelling.translate(_BYTE_OF_CHARACTER).encode("latin-1")


class BytePairCodec:
    """Byte-level BPE encoder and decoder for Arrow arrays."""

    def __init__(self, config: bytes) -> None:
        parsed = json.loads(config)
        self._tokenizer = load_tokenizer(config)
        vocabulary = parsed["model"]["vocab"]
        suffix = parsed["model"]["end_of_word_suffix"] or ""
        self._added = {
            token["content"]: token["id"] for token in parsed["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        # A symbol is a byte, plus 256 if it ends a word and the model has an end-of-word suffix.
        self._end_mark = 256 if suffix else 0
        self._id_of_symbol = np.full(512, _MERGED_SENTINEL)
        self.joinable = np.zeros((512, 512), bool)
        for token in vocabulary.keys() - self._added.keys():
            symbols = list(_token_to_bytes(token.removesuffix(suffix)))
            symbols[-1] += self._end_mark * token.endswith(suffix)
            self.joinable[symbols[:-1], symbols[1:]] = True
            if len(symbols) == 1:
                self._id_of_symbol[symbols[0]] = vocabulary[token]

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]
        ]
        pairs = [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
        self._pairs = pd.Index(pairs)
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        self._id_of_rank = np.array(
            [vocabulary[left + right] for left, right in merges]
        )

        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        to_bytes = _token_to_bytes if self._tokenizer.decoder else str.encode
        self._spellings = pa.array(
            [t.encode() if t in self._added else to_bytes(t) for t in tokens]
        )
        self._memo = (
            WordCache(self._encode_each) if drops_white_space(self._tokenizer) else None
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids."""
        if self._memo:
            return pc.binary_join(self._memo(split_words(texts)), b"")
        return self._encode_each(texts)

    def decode(self, packed_ids: pa.Array) -> pa.StringArray:
        """Decode each id sequence, joining tokens with spaces if the tokenizer has no decoder."""
        ids, offsets = unpack(packed_ids, TOKEN_ID_DTYPE)
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids))
        if not self._tokenizer.decoder:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, b"").tolist()
        ]
        return pa.array(texts, pa.string())

    def _encode_each(self, texts: pa.Array) -> pa.BinaryArray:
        strings = texts.to_numpy(zero_copy_only=False)
        row_slices = slice_by_size(byte_lengths(texts), _MERGE_BYTES)
        return pa.concat_arrays(
            [self._encode_together(strings[row_slice]) for row_slice in row_slices]
        )

    def _encode_together(self, texts: np.ndarray) -> pa.BinaryArray:
        words, text_offsets, added_ids = self._split(texts)
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        symbols = np.frombuffer(_token_to_bytes("".join(words)), np.uint8).astype(
            np.int64
        )
        symbols[word_offsets[1:] - 1] += self._end_mark

        is_fragment_start = np.ones(len(symbols), bool)
        is_fragment_start[1:] = ~self.joinable[symbols[:-1], symbols[1:]]
        is_fragment_start[word_offsets[:-1]] = True
        ids = self._id_of_symbol[symbols]
        self._merge_fragments(ids, is_fragment_start)

        ids[word_offsets[list(added_ids)]] = list(added_ids.values())
        token_mask = ids != _MERGED_SENTINEL
        return pack(
            ids[token_mask].astype(TOKEN_ID_DTYPE),
            sizes_to_offsets(token_mask)[word_offsets[text_offsets]],
        )

    def _split(self, texts: np.ndarray) -> tuple[list[str], list[int], dict[int, int]]:
        """Pre-tokenize texts into words, per-text offsets and added-token ids by word index."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        words, text_offsets, added_ids = [], [0], {}
        for text in texts:
            for i, part in enumerate(self._added_pattern.split(text)):
                if i % 2:
                    added_ids[len(words)] = self._added[part]
                    words.append("?")
                elif part:
                    normalized = normalizer.normalize_str(part) if normalizer else part
                    words += [
                        word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            text_offsets.append(len(words))
        return words, text_offsets, added_ids

    def _merge_fragments(self, ids: np.ndarray, is_fragment_start: np.ndarray) -> None:
        """Merge in place. Each iteration applies the lowest-rank merge in every short fragment."""
        starts = np.flatnonzero(is_fragment_start)
        fragment_ids = np.cumsum(is_fragment_start) - 1
        sizes = np.diff(starts, append=len(ids))
        for start, size in zip(
            starts[sizes > _LONG_FRAGMENT_THRESHOLD],
            sizes[sizes > _LONG_FRAGMENT_THRESHOLD],
        ):
            ids[start : start + size] = self._merge_long(
                ids[start : start + size].tolist()
            )

        active_idx = np.flatnonzero(sizes[fragment_ids] <= _LONG_FRAGMENT_THRESHOLD)
        while len(active_idx):
            active_fragments = fragment_ids[active_idx]
            left = np.flatnonzero(active_fragments[1:] == active_fragments[:-1])
            ranks = self._pairs.get_indexer(
                ids[active_idx[left]] << 32 | ids[active_idx[left + 1]]
            )
            left, ranks = left[ranks >= 0], ranks[ranks >= 0]
            group_starts = np.flatnonzero(np.diff(active_fragments[left], prepend=-1))
            ranks, left = np.divmod(
                np.minimum.reduceat(ranks << 32 | left, group_starts), 2**32
            )
            ids[active_idx[left]], ids[active_idx[left + 1]] = (
                self._id_of_rank[ranks],
                _MERGED_SENTINEL,
            )
            active_idx = active_idx[
                np.isin(active_fragments, active_fragments[left], kind="table")
                & (ids[active_idx] != _MERGED_SENTINEL)
            ]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one long fragment using a min-heap of candidate merges over a linked list."""
        ids, heap = [*ids, _MERGED_SENTINEL], []
        prev_idx = list(range(-1, len(ids)))
        next_idx = list(range(1, len(ids) + 1))

        def get_rank(left: int) -> int | None:
            return (
                self._rank_of_pair.get(ids[left] << 32 | ids[next_idx[left]])
                if left >= 0
                else None
            )

        def push_candidate(left: int) -> None:
            if (rank := get_rank(left)) is not None:
                heapq.heappush(heap, (rank, left))

        for left in range(len(ids) - 1):
            push_candidate(left)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank == get_rank(left):
                right = next_idx[left]
                ids[left], ids[right] = int(self._id_of_rank[rank]), _MERGED_SENTINEL
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return ids[:-1]
