"""Tokenize a corpus into a single stream of token ids, with a global offset for each document."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabforest.llm.columns import column, sanitize_text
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
)
from tabforest.sources.scratch import create_scratch_folder
from tabforest.sources.tables import create_local_df

_BYTES_PER_CALL = 4096


def load_tokenizer(config: bytes) -> Tokenizer:
    """Load a tokenizer from ``tokenizers`` JSON, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_buffer(config)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Return whether whitespace is only a delimiter, so words can be encoded independently."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(
        text.split() != [text] for text in added_tokens
    ):
        return False
    probe = " a\tb\nc\vd\fe\rf  g"
    if tokenizer.normalizer:
        probe = tokenizer.normalizer.normalize_str(probe)
    return [
        word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
    ] == list("abcdefg")


class TextEncoder:
    """Encodes text with ``tokenizers``, caching results per word when the tokenizer allows it."""

    def __init__(self, config: bytes) -> None:
        self._tokenizer = load_tokenizer(config)
        self._memo = (
            WordCache(self._encode_words)
            if drops_white_space(self._tokenizer)
            else None
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids, without adding special tokens."""
        if self._memo:
            return pc.binary_join(self._memo(split_words(texts)), b"")
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.tolist()
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            pa.binary(),
        )

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode words in batches, using token offsets to map each token back to its word."""
        texts = words.to_numpy(zero_copy_only=False)
        widths = pc.utf8_length(words).to_numpy() + 1
        ids, counts = [], []
        for chunk in slice_by_size(widths, _BYTES_PER_CALL):
            encoding = self._tokenizer.encode(
                " ".join(texts[chunk]), add_special_tokens=False
            )
            token_starts = [start for start, _ in encoding.offsets]
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            counts.append(
                np.diff(np.searchsorted(token_starts, sizes_to_offsets(widths[chunk])))
            )
        return pack(np.concatenate(ids), sizes_to_offsets(np.concatenate(counts)))


def build_token_stream(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    by_id: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` (ending in ``end_id``) per row.

    ``start`` is the total token count of all preceding rows, in partition order. With ``by_id``,
    rows are ordered by ascending document id instead, which requires a shuffle; null ids sort
    first, and ties are broken by text hash.

    Offsets are computed with a two-pass prefix sum. The first pass encodes each partition and
    writes it with partition-local offsets. The second accumulates the per-partition totals. Because
    the token ids are persisted, a later task retry cannot change any offset.

    Null texts are treated as empty, duplicate rows get separate offsets, and other columns are
    ignored.
    """
    spark = docs.sparkSession
    encoder = WorkerSingleton(spark, TextEncoder, read_vocabulary(tokenizer_path))
    end_bytes = np.array([end_id], TOKEN_ID_DTYPE).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in split_batches(batches, "text"):
            ids = pc.binary_join_element_wise(
                encoder.get().encode(batch["text"]), end_bytes, b""
            )
            sizes = byte_lengths(ids) // TOKEN_ID_DTYPE.itemsize
            starts = offset + sizes_to_offsets(sizes)
            offset = starts[-1]
            columns = [
                batch["doc_id"],
                np.full(len(ids), partition_id),
                starts[:-1],
                sizes,
                ids,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "part", "start", "n_tokens", "token_ids"]
            )

    texts = docs.select(
        column(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    if by_id:
        texts = texts.withColumn("tie", F.xxhash64("text")).repartitionByRange(
            "doc_id", "tie"
        )
        texts = texts.sortWithinPartitions("doc_id", "tie")
    token_fields = "part long, start long, n_tokens long, token_ids binary"
    encoded = texts.mapInArrow(
        encode_partition, f"doc_id {texts.dtypes[0][1]}, {token_fields}"
    )
    path = f"{create_scratch_folder(spark, 'tokens')}/rows"
    encoded.write.parquet(path, compression="zstd")
    stored = spark.read.schema(encoded.schema).parquet(path)

    partition_totals = dict(sorted(stored.groupBy("part").sum("n_tokens").collect()))
    prefix_sums = accumulate(partition_totals.values(), initial=0)
    base_offsets = create_local_df(
        spark, zip(partition_totals, prefix_sums), "part long, base long"
    )
    start = (F.col("base") + F.col("start")).alias("start")
    return stored.join(F.broadcast(base_offsets), "part").select(
        "doc_id", start, "n_tokens", "token_ids"
    )


def id_array(token_ids: Column) -> Column:
    """Unpack binary token ids into an ``array<bigint>`` for use in SQL."""

    def decode_id(idx: Column) -> Column:
        big_endian = F.concat(
            *(F.substring(token_ids, 4 * idx + pos, 1) for pos in (4, 3, 2, 1))
        )
        return F.conv(F.hex(big_endian), 16, 10).cast("long")

    placeholders = F.array_repeat(F.lit(0), (F.length(token_ids) / 4).cast("int"))
    return F.transform(placeholders, lambda _, idx: decode_id(idx))
