"""Write and read entropy-coded token id files in parallel.

A folder contains ``_frequencies.json``, the frequency table shared by all blocks, and Parquet
container files. Each Parquet row holds one :mod:`~tabforest.llm.rans` block of whole, consecutive
documents, along with its stream offsets and its documents' ids and sizes. Spark's commit protocol
therefore makes task retries safe, and readers can skip blocks they do not need.
"""

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.llm.rans import BlockCodec, scaled_frequencies
from tabforest.llm.token_stream import build_token_stream
from tabforest.llm.workers import (
    TOKEN_ID_DTYPE,
    WorkerSingleton,
    split_batches,
    sizes_to_offsets,
    pack,
    slice_by_size,
    unpack,
)
from tabforest.sources import storage
from tabforest.sources.scratch import short_lived_scratch

BLOCK_TOKENS = 2**20

_FREQUENCY_TABLE_FILE = "_frequencies.json"
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write each document's token ids, followed by ``end_id``, in ascending document id order.

    The frequency table covers every token in the corpus. It is written last and doubles as the
    completion marker. ``path`` must not exist. A block holds up to ``block_tokens`` tokens plus one
    document, so long texts are never split.

    Null texts are treated as empty. Null document ids sort first, ties are broken by text hash, and
    duplicate rows are all written. Other columns are ignored, and empty input reads back as empty.
    """
    spark = docs.sparkSession
    if storage.exists(spark, path):
        raise FileExistsError(path)
    with short_lived_scratch():
        stream = build_token_stream(
            docs, tokenizer_path, end_id, id_col, text_col, by_id=True
        )
        counts = stream.select("token_ids").mapInArrow(
            _count_ids, "id long, count long"
        )
        frequencies = scaled_frequencies(
            dict(counts.groupBy("id").sum("count").collect())
        )
        codec = WorkerSingleton(spark, BlockCodec, frequencies)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run in _consecutive_runs(batches, block_tokens):
                ids, _ = unpack(run["token_ids"], TOKEN_ID_DTYPE)
                yield pa.record_batch(
                    {
                        "start": run["start"][:1],
                        "end": [run["start"][0].as_py() + len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(run)], run["doc_id"]
                        ),
                        "doc_tokens": pa.ListArray.from_arrays(
                            [0, len(run)], run["n_tokens"]
                        ),
                        "block": [codec.get().encode(ids)],
                    }
                )

        index_fields = f"doc_ids array<{stream.dtypes[0][1]}>, doc_tokens array<long>"
        blocks = stream.mapInArrow(
            encode, f"start long, end long, {index_fields}, block binary"
        )
        blocks.write.options(**_PARQUET_OPTIONS).parquet(path)
    storage.write_text(
        spark, f"{path}/{_FREQUENCY_TABLE_FILE}", json.dumps(frequencies)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, stream offset (``start``), ``n_tokens`` and ``token_ids``.

    The job fails if a block is corrupt or was encoded with a different frequency table.
    """
    codec, blocks = _open_token_files(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, doc_ids, doc_tokens, block in zip(*batch.columns):
                offsets = sizes_to_offsets(doc_tokens.values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": doc_tokens.values,
                        "token_ids": pack(codec.get().decode(block.as_py()), offsets),
                    }
                )

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, start long, n_tokens long, token_ids binary"
    return blocks.mapInArrow(decode, schema)


def read_token_range(spark: SparkSession, path: str, first: int, end: int) -> DataFrame:
    """Read the tokens at stream offsets ``[first, end)`` as ``start`` and ``token_ids`` per block.

    Only blocks that overlap the range are read, and each is decoded from its nearest checkpoint.
    """
    codec, blocks = _open_token_files(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in zip(batch["start"].tolist(), batch["block"]):
                ids = codec.get().decode(
                    block.as_py(), max(first - start, 0), end - start
                )
                yield pa.record_batch(
                    {"start": [max(first, start)], "token_ids": [ids.tobytes()]}
                )

    overlapping = blocks.filter((F.col("start") < end) & (F.col("end") > first))
    return overlapping.select("start", "block").mapInArrow(
        decode, "start long, token_ids binary"
    )


def _open_token_files(
    spark: SparkSession, path: str
) -> tuple[WorkerSingleton, DataFrame]:
    if not storage.exists(spark, f"{path}/{_FREQUENCY_TABLE_FILE}"):
        raise FileNotFoundError(f"{path} holds no complete token files")
    frequencies = json.loads(
        storage.read_text(spark, f"{path}/{_FREQUENCY_TABLE_FILE}")
    )
    return WorkerSingleton(spark, BlockCodec, frequencies), spark.read.parquet(path)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each token id present in the partition."""
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches, "token_ids"):
        updated = np.bincount(
            unpack(batch["token_ids"], TOKEN_ID_DTYPE)[0], minlength=len(counts)
        )
        updated[: len(counts)] += counts
        counts = updated
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _consecutive_runs(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of contiguous documents, since a task may read disjoint ranges of the stream."""
    for batch in batches:
        starts = batch["start"].to_numpy()
        sizes = batch["n_tokens"].to_numpy()
        gaps = (np.flatnonzero(starts[1:] != (starts + sizes)[:-1]) + 1).tolist()
        for start, end in zip([0, *gaps], [*gaps, len(batch)]):
            for chunk in slice_by_size(sizes[start:end], limit):
                yield batch[start:end][chunk]
