"""Pack documents into training sequences by concatenating them and splitting at fixed offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm.token_stream import build_token_stream
from tabforest.llm.workers import TOKEN_ID_DTYPE

SEQUENCE_LENGTH = 2048


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    sort_by_id: bool = False,
) -> DataFrame:
    """Split documents at sequence boundaries and return one boundary record per chunk.

    A chunk covers ``length`` tokens from ``start``, out of the ``doc_tokens`` tokens of ``doc_id``.
    It begins at ``offset`` in ``sequence_id``, and includes ``token_ids`` and their ``ids_crc32``.
    Every token is in exactly one chunk, and every sequence but the last is full.

    Documents are concatenated in read order, which avoids a shuffle. ``sort_by_id`` sorts them
    first, making the sequences independent of the input partitioning. See
    :func:`build_token_stream` for the offsets.

    A null or empty text yields only ``eos_id``, a long one spans many sequences, and duplicate rows
    are each packed. Null ids are preserved, other columns are ignored, and an empty input produces
    no chunks.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    stream = build_token_stream(
        docs, tokenizer_path, eos_id, id_col, text_col, sort_by_id
    )
    sequence_ids = F.sequence(
        F.expr(f"start DIV {sequence_length:d}"),
        F.expr(f"(start + n_tokens - 1) DIV {sequence_length:d}"),
    )
    doc_start = F.col("start")
    sequence_start = F.col("sequence_id") * sequence_length
    start = F.greatest(doc_start, sequence_start)
    end = F.least(doc_start + F.col("n_tokens"), sequence_start + sequence_length)
    itemsize = TOKEN_ID_DTYPE.itemsize
    token_ids = F.substring(
        "token_ids", (start - doc_start) * itemsize + 1, (end - start) * itemsize
    )
    return stream.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        (start - doc_start).alias("start"),
        (end - start).alias("length"),
        F.crc32(token_ids).alias("ids_crc32"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        (start - sequence_start).alias("offset"),
        token_ids.alias("token_ids"),
    )


def assemble_sequences(
    chunks: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``token_ids`` and document ``boundaries`` for each ``sequence_id``.

    The last sequence is padded with ``pad_id``, unless its length is a power of two. Each group has
    at most ``sequence_length`` tokens.
    """
    chunk = F.struct("offset", "doc_id", "start", "length", "token_ids")
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(chunk)).alias("pieces"),
    )
    concatenated = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    padded = F.rpad(concatenated, sequence_length * TOKEN_ID_DTYPE.itemsize, padding)
    return grouped.select(
        "sequence_id",
        "n_tokens",
        F.when(F.bit_count("n_tokens") == 1, concatenated)
        .otherwise(padded)
        .alias("token_ids"),
        F.transform("pieces", lambda x: x.dropFields("token_ids")).alias("boundaries"),
    )
