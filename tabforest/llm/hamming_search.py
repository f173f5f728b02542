"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012).

Codes are split into ``m`` segments and indexed by each one. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some segment. For each radius 0, 1, 2, ...,
the search therefore probes the segment values at exactly that distance from the query's, and
verifies the candidates. A query is complete once its k-th distance is below that bound.

Each radius takes one equi-join between the pending queries' probes and the index. The join
condition drops candidates that do not improve on a query's k-th neighbour. Hot segment values,
typical of near-duplicates, are salted across several shards, and their probes are replicated to
every shard.
"""

import math
import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforest.llm.columns import column, let
from tabforest.operators import joins
from tabforest.sources.scratch import materialize

_BUCKET_KEYS = ["segment", "value"]


def sign_code(embedding: Column) -> Column:
    """Binarise an embedding to one bit per dimension: 1 if positive, else 0 (also null and NaN)."""

    def encode_vector(vector: Column) -> Column:
        def encode_byte(_: Column, i: Column) -> Column:
            values = (
                F.nanvl(F.get(vector, 8 * i + bit), F.lit(0.0)) for bit in range(8)
            )
            bits = (
                F.when(value > 0, 128 >> bit).otherwise(0)
                for bit, value in enumerate(values)
            )
            return F.lpad(F.hex(reduce(operator.add, bits)), 2, "0")

        byte_slots = F.array_repeat(
            F.lit(0), F.ceil(F.array_size(vector) / 8).cast("int")
        )
        return F.unhex(F.array_join(F.transform(byte_slots, encode_byte), ""))

    return let(embedding, encode_vector)


def find_nearest_neighbors(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_col: str = "id",
    code_col: str = "code",
) -> DataFrame:
    """Return the ``k`` nearest rows to each query by Hamming distance.

    Both inputs have an id and a binary code. The output columns are ``query_id``, ``rank``,
    ``neighbor_id`` and ``distance``. Ranks start at 1, and ties are broken by id. A query that is
    also in ``rows`` matches itself. Identical codes are searched once and indexed with only their
    ``k`` smallest ids, as no other can be a result, so a hot code costs no more than any other.

    Rows and queries with a null id or code are dropped, and the rest are deduplicated. Shorter
    codes are padded with zero bits. With fewer than ``k`` rows, all are returned; other columns are
    ignored, and either input may be empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    rows, queries = (
        df.select(column(id_col).alias("id"), column(code_col).alias("code"))
        .dropna()
        .distinct()
        for df in (rows, queries)
    )
    row_num = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    rows = materialize(
        rows.withColumn("place", row_num).filter(F.col("place") <= k).drop("place")
    )
    queries, n_rows = materialize(queries), rows.count()
    n_bytes = rows.union(queries).agg(F.max(F.length("code"))).first()[0] or 1

    # Aim for about as many values per segment as rows, so probing them all is no worse than a scan.
    n_segments = math.ceil(8 * n_bytes / max(n_rows.bit_length() - 1, 4))
    segments = _split_segments(F.col("code"), n_bytes, n_segments)
    index = rows.select("id", segments.alias("row_parts"))
    index, hot = _shard_index(
        index.select("*", F.posexplode("row_parts").alias(*_BUCKET_KEYS))
    )
    index = joins.with_join_hint(index, row_size=n_segments)

    no_hits = F.array().cast(f"array<struct<distance: int, id: {rows.dtypes[0][1]}>>")
    pending = (
        queries.groupBy("code")
        .count()
        .withColumns({"parts": segments, "found": no_hits})
    )
    completed = []
    for radius in range(math.ceil(8 * n_bytes / n_segments) + 1):
        state = materialize(_probe(pending, index, hot, radius, n_segments, k))
        kth_distance = F.get("found", min(k, n_rows) - 1)["distance"]
        is_complete = F.coalesce(
            kth_distance < n_segments * (radius + 1), F.lit(n_rows == 0)
        )
        completed.append(state.filter(is_complete))
        if (pending := state.filter(~is_complete)).isEmpty():
            break

    hits_by_code = reduce(DataFrame.union, completed)
    hits_by_query = joins.skew_safe_join(
        queries, hits_by_code, "code", "count", row_size=k
    )
    return hits_by_query.select(
        "id", F.posexplode("found").alias("place", "hit")
    ).select(
        F.col("id").alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("hit.id").alias("neighbor_id"),
        "hit.distance",
    )


def _split_segments(code: Column, n_bytes: int, n_segments: int) -> Column:
    """Split a code into integer segments, each with a leading sentinel bit that marks its width."""

    def extract_segment(start: int, end: int) -> Column:
        start_byte = start // 8
        end_byte = math.ceil(end / 8)
        hex_digits = F.hex(F.substring(padded, start_byte + 1, end_byte - start_byte))
        bits = F.shiftright(F.conv(hex_digits, 16, 10).cast("long"), 8 * end_byte - end)
        return bits % 2 ** (end - start) + 2 ** (end - start)

    padded = F.rpad(code, n_bytes, F.lit(b"\0"))
    bit_offsets = (8 * n_bytes * i // n_segments for i in range(n_segments + 1))
    return F.array(
        *(extract_segment(start, end) for start, end in pairwise(bit_offsets))
    )


def _shard_index(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the materialized index with ``shard`` added, and the buckets with ``n_shards > 1``."""
    n_shards = F.ceil(F.count("*") / joins.ROWS_PER_SALT).alias("n_shards")
    shard_counts = entries.groupBy(*_BUCKET_KEYS).agg(n_shards)
    hot = joins.with_join_hint(materialize(shard_counts.filter("n_shards > 1")))
    shard = F.pmod(F.xxhash64("id", "row_parts"), F.coalesce("n_shards", F.lit(1)))
    index = (
        entries.join(hot, _BUCKET_KEYS, "left")
        .withColumn("shard", shard)
        .drop("n_shards")
    )
    return materialize(index), hot


def _probe(
    searching: DataFrame,
    index: DataFrame,
    hot: DataFrame,
    radius: int,
    n_segments: int,
    k: int,
) -> DataFrame:
    """Update each query's top-k list, ``found``, with the rows at ``radius`` in some segment."""
    probes = searching.select(
        "code",
        "count",
        "parts",
        F.get("found", k - 1).alias("to_beat"),
        F.posexplode("parts").alias(*_BUCKET_KEYS),
    ).withColumn("bit", F.length(F.bin("value")) - 1)
    # A small input explodes into many probes, so set the partition count instead of sizing by bytes.
    n_partitions = int(searching.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probes = probes.repartition(n_partitions, "code", "segment")
    for _ in range(
        radius
    ):  # Flip bits in descending order to generate each combination once.
        probes = probes.filter("bit > 0").withColumn(
            "bit", F.expr("explode(sequence(0, bit - 1))")
        )
        probes = probes.withColumn("value", F.expr("value ^ shiftleft(1L, bit)"))
    all_shards = F.expr("explode(sequence(0, coalesce(n_shards, 1) - 1))")
    probes = probes.join(hot, _BUCKET_KEYS, "left").withColumn("shard", all_shards)

    distance = " + ".join(
        f"bit_count(parts[{i}] ^ row_parts[{i}])" for i in range(n_segments)
    )
    hit = F.struct(F.expr(distance).alias("distance"), "id")
    is_better = F.col("to_beat").isNull() | (hit < F.col("to_beat"))
    query_cols = ["code", "count", "parts"]
    new_hits = (
        probes.join(index, [*_BUCKET_KEYS, "shard"])
        .filter(is_better)
        .select(*query_cols, hit.alias("hit"))
    )
    prev_hits = searching.select(*query_cols, F.explode_outer("found").alias("hit"))

    # Spark applies this limit within each task before the shuffle.
    rank = F.dense_rank().over(
        Window.partitionBy("code").orderBy(F.asc_nulls_last("hit"))
    )
    top_k = (
        prev_hits.union(new_hits).withColumn("place", rank).filter(F.col("place") <= k)
    )
    return top_k.groupBy(*query_cols).agg(
        F.sort_array(F.collect_set("hit")).alias("found")
    )
