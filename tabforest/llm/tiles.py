"""Partition candidate pairs into tiles of bounded size without materializing the pairs.

Nodes that share a signature band fall into the same LSH *bucket*. Each such node is assigned a
*home* bucket, its largest, and each home is split into *blocks* of bounded weight. A *tile* is a
pair of blocks that co-occur in a bucket, or a block paired with itself. Every candidate pair
therefore belongs to exactly one tile, and a hot bucket is spread across many tiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.llm.minhash import SIGNATURE_VALUE, SimilarityConfig
from tabforest.operators.joins import skew_safe_join
from tabforest.sources.scratch import materialize

# Node weight is shingle count plus a constant, bounding both text size and node count per block.
BLOCK_WEIGHT = 2**19
_NODE_WEIGHT = 2**10


def find_candidate_buckets(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``node`` and its ``weight`` once per ``bucket`` with a node ``count`` above 1."""
    band_bytes = similarity.band_rows * SIGNATURE_VALUE.itemsize
    banded = nodes.filter("n_shingles > 0").withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    )
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    weight = (F.col("n_shingles") + _NODE_WEIGHT).alias("weight")
    entries = banded.select(
        "node", weight, F.xxhash64("band", band_values).alias("bucket")
    )
    shared_buckets = materialize(entries.groupBy("bucket").count().filter("count > 1"))
    return materialize(skew_safe_join(entries, shared_buckets, "bucket", "count"))


def assign_home_buckets(entries: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``weight``, ``home`` bucket and bucket size (``crowd``)."""
    largest_bucket = F.max(F.struct("count", "bucket"))
    return entries.groupBy("node", "weight").agg(
        largest_bucket["bucket"].alias("home"), largest_bucket["count"].alias("crowd")
    )


def with_blocks(assignments: DataFrame, block_weight: int) -> DataFrame:
    """Add each node's ``block`` by hashing it into one of its home bucket's ``n_blocks`` blocks."""
    assignments = materialize(assignments)
    bucket_stats = assignments.groupBy("home").agg(
        F.count("*").alias("n_nodes"),
        F.ceil(F.sum("weight") / block_weight).alias("n_blocks"),
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "n_blocks")).alias("block")
    joined = skew_safe_join(assignments, materialize(bucket_stats), "home", "n_nodes")
    return joined.select(*assignments.columns, "n_blocks", block)


def tile_members(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``block`` once per tile (``low_block``, ``high_block``).

    Blocks with the same non-null ``core`` need no comparison and form no tile. A bucket lists each
    core once regardless of its block count, so the work per member does not grow with core size.
    """
    core = F.when(F.isnotnull("core"), F.struct("core", "home", "n_blocks")).alias(
        "core"
    )
    members = entries.select("node", "bucket").join(
        blocks.select("node", "block", core), "node"
    )
    members = materialize(members)
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("count"),
        F.collect_set(F.when(F.isnull("core"), F.col("block"))).alias("blocks"),
        F.collect_set("core").alias("cores"),
    )
    n_elements = F.size("blocks") + F.size("cores")
    candidate_blocks = F.concat(
        "blocks", F.flatten(F.transform("cores", _core_block_ids))
    )
    node_block_pairs = (
        skew_safe_join(
            members, materialize(buckets), "bucket", "count", row_size=n_elements
        )
        .withColumn(
            "cores", F.filter("cores", lambda other: ~other.eqNullSafe(F.col("core")))
        )
        .filter(n_elements > 0)
        .groupBy("node", "block")
        .agg(_collect_union("blocks"), _collect_union("cores"))
        .select("node", "block", F.explode(candidate_blocks).alias("met"))
    )
    return node_block_pairs.withColumns(
        {"low_block": F.least("block", "met"), "high_block": F.greatest("block", "met")}
    ).drop("met")


def _collect_union(col_name: str) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(col_name))).alias(col_name)


def _core_block_ids(core: Column) -> Column:
    block_indices = F.sequence(F.lit(0).cast("long"), core["n_blocks"] - 1)
    return F.transform(block_indices, lambda idx: F.xxhash64(core["home"], idx))
