"""A similarity self-join on word shingles with Bayesian pruning (Satuluri and Parthasarathy, 2012).

1. Identical texts collapse into one node, so a group of duplicates costs as much as one document.
2. Nodes whose MinHash signatures share a band are candidates. See :mod:`~tabforest.llm.tiles`.
3. In large buckets, the texts very close to the consensus shingle set form a *core*. Its members
   are provably linked to each other, so their links are counted without pairwise comparison.
4. Each tile compares signatures a few values at a time, and prunes the pairs that are unlikely to
   reach the threshold. Texts are fetched only for nodes that remain in a candidate pair.
5. The tiles verify those pairs exactly. They return counts and a spanning forest, not all pairs.

A null text is treated as empty, and a text without words is linked only to its exact duplicates.
Texts are not truncated, and the threshold is inclusive. Repeated rows count as duplicates; ids may
be null or non-unique, since documents are keyed by text. An empty input gives an empty result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm import tiles
from tabforest.llm.columns import column, fingerprint, sanitize_text
from tabforest.llm.components import connected_components
from tabforest.llm.minhash import SIGNATURE_VALUE, SimilarityConfig
from tabforest.llm.workers import split_batches, unpack
from tabforest.operators.joins import skew_safe_join, with_join_hint
from tabforest.operators.parallelism import repartition_if_small
from tabforest.sources.scratch import materialize

_TILE_KEYS = ("low_block", "high_block")


class JaccardJoin:
    """Similarity self-join of ``docs``. The constructor computes all signatures and LSH buckets.

    ``block_weight`` bounds a task's memory, and ``crowd`` is the minimum bucket size for core
    detection. Both affect only how the work is partitioned.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        id_col: str = "doc_id",
        text_col: str = "text",
        block_weight: int = tiles.BLOCK_WEIGHT,
        crowd: int = 500,
    ) -> None:
        self._similarity = similarity
        self._block_weight = block_weight
        self._crowd = crowd
        self._docs = docs.select(
            F.struct("*").alias("row"),
            column(id_col).alias("doc_id"),
            fingerprint(sanitize_text(text_col)).alias("key"),
            sanitize_text(text_col).alias("text"),
        )
        self._signed = materialize(
            _signed(repartition_if_small(self._docs.drop("row")), similarity)
        )
        nodes = self._signed.groupBy("key").agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("signature").alias("signature"),
        )
        self._nodes = materialize(
            nodes.withColumn("node", F.monotonically_increasing_id())
        )
        self._entries = tiles.find_candidate_buckets(self._nodes, similarity)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` for each input row.

        A class is a connected component of the links, identified by its smallest id. ``n_links``
        counts the other rows that reach the threshold, of which ``n_copies`` are exact duplicates.
        """
        clusters = materialize(self._grouped())
        return skew_safe_join(self._signed, clusters, "key", "copies", "left").select(
            "doc_id",
            F.coalesce("class_id", "doc_id").alias("class_id"),
            F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).alias("n_links"),
            F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"),
        )

    def representatives(self) -> DataFrame:
        """Return the row with the smallest id in each class, keeping all columns of any name."""
        duplicate_keys = (
            self._signed.groupBy("key", "doc_id").count().filter("count > 1")
        )
        duplicate_keys = duplicate_keys.selectExpr("key", "true AS repeated").distinct()
        clusters = materialize(self._grouped().join(duplicate_keys, "key", "left"))
        docs = self._docs.drop("text")
        is_representative = F.col("leads") & F.col("doc_id").eqNullSafe(
            F.col("class_id")
        )
        should_keep = F.isnull("leads") | (is_representative & F.isnull("repeated"))
        deduped = (
            skew_safe_join(docs, clusters, "key", "copies", "left")
            .filter(should_keep)
            .select("row.*")
        )

        # Only texts that occur more than once with the same id need the dropDuplicates shuffle.
        repeated = clusters.filter("leads AND repeated")
        if repeated.isEmpty():
            return deduped
        candidates = skew_safe_join(docs, repeated, "key", "copies").filter(
            is_representative
        )
        return deduped.union(candidates.dropDuplicates(["key"]).select("row.*"))

    def pairs(self) -> DataFrame:
        """Return all linked pairs of distinct texts as their smallest ids, ``doc_a`` and ``doc_b``.

        A group of n near-duplicates has about n * n / 2 pairs, which :meth:`classes` only counts.
        """

        def to_id_pairs(tile: pa.Table, links: np.ndarray) -> dict:
            return {
                "a": tile["first_id"].take(links[0]),
                "b": tile["first_id"].take(links[1]),
            }

        id_type = dict(self._nodes.dtypes)["first_id"]
        home_buckets = tiles.assign_home_buckets(self._entries).withColumn(
            "core", F.lit(None).cast("binary")
        )
        id_pairs = self._verified(
            home_buckets, to_id_pairs, f"a {id_type}, b {id_type}"
        )
        return id_pairs.selectExpr(
            "if(a < b, a, b) AS doc_a", "if(a < b, b, a) AS doc_b"
        )

    def _with_texts(self, members: DataFrame) -> DataFrame:
        """Join ``text`` onto a materialized DataFrame of nodes by ``key`` and ``first_id``."""
        join_key = F.struct("key", F.col("first_id").alias("doc_id")).alias("row_id")
        node_keys = materialize(members.select("node", join_key).distinct())
        texts = self._docs.select("text", F.struct("key", "doc_id").alias("row_id"))
        texts = texts.join(with_join_hint(node_keys), "row_id").select("node", "text")
        return members.join(texts.dropDuplicates(["node"]).hint("merge"), "node")

    def _cores(self, home_buckets: DataFrame) -> DataFrame:
        """Return ``core`` and ``copies`` for each ``node`` that belongs to a core."""
        similarity = self._similarity

        def find_core(block: pa.Table) -> pa.Table:
            digest, member_indices = similarity.core(block["text"].combine_chunks())
            members = block.select(["node", "copies"]).take(member_indices)
            return members.append_column("core", pa.repeat(digest, len(member_indices)))

        large_buckets = home_buckets.filter(F.col("crowd") >= self._crowd)
        if large_buckets.isEmpty():
            return self._nodes.limit(0).selectExpr(
                "node", "copies", "binary(NULL) AS core"
            )
        blocks = tiles.with_blocks(large_buckets, self._block_weight).select(
            "node", "block"
        )
        members = self._with_texts(
            materialize(blocks.join(self._nodes.drop("signature"), "node"))
        )
        schema = "node long, copies long, core binary"
        return materialize(members.groupBy("block").applyInArrow(find_core, schema))

    def _verified(
        self,
        home_buckets: DataFrame,
        output_fn: Callable[[pa.Table, np.ndarray], dict],
        schema: str,
    ) -> DataFrame:
        """Verify each tile's candidate pairs, and apply ``output_fn`` to the tile and its links."""
        similarity = self._similarity

        def prune_tile(tile: pa.Table) -> pa.Table:
            pair_counts = np.bincount(_find_candidate_pairs(tile, similarity).ravel())
            return tile.take(np.flatnonzero(pair_counts))

        def verify_tile(tile: pa.Table) -> pa.Table:
            pairs = _find_candidate_pairs(tile, similarity)
            return pa.table(
                output_fn(tile, similarity.linked(tile["text"].combine_chunks(), pairs))
            )

        blocks = tiles.with_blocks(home_buckets, self._block_weight)
        members = tiles.tile_members(self._entries, blocks).join(
            self._nodes.hint("merge"), "node"
        )
        candidates = materialize(
            members.groupBy(*_TILE_KEYS).applyInArrow(prune_tile, members.schema)
        )
        return (
            self._with_texts(candidates)
            .groupBy(*_TILE_KEYS)
            .applyInArrow(verify_tile, schema)
        )

    def _reports(self) -> DataFrame:
        """Return edges from a ``node`` to an ``other`` in its class, with partial ``links`` counts."""
        home_buckets = tiles.assign_home_buckets(self._entries)
        cores = self._cores(home_buckets)
        core_stats = cores.groupBy("core").agg(
            F.count("*").alias("size"),
            F.min("node").alias("other"),
            F.sum("copies").alias("total"),
        )
        core_edges = skew_safe_join(cores, materialize(core_stats), "core", "size")

        home_bucket = F.when(F.isnull("core"), F.col("home")).otherwise(
            F.xxhash64("core")
        )
        home_buckets = home_buckets.join(cores, "node", "left").withColumn(
            "home", home_bucket
        )
        tile_edges = self._verified(
            home_buckets,
            _compute_degrees_and_roots,
            "node long, other long, links long",
        )
        return tile_edges.union(
            core_edges.selectExpr("node", "other", "total - copies")
        )

    def _grouped(self) -> DataFrame:
        """Return ``copies``, ``links``, ``class_id`` and ``leads`` per duplicated or linked ``key``."""
        edges = materialize(self._reports())
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = connected_components(edges).join(degrees, "node")
        members = self._nodes.drop("signature").join(components, "node", "left")
        members = members.filter("copies > 1 OR root IS NOT NULL").withColumns(
            {"root": F.coalesce("root", "node"), "links": F.coalesce("links", F.lit(0))}
        )
        members = materialize(members)

        representative = F.min(
            F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "key")
        )
        representatives = members.groupBy("root").agg(
            representative.alias("head"), F.count("*").alias("size")
        )
        return skew_safe_join(
            members, materialize(representatives), "root", "size"
        ).select(
            "key",
            "copies",
            "links",
            F.col("head.first_id").alias("class_id"),
            (F.col("head.key") == F.col("key")).alias("leads"),
        )


def _signed(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            columns = [
                batch["doc_id"],
                batch["key"],
                *similarity.signatures(batch["text"]),
            ]
            yield pa.record_batch(columns, ["doc_id", "key", "n_shingles", "signature"])

    passthrough_ddl = texts.drop("text").schema.toNullable().toDDL()
    return texts.mapInArrow(
        compute_signatures, f"{passthrough_ddl}, n_shingles long, signature binary"
    )


def _find_candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> np.ndarray:
    """Return the pairs that survive pruning, across a tile's two blocks or within its only one."""
    signatures, _ = unpack(tile["signature"].combine_chunks(), SIGNATURE_VALUE)
    blocks = tile["block"].to_numpy()
    low_rows, high_rows = (
        np.flatnonzero(blocks == tile[key][0].as_py()) for key in _TILE_KEYS
    )
    pairs = similarity.plausible(signatures.reshape(len(tile), -1), low_rows, high_rows)
    return pairs[:, pairs[0] < pairs[1]] if len(low_rows) == len(tile) else pairs


def _compute_degrees_and_roots(tile: pa.Table, links: np.ndarray) -> dict:
    """Return each linked node's degree (counting duplicates) and component root within the tile."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = links.ravel(), links[::-1].ravel()
    degrees = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    roots = np.arange(len(nodes))
    linked = np.flatnonzero(degrees)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return {
        "node": nodes[linked],
        "other": nodes[roots[linked]],
        "links": degrees[linked],
    }
