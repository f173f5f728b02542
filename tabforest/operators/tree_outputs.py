"""Evaluate the trees of a forest as a projection, without joins or shuffles.

The trees read the numeric feature columns named in ``slots`` directly, so callers do not need to
assemble a feature vector. Rows with a null or NaN feature get null outputs.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.functions.sql_text import double, quoted
from tabforest.functions.validity import all_present
from tabforest.functions.vectors import to_double_array
from tabforest.operators.projections import isolate_codegen, with_pushdown_barrier
from tabforest.trees import Forest, Node

# Above these limits, code generation and compilation cost more than they save.
MAX_COMPILED_SPLITS = 700
MAX_COMPILED_DEPTH = 10
MAX_COMPILED_CODE = 1_000

_MAX_UNROLLED_TREES = 16
_MASK_BITS = 63
_TRAVERSAL_BATCH_SIZE = 1_024


def with_tree_outputs(
    df: DataFrame, forest: Forest, slots: Sequence[str], wanted: Column | None = None
) -> DataFrame:
    """Add ``tree_outputs``, an array of the row's leaf mean in each tree.

    Rows that fail the ``wanted`` condition are skipped and get null. Typical forests compile to a
    native Spark expression, while larger ones are traversed with NumPy over Arrow batches. Both
    paths return the same values.
    """
    is_scorable = all_present(df.schema, slots)
    if wanted is not None:
        is_scorable = wanted & is_scorable
    if _is_compilable(forest):
        return _with_compiled_outputs(df, forest, slots, is_scorable)
    # Build the array first so Spark need not buffer the feature columns while the UDF runs.
    vectors_df = with_pushdown_barrier(
        df, "_vector", isolate_codegen(F.when(is_scorable, to_double_array(slots)))
    )
    return with_pushdown_barrier(
        vectors_df, "tree_outputs", _traverse_trees(forest, "_vector")
    ).drop("_vector")


def with_predictions(
    df: DataFrame,
    forests: Mapping[str, Forest],
    slots: Sequence[str],
    wanted: Column | None = None,
) -> DataFrame:
    """Add one prediction column per forest, named by its key in ``forests``."""
    prediction_cols, combined_forest = {}, Forest(())
    for name, forest in forests.items():
        start = len(combined_forest.trees)
        combined_forest += forest
        prediction_cols[name] = mean_output(range(start, len(combined_forest.trees)))
    return (
        with_tree_outputs(df, combined_forest, slots, wanted)
        .withColumns(prediction_cols)
        .drop("tree_outputs")
    )


def mean_output(tree_indices: range) -> Column:
    """Return the mean output of the given trees, summed in order for reproducibility."""
    if len(tree_indices) <= _MAX_UNROLLED_TREES:
        sum_sql = " + ".join(
            f"get(tree_outputs, {tree_idx})" for tree_idx in tree_indices
        )
    else:
        outputs_sql = (
            f"slice(tree_outputs, {tree_indices.start + 1}, {len(tree_indices)})"
        )
        sum_sql = f"aggregate({outputs_sql}, 0D, (total, output) -> total + output)"
    return F.expr(f"({sum_sql}) / {len(tree_indices)}")


def feature_bin_indices(forest: Forest, slots: Sequence[str]) -> Column:
    """Return an array of the row's bin index for each feature.

    A bin is a category or the interval between adjacent split thresholds, so the forest cannot
    distinguish values within it. An unused feature has a single bin. The number of bins therefore
    depends on the model, not on the data.
    """

    def bin_index_sql(slot: int, name: str) -> str:
        thresholds = forest.thresholds(slot)
        if thresholds is None:
            return f"int({quoted(name)})"
        cases = "".join(
            f"WHEN {quoted(name)} <= {double(threshold)} THEN {bin_idx} "
            for bin_idx, threshold in enumerate(thresholds)
        )
        return f"CASE {cases}ELSE {len(thresholds)} END" if cases else "0"

    bins_sql = ", ".join(bin_index_sql(slot, name) for slot, name in enumerate(slots))
    return isolate_codegen(F.expr(f"array({bins_sql})"))


def _is_compilable(forest: Forest) -> bool:
    splits = forest.splits
    return (
        len(splits) <= MAX_COMPILED_SPLITS
        and forest.depth <= MAX_COMPILED_DEPTH
        and all(
            code <= MAX_COMPILED_CODE for node in splits for code in node.left_codes
        )
    )


def _with_compiled_outputs(
    df: DataFrame, forest: Forest, slots: Sequence[str], is_scorable: Column
) -> DataFrame:
    # Encode each category as a single bit so a split can test set membership with a bitmask.
    bit_columns: dict[str, str] = {}

    def membership_sql(slot: int, codes: Iterable[int]) -> str:
        masks: dict[str, int] = defaultdict(int)
        for word, bit in (divmod(code, _MASK_BITS) for code in codes):
            name = f"_bits_{slot}_{word}"
            bit_columns[name] = _bit_mask_sql(
                f"int({quoted(slots[slot])}) - {word * _MASK_BITS}"
            )
            masks[name] |= 1 << bit
        return (
            " OR ".join(f"({name} & {mask}L) > 0L" for name, mask in masks.items())
            or "false"
        )

    def compile_node(node: Node) -> str:
        if not node.children:
            return double(node.mean)
        if node.kind == "threshold":
            left_condition = f"{quoted(slots[node.slot])} <= {double(node.threshold)}"
        else:
            left_condition = membership_sql(node.slot, node.left_codes)
        return f"IF({left_condition}, {', '.join(map(compile_node, node.children))})"

    outputs = F.expr(f"array({', '.join(map(compile_node, forest.trees))})")
    bits_df = df.selectExpr(
        "*", *(f"{bit_sql} AS {name}" for name, bit_sql in bit_columns.items())
    )
    scored_df = with_pushdown_barrier(
        bits_df, "tree_outputs", isolate_codegen(F.when(is_scorable, outputs))
    )
    return scored_df.drop(*bit_columns)


def _bit_mask_sql(bit_position: str) -> str:
    in_range = f"{bit_position} >= 0 AND {bit_position} < {_MASK_BITS}"
    return f"coalesce(IF({in_range}, shiftleft(1L, {bit_position}), 0L), 0L)"


def _traverse_trees(forest: Forest, vector_col: str) -> Column:
    rows = forest.rows()
    roots = np.flatnonzero([row.node_no == 0 for row in rows])
    slots = np.array([max(row.slot, 0) for row in rows])
    means = np.array([row.node_mean for row in rows])
    # Comparisons with NaN are always false, so only threshold splits can pass the <= test.
    thresholds = np.array(
        [row.threshold if row.split_kind == "threshold" else np.nan for row in rows]
    )
    # The right and left child index of each node. Leaves point to themselves.
    child_indices = np.array(
        [
            roots[row.tree_no] + (row.node_no if child < 0 else child)
            for row in rows
            for child in (row.right_no, row.left_no)
        ]
    )
    is_categorical = np.array([len(row.left_codes) > 0 for row in rows])
    # Encode each (category code, node) pair that branches left as a single integer key.
    left_keys = np.sort(
        [code * len(rows) + i for i, row in enumerate(rows) for code in row.left_codes]
    )
    depth = forest.depth
    block_size = _TRAVERSAL_BATCH_SIZE

    def find_leaf_means(values: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(0, values.size, values.shape[1]).repeat(len(roots))
        nodes = np.tile(roots, len(values))
        for _ in range(depth):
            features = values.take(row_offsets + slots.take(nodes))
            go_left = features <= thresholds.take(nodes)
            cat_idx = np.flatnonzero(is_categorical.take(nodes))
            keys = features.take(cat_idx).astype(np.int64) * len(means) + nodes.take(
                cat_idx
            )
            go_left[cat_idx] = (
                left_keys.take(left_keys.searchsorted(keys), mode="clip") == keys
            )
            nodes = child_indices.take(2 * nodes + go_left)
        return means.take(nodes)

    @F.arrow_udf("array<double>")
    def score_batch(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        if not is_valid.any():
            return pa.nulls(len(batch), pa.list_(pa.float64()))
        values = batch.flatten().to_numpy().reshape(is_valid.sum(), -1)
        # Process rows in blocks so the intermediate arrays fit in the CPU cache.
        blocks = np.split(values, range(block_size, len(values), block_size))
        outputs = np.concatenate([find_leaf_means(block) for block in blocks])
        offsets = np.append(0, is_valid.cumsum() * len(roots)).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, outputs, mask=pa.array(~is_valid))

    return score_batch(vector_col)
