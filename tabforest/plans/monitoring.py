"""Training data quality checks and data drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.functions.codes import encode
from tabforest.functions.sql_text import double, quoted, text_literal
from tabforest.functions.times import month_of
from tabforest.functions.validity import nan_to_null_sql
from tabforest.operators.encoders import FeatureEncoding
from tabforest.operators.model import FullModel
from tabforest.operators.tree_outputs import feature_bin_indices
from tabforest.operators.vocabulary import category_counts, index_categories
from tabforest.sources.tables import create_local_df
from tabforest.spec import FeatureSpec


def training_readiness(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count the values that would fail a strict training run, for each feature and the target.

    ``null_rows`` counts missing values, ``miss_rows`` counts values absent from the column's code
    book, and ``sole_fault_rows`` counts rows where this is the only invalid column.
    """
    spec.check(df.schema, labelled=True)
    code_books = dict(spec.code_books)
    if spec.target_codes is not None:
        code_books[spec.target] = spec.target_codes
    columns = [*spec.features, spec.target]

    # A value is invalid if it has no code or, in columns without a code book, if it is missing.
    value_exprs = dict(zip(columns, nan_to_null_sql(df.schema, columns)))
    code_cols = {name: f"_code{i}" for i, name in enumerate(code_books)}
    invalid_exprs = {
        name: f"{code_cols.get(name, value_exprs[name])} IS NULL" for name in columns
    }
    encoded_df = df.withColumns(
        {code_cols[name]: encode(name, code_books[name]) for name in code_books}
    )
    encoded_df = encoded_df.withColumn(
        "_faults", F.expr(" + ".join(f"int({expr})" for expr in invalid_exprs.values()))
    )
    stack_args = ", ".join(
        f"{text_literal(name)}, {value_exprs[name]} IS NULL, {invalid_exprs[name]}"
        for name in columns
    )
    counts_df = (
        encoded_df.filter("_faults > 0")
        .selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (col_name, is_null, is_bad)",
            "_faults",
        )
        .filter("is_bad")
        .groupBy("col_name")
        .agg(
            F.expr("count_if(is_null) AS null_rows"),
            F.expr("count_if(NOT is_null) AS miss_rows"),
            F.expr("count_if(_faults = 1) AS sole_fault_rows"),
        )
    )
    columns_df = create_local_df(
        df.sparkSession, [(name,) for name in columns], "col_name string"
    )
    return columns_df.join(counts_df, "col_name", "left").fillna(0)


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int = 32, sketch_size: int = 4_096
) -> DataFrame:
    """Compute the edges of ``num_bins`` approximate quantile bins for each integer column.

    Builds a mergeable KLL sketch per column in one pass. Every edge is a value from its column,
    with a rank error of at most about 0.1% at the default sketch size. Empty input returns no rows.
    """
    ranks_sql = ", ".join(double(edge_no / num_bins) for edge_no in range(1, num_bins))
    sketches_sql = ", ".join(
        f"{text_literal(name)}, IF(count({quoted(name)}) > 0, "
        f"kll_sketch_agg_bigint({quoted(name)}, {sketch_size:d}), NULL)"
        for name in columns
    )
    edges_sql = (
        f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks_sql})))"
    )
    return (
        df.agg(F.expr(f"map({sketches_sql}) AS sketches"))
        .selectExpr("explode(sketches) AS (col_name, sketch)")
        .selectExpr("col_name", edges_sql)
        .selectExpr("col_name", "pos + 1 AS edge_no", "col AS edge")
    )


def unseen_categories(snapshots_df: DataFrame, encoding: FeatureEncoding) -> DataFrame:
    """Report unseen categories with snapshot and employee counts and first and last seen dates.

    Known values are filtered out during the scan, so only unseen ones are shuffled.
    """
    unseen_structs = [
        F.struct(
            F.lit(name).alias("col_name"),
            F.when(F.isnull(quoted(encoding.slot_of(name))), F.col(quoted(name))).alias(
                "category"
            ),
        )
        for name in encoding.spec.text_features
    ]
    day = F.to_date("received_at").alias("day")
    return (
        encoding.apply(snapshots_df)
        .select(
            "snapshot_id", "employee_number", day, F.inline(F.array(*unseen_structs))
        )
        .filter("category IS NOT NULL")
        .distinct()
        .groupBy("col_name", "category")
        .agg(
            F.count("*").alias("snapshots"),
            F.count_distinct("employee_number").alias("employee_numbers"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def feature_drift(
    baseline_df: DataFrame, snapshots_df: DataFrame, model: FullModel
) -> DataFrame:
    """Measure monthly drift per feature between scorable snapshots and scorable baseline rows.

    ``shifted_share`` is the total variation distance: the fraction of snapshots that would have to
    change for the two distributions to match. Values are binned by the model's splits, so changes
    that cannot affect a score are ignored.
    """
    bin_indices = feature_bin_indices(model.forest, model.coding.slots).alias("numbers")

    def compute_distribution(df: DataFrame, *keys: str) -> DataFrame:
        bins_df = df.selectExpr(*keys, "posexplode_outer(numbers) AS (slot, number)")
        counts_df = bins_df.groupBy(*keys, "slot", "number").count()
        # The window runs over aggregated data, with only one row per bin.
        total = F.sum("count").over(Window.partitionBy(*keys, "slot"))
        return counts_df.withColumn("share", counts_df["count"] / total)

    expected_df = compute_distribution(
        model.coding.scorable(baseline_df).select(bin_indices)
    )
    scorable_df = model.coding.scorable(snapshots_df.filter("taken_at IS NOT NULL"))
    monthly_df = scorable_df.select(
        "snapshot_id", month_of("taken_at").alias("month_start"), bin_indices
    )
    feature_names_sql = ", ".join(map(text_literal, model.spec.features))
    return (
        compute_distribution(monthly_df.distinct(), "month_start")
        .join(
            expected_df.selectExpr("slot", "number", "share AS usual"),
            ["slot", "number"],
            "left",
        )
        .groupBy("month_start", F.expr(f"array({feature_names_sql})[slot] AS col_name"))
        .agg(
            F.sum("count").alias("snapshots"),
            F.expr("sum(greatest(share - coalesce(usual, 0), 0)) AS shifted_share"),
        )
    )


def vocabulary_shift(df: DataFrame, saved_encoding: FeatureEncoding) -> DataFrame:
    """Report how the saved vocabularies would change if they were refitted on ``df``.

    Each category's ``shift`` is ``same``, ``moved``, ``added`` or ``gone``.
    """
    columns = list(saved_encoding.spec.indexed)
    saved_codes_df = saved_encoding.code_table(df.sparkSession).filter(
        F.col("col_name").isin(columns)
    )
    saved_codes_df = saved_codes_df.withColumnRenamed("code", "saved_code")
    new_codes_df = index_categories(category_counts(df, columns))
    return saved_codes_df.join(
        new_codes_df, ["col_name", "category"], "full"
    ).selectExpr(
        "col_name",
        "category",
        "saved_code",
        "category_index AS new_code",
        "coalesce(row_count, 0) AS row_count",
        """CASE WHEN saved_code IS NULL THEN 'added'
                WHEN category_index IS NULL THEN 'gone'
                WHEN saved_code = category_index THEN 'same'
                ELSE 'moved' END AS shift""",
    )
