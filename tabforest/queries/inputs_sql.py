"""Shared SQL fragments for the DuckDB reference queries.

These compute each result independently of the Spark jobs: codes are resolved with joins instead of
lookups, and trees are traversed with a recursive join instead of being compiled.
"""

from collections.abc import Mapping

from pyspark.sql.types import StringType, StructField

from tabforest.presets import SCORING_SCHEMA, STAFF_SCHEMA, STAFF_SPEC
from tabforest.spec import FeatureSpec


def code(name: str, codes: Mapping[str, int] | None = None) -> str:
    """Build a CASE expression that encodes a column, using its staff code book by default."""
    codes = codes or STAFF_SPEC.code_books[name]
    cases = " ".join(
        f"WHEN '{category}' THEN {value}" for category, value in codes.items()
    )
    return f"CASE {name} {cases} END"


def completeness_predicate(spec: FeatureSpec = STAFF_SPEC) -> str:
    """Build a predicate requiring non-null features and a mapping for every code book value."""
    code_books = spec.code_books
    feature_exprs = (
        code(name, code_books[name]) if name in code_books else name
        for name in spec.features
    )
    return "(" + " AND ".join(f"{expr} IS NOT NULL" for expr in feature_exprs) + ")"


def _is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _cast_field(expr: str, field: StructField) -> str:
    if _is_text(field):
        return expr
    cast = f"try_cast({expr} AS {field.dataType.simpleString()})"
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN {cast} END"


LABEL = code(STAFF_SPEC.target, STAFF_SPEC.target_codes)
BUCKET = "(('0x' || md5('42:' || employee_number)[:8])::BIGINT % 10000)::INT"
LABELLED = f"SELECT *, {LABEL} AS label FROM employees WHERE label IS NOT NULL"
USABLE = f"{LABELLED} AND {completeness_predicate()}"
SNAPSHOTS = "SELECT DISTINCT * FROM staff_snapshots"
DATED_SNAPSHOTS = f"{SNAPSHOTS} WHERE taken_at IS NOT NULL"

_MODELS_NEWEST_FIRST = (
    "SELECT model_id FROM saved_models WHERE model_kind = 'full' ORDER BY saved_at DESC"
)
CURRENT_MODEL_ID = f"({_MODELS_NEWEST_FIRST} LIMIT 1)"
PREVIOUS_MODEL_ID = f"({_MODELS_NEWEST_FIRST} LIMIT 1 OFFSET 1)"
CURRENT_CODES = f"SELECT col_name, category, code FROM model_codes WHERE model_id = {CURRENT_MODEL_ID}"

LATEST_PER_PERSON = """
    SELECT * FROM scorable
    QUALIFY row_number() OVER (
        PARTITION BY employee_number ORDER BY taken_at DESC, snapshot_id DESC) = 1"""


def fields(line_expr: str) -> str:
    """Build an expression that splits a CSV line into fields and strips enclosing quotes."""
    matches = f"""regexp_extract_all(',' || {line_expr}, ',("[^"]*"|[^,]*)', 1)"""
    return f"""list_transform({matches}, lambda field: trim(field, '"'))"""


NON_BLANK_LINES = """
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) AS filled_no
    FROM employee_csv_lines WHERE replace(line_text, ' ', '') != ''"""
_CSV_FIELDS = {
    f"nullif(fields[{i}], '')": field for i, field in enumerate(STAFF_SCHEMA, 1)
}
_BATCH_FIELDS = {f"texts[{i}]": field for i, field in enumerate(SCORING_SCHEMA, 1)}


def _cast_columns(fields_by_expr: Mapping[str, StructField]) -> str:
    """Build a select list of typed columns plus ``bad_column``, naming the first failed cast."""
    columns = ", ".join(
        f"{_cast_field(expr, field)} AS {field.name}"
        for expr, field in fields_by_expr.items()
    )
    error_cases = " ".join(
        f"WHEN {expr} IS NOT NULL AND {field.name} IS NULL THEN '{field.name}'"
        for expr, field in fields_by_expr.items()
    )
    return f"{columns}, CASE {error_cases} END AS bad_column"


DATA_LINES = f"""
    SELECT file_name, len(fields) AS width, {_cast_columns(_CSV_FIELDS)}
    FROM (SELECT *, {fields("line_text")} AS fields FROM ({NON_BLANK_LINES}) WHERE filled_no > 1)"""

BATCH_ROWS = f"""
    SELECT batch_id, (row_no - 1)::INT AS row_pos, {_cast_columns(_BATCH_FIELDS)},
           coalesce(len(texts) = {len(SCORING_SCHEMA)}, false) AS has_shape
    FROM (SELECT batch_id, unnest(batch_rows) AS texts, generate_subscripts(batch_rows, 1) AS row_no
          FROM row_batches)"""

# Deduplicated requests. row_count is 0 if the payload is empty, and null if it is not a JSON array.
REQUESTS = """
    SELECT *, CASE WHEN coalesce(regexp_full_match(payload, '[ \\t\\r\\n]*'), true) THEN 0
                   WHEN json_type(try_cast(payload AS JSON)) = 'ARRAY'
                   THEN json_array_length(payload)::BIGINT END AS row_count
    FROM (SELECT *, count(*) AS deliveries FROM score_requests GROUP BY ALL)"""
_JSON_FIELDS = {
    (
        f"(items[{i}] ->> '$')"
        if _is_text(field)
        else f"nullif(items[{i}]::TEXT, 'null')"
    ): field
    for i, field in enumerate(SCORING_SCHEMA, 1)
}
REQUEST_ROWS = f"""
    SELECT request_id, received_at, (row_no - 1)::INT AS row_pos, {_cast_columns(_JSON_FIELDS)},
           coalesce(len(items) = {len(SCORING_SCHEMA)}, false) AS has_shape
    FROM (
        SELECT request_id, received_at, json_extract(unnest(elements), '$[*]') AS items,
               generate_subscripts(elements, 1) AS row_no
        FROM (SELECT *, json_extract(try_cast(payload AS JSON), '$[*]') AS elements
              FROM ({REQUESTS})))"""
IS_VALID_ROW = "(has_shape AND bad_column IS NULL)"


def vocabulary_sql(source_sql: str, spec: FeatureSpec = STAFF_SPEC) -> str:
    """Build a query that fits vocabularies on ``source_sql``.

    The query returns ``col_name, category, row_count, category_index``.
    """
    return f"""
        SELECT col_name, category, count(*) AS row_count,
               (row_number() OVER (PARTITION BY col_name ORDER BY count(*) DESC, category) - 1)::INT
                   AS category_index
        FROM (UNPIVOT (SELECT {", ".join(spec.indexed)} FROM ({source_sql}))
              ON {", ".join(spec.indexed)} INTO NAME col_name VALUE category)
        GROUP BY col_name, category"""


def indexed(source_sql: str, training_sql: str, spec: FeatureSpec = STAFF_SPEC) -> str:
    """Build a query that indexes ``source_sql`` using vocabularies fitted on ``training_sql``.

    Adds ``<column>_idx`` (null for unseen values) and ``features`` (null if any feature is null).
    """
    joins = " ".join(
        f"LEFT JOIN known AS {name}_entry "
        f"ON {name}_entry.col_name = '{name}' AND {name}_entry.category = {name}"
        for name in spec.indexed
    )
    index_columns = ", ".join(
        f"{name}_entry.category_index::DOUBLE AS {name}_idx" for name in spec.indexed
    )
    encoded_exprs = {name: code(name, codes) for name, codes in spec.code_books.items()}
    encoded_exprs |= {name: f"{name}_idx" for name in spec.indexed}
    vector_expr = f"[{', '.join(f'({encoded_exprs.get(name, name)})::DOUBLE' for name in spec.features)}]"
    return f"""
        WITH known AS ({vocabulary_sql(training_sql, spec)})
        SELECT source.*, {index_columns},
               CASE WHEN list_count({vector_expr}) = {len(spec.features)} THEN {vector_expr} END AS features
        FROM ({source_sql}) AS source {joins}"""


def with_scores(source_sql: str, model_id: str = CURRENT_MODEL_ID) -> str:
    """Build a WITH clause that scores ``source_sql`` using the model selected by ``model_id``.

    The CTEs include ``steps`` (the nodes on each row's decision paths), ``scored`` (all rows with
    ``scored_by`` and ``prediction``) and ``scorable`` (rows with a non-null prediction).
    """
    text_features = STAFF_SPEC.text_features
    feature_columns = ", ".join(
        f"{name}_entry.code" if name in text_features else name
        for name in STAFF_SPEC.features
    )
    joins = " ".join(
        f"JOIN model_codes AS {name}_entry ON {name}_entry.model_id = model.codes_model_id "
        f"AND {name}_entry.col_name = '{name}' AND {name}_entry.category = {name}"
        for name in text_features
    )
    return f"""
        WITH RECURSIVE
        numbered AS MATERIALIZED (
            SELECT row_number() OVER () AS row_key, {model_id} AS scored_by, *
            FROM ({source_sql}) AS source),
        vectors AS MATERIALIZED (
            SELECT row_key, scored_by, [{feature_columns}] AS features
            FROM numbered JOIN saved_models AS model ON model.model_id = scored_by {joins}
            WHERE {completeness_predicate()}),
        steps AS (
            SELECT row_key, node_id, NULL::INT AS tested_slot, 0::DOUBLE AS credit
            FROM vectors JOIN forest_nodes ON model_id = scored_by AND node_no = 0
            UNION ALL
            SELECT row_key, child.node_id, node.slot, child.node_mean - node.node_mean
            FROM steps JOIN vectors USING (row_key) JOIN forest_nodes AS node USING (node_id)
            JOIN forest_nodes AS child
              ON child.model_id = node.model_id AND child.tree_no = node.tree_no
             AND child.node_no = IF(
                     IF(node.split_kind = 'category',
                        list_contains(node.left_codes, features[node.slot + 1]),
                        features[node.slot + 1] <= node.threshold),
                     node.left_no, node.right_no)),
        scores AS (
            SELECT row_key, sum(node_mean) / count(*) AS prediction, list(node_mean) AS outputs
            FROM steps JOIN forest_nodes USING (node_id)
            WHERE split_kind = 'leaf' GROUP BY row_key),
        scored AS MATERIALIZED (SELECT * FROM numbered LEFT JOIN scores USING (row_key)),
        scorable AS (SELECT * FROM scored WHERE prediction IS NOT NULL)"""


RMSE = "sqrt(avg((prediction - label) ** 2))"
