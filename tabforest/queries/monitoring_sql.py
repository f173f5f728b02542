"""DuckDB reference SQL for the exact queries in :mod:`tabforest.queries.monitoring`."""

from tabforest.presets import STAFF_SPEC
from tabforest.queries.inputs_sql import (
    CURRENT_MODEL_ID,
    CURRENT_CODES,
    DATED_SNAPSHOTS,
    LABEL,
    SNAPSHOTS,
    USABLE,
    code,
    vocabulary_sql,
    with_scores,
)

_FEATURE_AND_TARGET_COLUMNS = [*STAFF_SPEC.features, STAFF_SPEC.target]
_ENCODING_EXPRS = {name: code(name) for name in STAFF_SPEC.code_books} | {
    STAFF_SPEC.target: LABEL
}

TRAINING_READINESS = f"""
    WITH marked AS (
        SELECT [{", ".join(f"{name} IS NULL" for name in _FEATURE_AND_TARGET_COLUMNS)}] AS empties,
               [{", ".join(f"{_ENCODING_EXPRS.get(name, name)} IS NULL" for name in _FEATURE_AND_TARGET_COLUMNS)}] AS faults
        FROM employees),
    cells AS (
        SELECT unnest({_FEATURE_AND_TARGET_COLUMNS}) AS col_name, unnest(empties) AS is_null, unnest(faults) AS is_bad,
               list_sum(faults::INT[]) AS row_faults
        FROM marked)
    SELECT col_name, count(*) FILTER (is_null) AS null_rows,
           count(*) FILTER (is_bad AND NOT is_null) AS miss_rows,
           count(*) FILTER (is_bad AND row_faults = 1) AS sole_fault_rows
    FROM (SELECT unnest({_FEATURE_AND_TARGET_COLUMNS}) AS col_name) LEFT JOIN cells USING (col_name)
    GROUP BY col_name"""

UNSEEN_CATEGORIES = f"""
    SELECT col_name, category, count(*) AS snapshots,
           count(DISTINCT employee_number) AS employee_numbers,
           min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day
    FROM (UNPIVOT ({SNAPSHOTS})
          ON {", ".join(STAFF_SPEC.text_features)} INTO NAME col_name VALUE category)
    ANTI JOIN ({CURRENT_CODES}) USING (col_name, category)
    GROUP BY col_name, category"""

_RECORDS_AND_MONTHS = f"""
    SELECT *, NULL::DATE AS month_start FROM employees
    UNION ALL BY NAME
    SELECT *, date_trunc('month', taken_at)::DATE AS month_start FROM ({DATED_SNAPSHOTS})"""

FEATURE_DRIFT = f"""
    {with_scores(_RECORDS_AND_MONTHS)},
    tests AS (
        SELECT slot, list(DISTINCT threshold) AS cuts, bool_or(split_kind = 'category') AS by_code
        FROM forest_nodes WHERE model_id = {CURRENT_MODEL_ID} GROUP BY slot),
    ranges AS (
        SELECT month_start, slot, count(*) AS size,
               coalesce(IF(by_code, value, len([cut FOR cut IN cuts IF cut < value])), 0) AS number
        FROM (SELECT month_start, unnest(features) AS value,
                     generate_subscripts(features, 1) - 1 AS slot
              FROM numbered JOIN vectors USING (row_key))
        LEFT JOIN tests USING (slot) GROUP BY ALL),
    shares AS (SELECT *, size / sum(size) OVER (PARTITION BY month_start, slot) AS part FROM ranges)
    SELECT feed.month_start, {list(STAFF_SPEC.features)}[slot + 1] AS col_name,
           sum(feed.size)::BIGINT AS snapshots,
           1 - sum(least(feed.part, coalesce(usual.part, 0))) AS shifted_share
    FROM shares AS feed
    LEFT JOIN (FROM shares WHERE month_start IS NULL) AS usual USING (slot, number)
    WHERE feed.month_start IS NOT NULL GROUP BY ALL"""

VOCABULARY_SHIFT = f"""
    SELECT col_name, category, code AS saved_code, category_index AS new_code,
           coalesce(row_count, 0) AS row_count,
           CASE WHEN saved_code IS NULL THEN 'added'
                WHEN new_code IS NULL THEN 'gone'
                WHEN saved_code = new_code THEN 'same'
                ELSE 'moved' END AS shift
    FROM ({CURRENT_CODES} AND col_name IN {STAFF_SPEC.indexed})
    FULL JOIN ({vocabulary_sql(USABLE)}) USING (col_name, category)"""

_CORRELATION_COLUMNS = [
    *(name for name in STAFF_SPEC.features if name not in STAFF_SPEC.indexed),
    "label",
]

FEATURE_CORRELATIONS = f"""
    WITH numbers AS (
        SELECT [{", ".join(_ENCODING_EXPRS.get(name, name) for name in _CORRELATION_COLUMNS)}] AS items
        FROM ({USABLE})),
    pairs AS (
        SELECT a, unnest(range(a + 1, {len(_CORRELATION_COLUMNS) + 1})) AS b
        FROM range(1, {len(_CORRELATION_COLUMNS)}) AS firsts(a))
    SELECT {_CORRELATION_COLUMNS}[a] AS first_col, {_CORRELATION_COLUMNS}[b] AS second_col, count(items) AS row_count,
           CASE WHEN min(items[a]) < max(items[a]) AND min(items[b]) < max(items[b])
                THEN corr(items[a], items[b]) END AS correlation
    FROM pairs LEFT JOIN numbers ON true GROUP BY a, b"""
