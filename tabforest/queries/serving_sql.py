"""DuckDB reference SQL for the queries in :mod:`tabforest.queries.serving`."""

from tabforest.presets import SCORING_SCHEMA, STAFF_SPEC
from tabforest.queries.inputs_sql import (
    BATCH_ROWS,
    CURRENT_CODES,
    REQUEST_ROWS,
    REQUESTS,
    IS_VALID_ROW,
    with_scores,
)


def _responses_sql(batches_sql: str, join_key: str, columns: str) -> str:
    return f"""
        SELECT {columns},
               CASE WHEN row_count = 0 THEN 'empty'
                    WHEN predictions IS NULL THEN 'error'
                    ELSE 'ok' END AS status,
               predictions
        FROM ({batches_sql}) AS source LEFT JOIN (
            SELECT {join_key}, list(prediction ORDER BY row_pos) AS predictions
            FROM scored GROUP BY {join_key} HAVING bool_and({IS_VALID_ROW} AND prediction IS NOT NULL)
        ) USING ({join_key})"""


_BATCHES = "SELECT batch_id, coalesce(len(batch_rows), 0) AS row_count FROM row_batches"
_ACTIVE_MODEL_ID = """(
    SELECT arg_max(model_id, saved_at) FROM saved_models
    WHERE model_kind = 'full' AND saved_at <= source.received_at)"""
_MISSING_VALUE_CASES = " ".join(
    f"WHEN {name} IS NULL THEN '{name}'"
    for name in SCORING_SCHEMA.names
    if name in STAFF_SPEC.features
)
_UNKNOWN_CATEGORY_CASES = " ".join(
    f"WHEN {name} NOT IN (SELECT category FROM ({CURRENT_CODES}) WHERE col_name = '{name}') "
    f"THEN '{name}'"
    for name in SCORING_SCHEMA.names
    if name in STAFF_SPEC.text_features
)

SCORE_ROW_BATCHES = (
    f"{with_scores(BATCH_ROWS)} {_responses_sql(_BATCHES, 'batch_id', 'batch_id')}"
)

ANSWER_REQUESTS = f"{with_scores(REQUEST_ROWS)} {_responses_sql(REQUESTS, 'request_id', 'request_id')}"

REQUESTS_MODEL_IN_FORCE = f"""
    {with_scores(REQUEST_ROWS, _ACTIVE_MODEL_ID)}
    {_responses_sql(REQUESTS, "request_id", f"request_id, {_ACTIVE_MODEL_ID} AS model_id")}"""

REQUEST_ROW_FAULTS = f"""
    SELECT request_id, -1 AS row_pos, 'unreadable' AS fault, NULL AS col_name
    FROM ({REQUESTS}) WHERE row_count IS NULL
    UNION ALL
    SELECT request_id, row_pos,
           CASE WHEN NOT has_shape THEN 'shape'
                WHEN bad_column IS NOT NULL THEN 'type'
                WHEN missing_column IS NOT NULL THEN 'missing'
                WHEN unknown_column IS NOT NULL THEN 'unknown' END AS fault,
           IF(has_shape, coalesce(bad_column, missing_column, unknown_column), NULL)
    FROM (SELECT *, CASE {_MISSING_VALUE_CASES} END AS missing_column, CASE {_UNKNOWN_CATEGORY_CASES} END AS unknown_column
          FROM ({REQUEST_ROWS}))
    WHERE fault IS NOT NULL"""

REQUEST_OUTCOMES_BY_CALLER = f"""
    SELECT caller, date_trunc('month', received_at)::DATE AS month_start,
           sum(deliveries)::BIGINT AS deliveries,
           count(*) FILTER (NOT failed AND row_count > 0) AS ok_requests,
           count(*) FILTER (row_count = 0) AS empty_requests,
           count(*) FILTER (failed) AS error_requests,
           coalesce(sum(row_count) FILTER (NOT failed), 0)::BIGINT AS rows_scored
    FROM (SELECT *, request_id IN (SELECT request_id FROM ({REQUEST_ROW_FAULTS})) AS failed
          FROM ({REQUESTS}))
    GROUP BY caller, month_start"""
