"""DuckDB reference SQL for the queries in :mod:`tabforest.queries.scoring`."""

from tabforest.queries.inputs_sql import (
    CURRENT_MODEL_ID,
    DATA_LINES,
    PREVIOUS_MODEL_ID,
    SNAPSHOTS,
    with_scores,
)

_BARE_MODEL_ID = (
    "(SELECT arg_max(model_id, saved_at) FROM saved_models WHERE model_kind = 'bare')"
)
_SNAPSHOTS_PER_MODEL = f"SELECT *, unnest([false, true]) AS is_new FROM ({SNAPSHOTS})"

SCORE_WITH_SAVED_MODEL = f"""
    {with_scores("FROM staff_snapshots")}
    SELECT snapshot_id, employee_number, prediction FROM scored"""

SCORE_WITH_BARE_FOREST = f"""
    {with_scores("FROM staff_snapshots", _BARE_MODEL_ID)}
    SELECT snapshot_id, prediction FROM scored"""

SCORE_CSV_FILES = f"""
    {with_scores(DATA_LINES)}
    SELECT file_name, employee_number, prediction FROM scored"""

WRITE_DAILY_PREDICTIONS = f"""
    {with_scores(SNAPSHOTS)}
    SELECT received_at::DATE AS received_day, count(*) AS written_rows,
           count(prediction) AS scored_rows, sum(prediction) AS prediction_sum
    FROM scored GROUP BY received_day"""

RESCORE_AFTER_MODEL_CHANGE = f"""
    {with_scores(_SNAPSHOTS_PER_MODEL, f"IF(is_new, {CURRENT_MODEL_ID}, {PREVIOUS_MODEL_ID})")}
    SELECT snapshot_id, max(prediction) FILTER (NOT is_new) AS old_prediction,
           max(prediction) FILTER (is_new) AS new_prediction,
           CASE WHEN count(prediction) = 2 THEN 'both'
                WHEN count(prediction) = 0 THEN 'neither'
                WHEN old_prediction IS NULL THEN 'gained'
                ELSE 'lost' END AS coverage
    FROM scored GROUP BY snapshot_id"""
