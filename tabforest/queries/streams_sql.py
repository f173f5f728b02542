"""DuckDB reference SQL for the final output of the queries in :mod:`tabforest.queries.streams`."""

from tabforest.queries.inputs_sql import (
    CURRENT_MODEL_ID,
    DATA_LINES,
    DATED_SNAPSHOTS,
    LABEL,
    LABELLED,
    LATEST_PER_PERSON,
    PREVIOUS_MODEL_ID,
    RMSE,
    USABLE,
    completeness_predicate,
    vocabulary_sql,
    with_scores,
)
from tabforest.queries.scoring_sql import SCORE_WITH_SAVED_MODEL
from tabforest.queries.serving_sql import ANSWER_REQUESTS

_MODEL_SWAP_TIME = (
    f"(SELECT saved_at FROM saved_models WHERE model_id = {CURRENT_MODEL_ID})"
)

STREAM_SCORE_SNAPSHOTS = SCORE_WITH_SAVED_MODEL

STREAM_ANSWER_REQUESTS = ANSWER_REQUESTS

STREAM_MODEL_SWAP = f"""
    {with_scores("FROM staff_snapshots", f"IF(received_at < {_MODEL_SWAP_TIME}, {PREVIOUS_MODEL_ID}, {CURRENT_MODEL_ID})")}
    SELECT snapshot_id, scored_by AS model_id, prediction FROM scored"""

STREAM_LATEST_SCORE = f"""
    {with_scores(DATED_SNAPSHOTS)}
    SELECT employee_number, snapshot_id, prediction, peak_prediction
    FROM ({LATEST_PER_PERSON})
    JOIN (SELECT employee_number, max(prediction) AS peak_prediction
          FROM scorable GROUP BY employee_number) USING (employee_number)"""

STREAM_DAILY_SCORES = f"""
    {with_scores(DATED_SNAPSHOTS)}
    SELECT taken_at::DATE AS taken_day, department, count(*) AS snapshots,
           count(prediction) AS scored_rows, avg(prediction) AS prediction_mean
    FROM scored GROUP BY taken_day, department"""

STREAM_RUNNING_RMSE = f"""
    {with_scores(LABELLED)}
    SELECT department, count(*) AS scored_rows, sum(label)::BIGINT AS leavers, {RMSE} AS rmse
    FROM scorable GROUP BY department"""

STREAM_VOCABULARY = vocabulary_sql(USABLE)

STREAM_CSV_INGEST = f"""
    SELECT file_name, count(*) AS stored_rows, count(label) AS labelled_rows,
           count(*) FILTER (label = 1) AS leavers, count(label) FILTER ({completeness_predicate()}) AS usable_rows
    FROM (SELECT *, {LABEL} AS label FROM ({DATA_LINES})) GROUP BY file_name"""
