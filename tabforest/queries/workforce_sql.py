"""DuckDB reference SQL for the exact queries in :mod:`tabforest.queries.workforce`."""

from tabforest.queries.inputs_sql import (
    DATED_SNAPSHOTS,
    LABELLED,
    LATEST_PER_PERSON,
    RMSE,
    with_scores,
)

_SCORED_SNAPSHOTS = with_scores(DATED_SNAPSHOTS)
_WITH_AND_WITHOUT_OVERTIME = f"""
    SELECT *, false AS altered FROM ({DATED_SNAPSHOTS})
    UNION ALL SELECT * REPLACE ('No' AS over_time), true FROM ({DATED_SNAPSHOTS})"""

HIGHEST_RISK_PER_DEPARTMENT = f"""
    {_SCORED_SNAPSHOTS}
    SELECT department,
           (row_number() OVER (
               PARTITION BY department ORDER BY prediction DESC, employee_number))::INT
               AS risk_rank,
           employee_number, snapshot_id, prediction
    FROM ({LATEST_PER_PERSON}) QUALIFY risk_rank <= 20"""

EXPECTED_LEAVERS_ROLLUP = f"""
    {_SCORED_SNAPSHOTS}
    SELECT CASE grouping(department, job_role)
               WHEN 0 THEN 'role' WHEN 1 THEN 'department' ELSE 'all' END AS grain,
           department, job_role, count(*) AS persons, sum(prediction) AS expected_leavers,
           avg(prediction) AS prediction_mean
    FROM ({LATEST_PER_PERSON}) GROUP BY ROLLUP (department, job_role) HAVING persons > 0"""

WHAT_IF_NO_OVERTIME = f"""
    {with_scores(_WITH_AND_WITHOUT_OVERTIME)},
    actual AS (
        SELECT * FROM scorable WHERE NOT altered
        QUALIFY row_number() OVER (
            PARTITION BY employee_number ORDER BY taken_at DESC, snapshot_id DESC) = 1)
    SELECT actual.department, count(*) AS persons, sum(actual.prediction) AS expected_now,
           sum(other.prediction) AS expected_without,
           count(*) FILTER (actual.prediction - other.prediction > 1e-9) AS persons_lower
    FROM actual JOIN scorable AS other ON other.snapshot_id = actual.snapshot_id AND other.altered
    WHERE actual.over_time = 'Yes' GROUP BY actual.department"""

SCORE_CHANGES = f"""
    {_SCORED_SNAPSHOTS}
    SELECT snapshot_id, employee_number, prediction,
           lag(snapshot_id) OVER history AS previous_snapshot_id,
           lag(prediction) OVER history AS previous_prediction
    FROM scorable
    WINDOW history AS (PARTITION BY employee_number ORDER BY taken_at, snapshot_id)"""

BACKTEST_SNAPSHOT_SCORES = f"""
    {_SCORED_SNAPSHOTS},
    outcomes AS (
        SELECT employee_number, arg_max(label, record_id) AS label
        FROM ({LABELLED}) GROUP BY employee_number),
    monthly AS (
        SELECT *, date_trunc('month', taken_at)::DATE AS month_start FROM scorable
        QUALIFY row_number() OVER (
            PARTITION BY employee_number, month_start ORDER BY taken_at DESC, snapshot_id DESC) = 1)
    SELECT month_start, count(*) AS persons, avg(label) AS label_mean,
           avg(prediction) AS prediction_mean, {RMSE} AS rmse
    FROM monthly JOIN outcomes USING (employee_number) GROUP BY month_start"""

LATEST_SCORE_UPSERT = f"""
    {_SCORED_SNAPSHOTS}
    SELECT employee_number, snapshot_id, department, prediction FROM ({LATEST_PER_PERSON})"""
