"""DuckDB reference SQL for the exact queries in :mod:`tabforest.queries.evaluation`."""

from tabforest.queries.inputs_sql import LABELLED, RMSE, with_scores

_SCORED_RECORDS = with_scores(LABELLED)
_RECORDS_PER_MODEL = f"""
    SELECT *, unnest((SELECT list(model_id) FROM saved_models)) AS contender FROM ({LABELLED})"""

EVALUATE_RMSE = f"""
    {_SCORED_RECORDS}
    SELECT count(*) AS scored_rows, (SELECT count(*) FROM employees) - count(*) AS skipped_rows,
           {RMSE} AS rmse
    FROM scorable"""

RMSE_BY_SEGMENT = f"""
    {_SCORED_RECORDS}
    SELECT col_name, segment, count(*) AS scored_rows, avg(label) AS label_mean,
           avg(prediction) AS prediction_mean, {RMSE} AS rmse
    FROM (SELECT unnest(['department', 'job_role', 'job_level', 'gender']) AS col_name,
                 unnest([department, job_role, job_level::TEXT, gender]) AS segment,
                 label, prediction
          FROM scorable)
    GROUP BY col_name, segment"""

SCORE_CALIBRATION = f"""
    {_SCORED_RECORDS}
    SELECT least(floor(10 * prediction), 9)::INT AS band, count(*) AS scored_rows,
           sum(label)::BIGINT AS leavers, avg(prediction) AS prediction_mean,
           avg(label) AS label_mean
    FROM scorable GROUP BY band"""

SCORE_GAINS_CURVE = f"""
    {_SCORED_RECORDS},
    running AS (
        SELECT count(*) OVER so_far AS reached_rows, (sum(label) OVER so_far)::BIGINT AS leavers,
               sum(label) OVER so_far / nullif(sum(label) OVER (), 0) AS leaver_share,
               prediction AS lowest_score
        FROM scorable WINDOW so_far AS (ORDER BY prediction DESC, record_id)),
    cuts AS (
        SELECT range::INT AS pct,
               ((SELECT count(*) FROM scorable) * pct + 99) // 100 AS reached_rows
        FROM range(1, 101))
    SELECT * FROM cuts JOIN running USING (reached_rows)"""

SCORE_AUC = f"""
    {_SCORED_RECORDS},
    ties AS (
        SELECT sum(label) AS left_rows, sum(1 - label) AS stayed_rows,
               sum(sum(1 - label)) OVER (ORDER BY prediction) AS stayed_so_far
        FROM scorable GROUP BY prediction)
    SELECT coalesce(sum(left_rows + stayed_rows), 0)::BIGINT AS scored_rows,
           coalesce(sum(left_rows), 0)::BIGINT AS leavers,
           sum(left_rows * (stayed_so_far - stayed_rows / 2))
               / nullif(sum(left_rows) * sum(stayed_rows), 0) AS auc
    FROM ties"""

COMPARE_SAVED_MODELS = f"""
    {with_scores(_RECORDS_PER_MODEL, "contender")},
    marked AS (
        SELECT *, count(*) OVER (PARTITION BY record_id) = (SELECT count(*) FROM saved_models)
                      AS is_common
        FROM scorable),
    errors AS (
        SELECT model_id, count(prediction) AS scorable_rows,
               count(*) FILTER (is_common) AS common_rows,
               sqrt(avg((prediction - label) ** 2) FILTER (is_common)) AS rmse
        FROM saved_models LEFT JOIN marked ON model_id = contender GROUP BY model_id)
    SELECT *, IF(rmse IS NULL, NULL, rank() OVER (ORDER BY rmse))::INT AS rmse_rank FROM errors"""
