"""DuckDB reference SQL for the exact queries in :mod:`tabforest.queries.explanation`."""

from tabforest.presets import STAFF_SPEC
from tabforest.queries.inputs_sql import SNAPSHOTS, completeness_predicate, with_scores

_GRID = """
    SELECT 'over_time' AS col_name, range::INT AS grid_value FROM range(2)
    UNION ALL SELECT 'job_satisfaction', range::INT FROM range(1, 5)
    UNION ALL SELECT 'years_at_company', range::INT FROM range(11)
    UNION ALL SELECT 'monthly_income', range::INT FROM range(2000, 20001, 2000)"""
_PERTURBED_RECORDS = f"""
    SELECT * REPLACE (
        IF(col_name = 'over_time', ['No', 'Yes'][grid_value + 1], over_time) AS over_time,
        IF(col_name = 'job_satisfaction', grid_value, job_satisfaction) AS job_satisfaction,
        IF(col_name = 'years_at_company', grid_value, years_at_company) AS years_at_company,
        IF(col_name = 'monthly_income', grid_value, monthly_income) AS monthly_income)
    FROM (SELECT *, unnest((SELECT list(grid) FROM ({_GRID}) AS grid), recursive := true)
          FROM employees WHERE {completeness_predicate()})"""

FOREST_TREE_SPREAD = f"""
    {with_scores(SNAPSHOTS)}
    SELECT snapshot_id, prediction, list_min(outputs) AS lowest_tree,
           list_max(outputs) AS highest_tree, list_stddev_pop(outputs) AS tree_stddev
    FROM scorable"""

SCORE_REASONS = f"""
    {with_scores(SNAPSHOTS)},
    contributions AS (
        SELECT snapshot_id, tested_slot, sum(credit) / max(len(outputs)) AS contribution
        FROM scorable JOIN steps USING (row_key)
        GROUP BY snapshot_id, tested_slot HAVING contribution != 0)
    SELECT snapshot_id,
           (row_number() OVER (
               PARTITION BY snapshot_id ORDER BY abs(contribution) DESC, tested_slot))::INT
               AS reason_rank,
           {list(STAFF_SPEC.features)}[tested_slot + 1] AS col_name, contribution
    FROM contributions QUALIFY reason_rank <= 3"""

PARTIAL_DEPENDENCE = f"""
    {with_scores(_PERTURBED_RECORDS)}
    SELECT col_name, grid_value, count(prediction) AS scored_rows,
           avg(prediction) AS prediction_mean
    FROM ({_GRID}) LEFT JOIN scorable USING (col_name, grid_value)
    GROUP BY col_name, grid_value"""
