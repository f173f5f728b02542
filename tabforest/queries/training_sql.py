"""DuckDB reference SQL for the deterministic queries in :mod:`tabforest.queries.training`."""

from tabforest.queries.inputs_sql import BUCKET, LABELLED

KEYED_SPLIT = f"""
    SELECT record_id, employee_number, {BUCKET} AS bucket_no,
           CASE WHEN bucket_no < 8000 THEN 'train' WHEN bucket_no >= 8000 THEN 'valid' END
               AS split_name
    FROM employees"""

FOREST_ROLE_BASELINE = f"""
    SELECT job_role, count(*) AS row_count, avg(label) AS prediction
    FROM ({LABELLED}) WHERE job_role IS NOT NULL GROUP BY job_role"""
