"""DuckDB reference SQL for the queries in :mod:`tabforest.queries.ingest`."""

from tabforest.presets import SCORING_SCHEMA, STAFF_SCHEMA
from tabforest.queries.inputs_sql import (
    BATCH_ROWS,
    DATA_LINES,
    NON_BLANK_LINES,
    REQUEST_ROWS,
    IS_VALID_ROW,
    fields,
)

_FILES = "(SELECT DISTINCT file_name FROM employee_csv_lines)"
_WIDTH = len(STAFF_SCHEMA)

CSV_TYPED_SCAN = f"SELECT * EXCLUDE (width, bad_column) FROM ({DATA_LINES})"

CSV_HEADER_CHECK = f"""
    WITH headers AS (
        SELECT file_name, count(*) - 1 AS data_lines,
               regexp_replace(arg_min(line_text, filled_no), '^' || chr(65279), '') AS header
        FROM ({NON_BLANK_LINES}) GROUP BY file_name),
    split AS (
        SELECT file_name, data_lines, coalesce({fields("lower(header)")}, []) AS names
        FROM {_FILES} LEFT JOIN headers USING (file_name))
    SELECT file_name, len(names)::INT AS header_fields,
           list_filter(
               range(1, {_WIDTH + 2}),
               lambda place: names[place] IS DISTINCT FROM {STAFF_SCHEMA.names}[place]
           )[1]::INT AS first_mismatch,
           first_mismatch IS NULL AS header_ok, coalesce(data_lines, 0) AS data_lines
    FROM split"""

CSV_LOAD_WITH_QUARANTINE = f"""
    SELECT file_name, count(width) AS data_lines,
           count(*) FILTER (width = {_WIDTH} AND bad_column IS NULL) AS loaded_rows,
           count(*) FILTER (width != {_WIDTH}) AS bad_width_rows,
           count(*) FILTER (width = {_WIDTH} AND bad_column IS NOT NULL) AS bad_integer_rows
    FROM {_FILES} LEFT JOIN ({DATA_LINES}) USING (file_name) GROUP BY file_name"""

ROWS_TYPED_SOURCE = f"""
    SELECT batch_id, row_pos, {", ".join(SCORING_SCHEMA.names)} FROM ({BATCH_ROWS})
    QUALIFY bool_and({IS_VALID_ROW}) OVER (PARTITION BY batch_id)"""

DECODE_REQUESTS = f"""
    SELECT request_id, row_pos, {", ".join(SCORING_SCHEMA.names)} FROM ({REQUEST_ROWS})
    QUALIFY bool_and({IS_VALID_ROW}) OVER (PARTITION BY request_id)"""
