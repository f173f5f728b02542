"""DuckDB reference SQL for the queries in :mod:`tabforest.queries.encoding`."""

from tabforest.presets import ORDER_SPEC, STAFF_SPEC
from tabforest.queries.inputs_sql import (
    BUCKET,
    DATA_LINES,
    LABEL,
    USABLE,
    code,
    completeness_predicate,
    indexed,
    vocabulary_sql,
)

_ENCODED_COLUMNS = ", ".join(
    f"{code(name)} AS {name}" for name in STAFF_SPEC.code_books
)
_INDEXED_SNAPSHOTS = indexed("FROM staff_snapshots", "FROM employees")
_COMPLETE_SNAPSHOTS = f"FROM staff_snapshots WHERE {completeness_predicate()}"
_USABLE_LINES = f"SELECT *, {LABEL} AS label FROM ({DATA_LINES}) WHERE label >= 0 AND {completeness_predicate()}"
_COMPLETE_ORDERS = f"""
    FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE {completeness_predicate(ORDER_SPEC)} AND NOT isnan(o_totalprice) AND NOT isnan(c_acctbal)"""

DROP_COLUMNS = "SELECT * EXCLUDE (over18, employee_count) FROM employees"

CODEBOOK_LOOKUP = f"""
    SELECT snapshot_id, {code("over_time")} AS over_time_code, {code("gender")} AS gender_code,
           {code("marital_status")} AS marital_status_code,
           {code("business_travel")} AS business_travel_code
    FROM staff_snapshots"""

CODEBOOK_STAGE = f"""
    SELECT * REPLACE ({_ENCODED_COLUMNS}), ({code("business_travel")} > 0)::INT AS travels
    FROM employees"""

DERIVE_LABEL = f"SELECT * EXCLUDE (attrition), {LABEL} AS label FROM employees"

ASSEMBLE_LISTED = """
    SELECT record_id,
           [monthly_income, age, employee_number, years_at_company, years_in_current_role,
            years_since_last_promotion, stock_option_level, num_companies_worked]::DOUBLE[]
               AS features
    FROM employees WHERE list_count(features) = 8"""

ASSEMBLE_REMAINING = f"""
    SELECT record_id, {LABEL} AS label,
           [{", ".join(STAFF_SPEC.features[:30])}]::DOUBLE[] AS features
    FROM (SELECT * REPLACE ({_ENCODED_COLUMNS}) FROM employees)
    WHERE list_count(features) = 30"""

FREQUENCY_VOCABULARY = vocabulary_sql("FROM employees")

_INDEX_OR_UNSEEN = ", ".join(
    f"coalesce({name}_idx, (SELECT count(DISTINCT {name}) FROM employees)) AS {name}_idx"
    for name in STAFF_SPEC.indexed
)
INDEX_KEEP_UNSEEN = (
    f"SELECT snapshot_id, {_INDEX_OR_UNSEEN} FROM ({_INDEXED_SNAPSHOTS})"
)

INDEX_SKIP_UNSEEN = f"""
    SELECT snapshot_id, department_idx, education_field_idx, job_role_idx
    FROM ({_INDEXED_SNAPSHOTS})
    WHERE department_idx + education_field_idx + job_role_idx IS NOT NULL"""

FEATURIZE_TRAINING_TABLE = (
    f"SELECT record_id, label, features FROM ({indexed(USABLE, USABLE)})"
)

FEATURIZE_SCORING_TABLE = f"""
    SELECT snapshot_id, features FROM ({indexed(_COMPLETE_SNAPSHOTS, _COMPLETE_SNAPSHOTS)})"""

ORDERS_FEATURIZE = f"""
    SELECT o_orderkey AS row_id, features
    FROM ({indexed(_COMPLETE_ORDERS, _COMPLETE_ORDERS, ORDER_SPEC)})"""

FEATURE_STAGES_HOLDOUT = f"""
    SELECT record_id, IF({BUCKET} < 8000, 'train', 'valid') AS split_name, label, features
    FROM ({indexed(USABLE, f"{USABLE} AND {BUCKET} < 8000")})"""

STAGE_SAVE_LOAD = f"""
    SELECT * EXCLUDE (over18, department, education_field, job_role)
             REPLACE ({code("marital_status")} AS marital_status)
    FROM employees"""

NESTED_STAGES_SAVE_LOAD = f"""
    SELECT snapshot_id, features FROM ({indexed("FROM staff_snapshots", USABLE)})
    WHERE features IS NOT NULL"""

UNFITTED_STAGES_SAVE_LOAD = f"""
    SELECT employee_number, label, features FROM ({indexed(_USABLE_LINES, _USABLE_LINES)})"""
