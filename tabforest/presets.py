"""Predefined schemas and feature specifications."""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tabforest.operators.naming import NameMapping
from tabforest.spec import FeatureSpec

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _schema(**types) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Schema of a labelled staff record, in export column order.
STAFF_SCHEMA = _schema(
    age=_INT,
    attrition=_TEXT,
    business_travel=_TEXT,
    daily_rate=_INT,
    department=_TEXT,
    distance_from_home=_INT,
    education=_INT,
    education_field=_TEXT,
    employee_count=_INT,
    employee_number=_LONG,
    environment_satisfaction=_INT,
    gender=_TEXT,
    hourly_rate=_INT,
    job_involvement=_INT,
    job_level=_INT,
    job_role=_TEXT,
    job_satisfaction=_INT,
    marital_status=_TEXT,
    monthly_income=_INT,
    monthly_rate=_INT,
    num_companies_worked=_INT,
    over18=_TEXT,
    over_time=_TEXT,
    percent_salary_hike=_INT,
    performance_rating=_INT,
    relationship_satisfaction=_INT,
    standard_hours=_INT,
    stock_option_level=_INT,
    total_working_years=_INT,
    training_times_last_year=_INT,
    work_life_balance=_INT,
    years_at_company=_INT,
    years_in_current_role=_INT,
    years_since_last_promotion=_INT,
    years_with_curr_manager=_INT,
)

# The attrition model's 33 features, with fixed encodings for the label and four string columns.
STAFF_SPEC = FeatureSpec.from_columns(
    STAFF_SCHEMA.names,
    target="attrition",
    target_codes={"No": 0, "Yes": 1},
    code_books={
        "business_travel": {
            "Non-Travel": 0,
            "Travel_Rarely": 1,
            "Travel_Frequently": 2,
        },
        "gender": {"Male": 0, "Female": 1},
        "marital_status": {"Single": 0, "Divorced": 1, "Married": 2},
        "over_time": {"No": 0, "Yes": 1},
    },
    indexed=("department", "education_field", "job_role"),
    dropped=("over18",),
)

SCORING_SCHEMA = STAFF_SPEC.scoring_schema(STAFF_SCHEMA)

# For sources with PascalCase column names, such as BusinessTravel.
STAFF_NAMES = NameMapping.without_underscores(STAFF_SCHEMA.names)

# Input feed schemas: labelled records, unlabelled snapshots and scoring requests.
RECORD_SCHEMA = StructType([*_schema(record_id=_LONG), *STAFF_SCHEMA])
SNAPSHOT_SCHEMA = StructType(
    [*_schema(snapshot_id=_LONG, taken_at=_TIME, received_at=_TIME), *SCORING_SCHEMA]
)
REQUEST_SCHEMA = _schema(
    request_id=_LONG, caller=_TEXT, received_at=_TIME, payload=_TEXT
)

# Feature spec for a second domain: orders joined with their customers.
ORDER_SPEC = FeatureSpec(
    features=(
        "o_totalprice",
        "c_acctbal",
        "c_nationkey",
        "o_orderstatus",
        "o_orderpriority",
        "c_mktsegment",
    ),
    code_books={"o_orderstatus": {"O": 0, "P": 1, "F": 2}},
    indexed=("o_orderpriority", "c_mktsegment"),
    keys=("row_id",),
)
