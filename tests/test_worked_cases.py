"""Tests for report queries on a small synthetic dataset with hand-computed expected results.

The current model has two trees. One predicts 1 for overtime and 1/4 otherwise; the other predicts
1 for Depot and 0 otherwise. The resulting scores, with and without overtime, are 1 and 5/8 for
Depot and 1/2 and 1/8 for Legal. The previous model has only Depot in its department vocabulary
and always predicts 1/2.
"""

import json
import math
from datetime import date, datetime
from itertools import count

import pytest

from tabforest.presets import STAFF_SCHEMA, STAFF_SPEC
from tabforest.queries.listing import all_queries
from tabforest.trees import Forest, Node
from tests import made_up
from tests.duck import assert_same_rows

JAN, FEB = date(2025, 1, 1), date(2025, 2, 1)
JAN_5, JAN_10, JAN_END = (datetime(2025, 1, day, 23, 59) for day in (5, 10, 31))
FEB_1 = datetime(2025, 2, 1)


def person(department: str = "Depot", over_time: str = "No", **overrides) -> dict:
    string_fields = {
        "attrition": "No",
        "business_travel": "Non-Travel",
        "department": department,
        "education_field": "Law",
        "gender": "Male",
        "job_role": "Clerk",
        "marital_status": "Single",
        "over18": "Y",
        "over_time": over_time,
    }
    return dict.fromkeys(STAFF_SCHEMA.names, 1) | string_fields | overrides


EMPLOYEES = [
    person("Depot", "Yes", employee_number=1, attrition="Yes"),
    person("Depot", "No", employee_number=2, attrition="No", gender="Female"),
    person("Depot", "No", employee_number=2, attrition="Yes", job_level=2),
    person("Legal", "No", employee_number=3),
    person("Legal", "Yes", employee_number=2, attrition=None),
    *[person("Annex", employee_number=4)] * 3,
    person(age=None, employee_number=5),
    person(age=None, over_time="yes", attrition=""),
]


def make_snapshot(
    snapshot_id: int,
    employee_number: int,
    taken_at: datetime | None,
    received_at: datetime,
    *person_args,
) -> dict:
    metadata = {
        "snapshot_id": snapshot_id,
        "taken_at": taken_at,
        "received_at": received_at,
    }
    return metadata | person(*person_args, employee_number=employee_number)


SNAPSHOTS = [
    make_snapshot(1, 1, JAN_10, JAN_10, "Depot", "No"),
    *[make_snapshot(2, 1, JAN_10, JAN_END, "Depot", "Yes")] * 2,
    make_snapshot(3, 2, FEB_1, FEB_1, "Legal", "Yes"),
    make_snapshot(4, 2, JAN_END, FEB_1, "Depot", "No"),
    make_snapshot(5, 3, JAN_5, JAN_5, "Legal", "No"),
    *[make_snapshot(6, 3, FEB_1, FEB_1, "depot", "Yes")] * 2,
    make_snapshot(7, 3, None, FEB_1, "Depot", "Yes"),
    make_snapshot(8, 3, JAN_10, JAN_10, "depot", ""),
]


def make_request(
    request_id: int, caller: str | None, received_at: datetime, payload: object
) -> dict:
    if isinstance(payload, list):
        payload = json.dumps([row and made_up.inputs(row) for row in payload])
    return {
        "request_id": request_id,
        "caller": caller,
        "received_at": received_at,
        "payload": payload,
    }


PAYLOAD_WITH_INVALID_RECORDS = [
    person(),
    [],
    person(daily_rate="7", age=None),
    person("?", job_level=None),
    person("?", "?"),
]
REQUESTS = [
    make_request(1, "app", JAN_5, [person()]),
    *[make_request(2, "app", JAN_10, [person(), person("Depot", "Yes", over18=None)])]
    * 2,
    make_request(3, None, JAN_END, [person("Legal")]),
    make_request(4, None, FEB_1, [person("Legal")]),
    *[make_request(5, None, FEB_1, PAYLOAD_WITH_INVALID_RECORDS)] * 2,
    make_request(6, None, FEB_1, "[[1,"),
    make_request(7, "app", JAN_5, " "),
]


def make_model_tables() -> dict[str, list[dict]]:
    over_time_index, department_index = map(
        STAFF_SPEC.features.index, ("over_time", "department")
    )
    trees = (
        Node(0.5, 0, "threshold", over_time_index, 0.5, (), (Node(0.25), Node(1.0))),
        Node(0.5, 0, "category", department_index, 0.0, (1,), (Node(1.0), Node(0.0))),
    )
    tables = {"saved_models": [], "model_codes": [], "forest_nodes": []}
    ids = count()
    for model_id, saved_at, forest, department_codes in (
        (9, JAN_10, Forest((Node(0.5),)), {"Depot": 0}),
        (4, FEB_1, Forest(trees), {"Legal": 0, "Depot": 1, "Closed": 2}),
    ):
        model_keys = {"model_id": model_id, "codes_model_id": model_id}
        tables["saved_models"].append(
            model_keys | {"model_kind": "full", "saved_at": saved_at}
        )
        tables["forest_nodes"] += [
            model_keys | {"node_id": next(ids)} | node._asdict()
            for node in forest.rows()
        ]
        fitted_codes = dict(
            zip(STAFF_SPEC.indexed, (department_codes, {"Law": 0}, {"Clerk": 0}))
        )
        tables["model_codes"] += [
            model_keys
            | {
                "entry_id": next(ids),
                "col_name": name,
                "category": category,
                "code": code,
            }
            for name, mapping in (STAFF_SPEC.code_books | fitted_codes).items()
            for category, code in mapping.items()
        ]
    return tables


def compute_rmse(*squared_errors: int) -> float:
    """Return the RMSE from squared errors, with each error in units of 1/8 before squaring."""
    return math.sqrt(sum(squared_errors) / len(squared_errors)) / 8


NON_SPLIT_FEATURES = [
    name for name in STAFF_SPEC.features if name not in ("over_time", "department")
]
NON_SPLIT_FEATURE_GRIDS = {
    "job_satisfaction": range(1, 5),
    "years_at_company": range(11),
    "monthly_income": range(2_000, 20_001, 2_000),
}

# The four scorable, labelled records have absolute errors of 0, 5/8, 3/8 and 1/8.
EXPECTED = {
    "rmse_by_segment": [
        ("department", "Depot", 3, 2 / 3, 0.75, compute_rmse(0, 25, 9)),
        ("department", "Legal", 1, 0.0, 0.125, 0.125),
        ("job_role", "Clerk", 4, 0.5, 19 / 32, compute_rmse(0, 25, 9, 1)),
        ("job_level", "1", 3, 1 / 3, 14 / 24, compute_rmse(0, 25, 1)),
        ("job_level", "2", 1, 1.0, 0.625, 0.375),
        ("gender", "Male", 3, 2 / 3, 14 / 24, compute_rmse(0, 9, 1)),
        ("gender", "Female", 1, 0.0, 0.625, 0.625),
    ],
    "score_calibration": [
        (1, 1, 0, 0.125, 0.0),
        (6, 2, 1, 0.625, 0.5),
        (9, 1, 1, 1.0, 1.0),
    ],
    "score_gains_curve": [
        (25 * quartile + pct, quartile + 1, *metrics)
        for quartile, metrics in enumerate(
            [(1, 0.5, 1.0), (1, 0.5, 0.625), (2, 1.0, 0.625), (2, 1.0, 0.125)]
        )
        for pct in range(1, 26)
    ],
    "compare_saved_models": [(4, 4, 3, compute_rmse(0, 25, 9), 1), (9, 3, 3, 0.5, 2)],
    "partial_dependence": [
        ("over_time", 0, 5, 17 / 40),
        ("over_time", 1, 5, 0.8),
        *(
            (name, value, 5, 23 / 40)
            for name, grid in NON_SPLIT_FEATURE_GRIDS.items()
            for value in grid
        ),
    ],
    "training_readiness": [
        ("age", 2, 0, 1),
        ("over_time", 0, 1, 0),
        ("attrition", 1, 1, 1),
        *(
            (name, 0, 0, 0)
            for name in STAFF_SPEC.features
            if name not in ("age", "over_time")
        ),
    ],
    "vocabulary_shift": [
        ("department", "Annex", None, 0, 3, "added"),
        ("department", "Depot", 1, 1, 3, "same"),
        ("department", "Legal", 0, 2, 1, "moved"),
        ("department", "Closed", 2, None, 0, "gone"),
        ("education_field", "Law", 0, 0, 7, "same"),
        ("job_role", "Clerk", 0, 0, 7, "same"),
    ],
    "forest_tree_spread": [
        *((snapshot_id, 0.625, 0.25, 1.0, 0.375) for snapshot_id in (1, 4)),
        *((snapshot_id, 1.0, 1.0, 1.0, 0.0) for snapshot_id in (2, 7)),
        (3, 0.5, 0.0, 1.0, 0.5),
        (5, 0.125, 0.0, 0.25, 0.125),
    ],
    "expected_leavers_rollup": [
        ("role", "Depot", "Clerk", 1, 1.0, 1.0),
        ("role", "Legal", "Clerk", 2, 0.625, 0.3125),
        ("department", "Depot", None, 1, 1.0, 1.0),
        ("department", "Legal", None, 2, 0.625, 0.3125),
        ("all", None, None, 3, 1.625, 1.625 / 3),
    ],
    "what_if_no_overtime": [("Depot", 1, 1.0, 0.625, 1), ("Legal", 1, 0.5, 0.125, 1)],
    "backtest_snapshot_scores": [
        (JAN, 3, 2 / 3, 14 / 24, compute_rmse(0, 9, 1)),
        (FEB, 1, 1.0, 0.5, 0.5),
    ],
    "unseen_categories": [
        ("department", "depot", 2, 1, JAN_10.date(), FEB),
        ("over_time", "", 1, 1, JAN_10.date(), JAN_10.date()),
    ],
    # Of the five scorable records, three are in the Depot department and two have overtime.
    "feature_drift": [
        (JAN, "department", 4, 3 / 4 - 3 / 5),
        (JAN, "over_time", 4, 2 / 5 - 1 / 4),
        (FEB, "department", 1, 3 / 5),
        (FEB, "over_time", 1, 3 / 5),
        *(
            (month, name, row_count, 0.0)
            for month, row_count in ((JAN, 4), (FEB, 1))
            for name in NON_SPLIT_FEATURES
        ),
    ],
    "stream_model_swap": [
        *((snapshot_id, 9, 0.5) for snapshot_id in (1, 2, 2)),
        *((snapshot_id, 9, None) for snapshot_id in (5, 8)),
        *zip((3, 4, 6, 6, 7), [4] * 5, (0.5, 0.625, None, None, 1.0)),
    ],
    "request_row_faults": [
        (5, 1, "shape", None),
        (5, 2, "type", "daily_rate"),
        (5, 3, "missing", "job_level"),
        (5, 4, "unknown", "department"),
        (6, -1, "unreadable", None),
    ],
    "request_outcomes_by_caller": [
        ("app", JAN, 4, 2, 1, 0, 3),
        (None, JAN, 1, 1, 0, 0, 1),
        (None, FEB, 4, 1, 0, 2, 1),
    ],
    "requests_model_in_force": [
        (1, None, "error", None),
        (2, 9, "ok", [0.5, 0.5]),
        (3, 9, "error", None),
        (4, 4, "ok", [0.125]),
        (5, 4, "error", None),
        (6, 4, "error", None),
        (7, None, "empty", None),
    ],
}


@pytest.fixture(scope="module")
def results(spark, start_ahead, tmp_path_factory):
    tables = {
        "employees": [
            {"record_id": record_id, **row} for record_id, row in enumerate(EMPLOYEES)
        ],
        "staff_snapshots": SNAPSHOTS,
        "score_requests": REQUESTS,
        **make_model_tables(),
    }
    data_dir = made_up.write_tables(tables, tmp_path_factory.mktemp("worked"))
    return start_ahead(lambda name: all_queries()[name](spark, data_dir).collect())


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
