"""Small test tables. All employees, requests, models and data errors in them are synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tabforest.presets import (
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    SCORING_SCHEMA,
    SNAPSHOT_SCHEMA,
    STAFF_SCHEMA,
    STAFF_SPEC,
)
from tabforest.trees import Forest, Node

START = datetime(2025, 1, 1)
AGENCY_NUMBER = 999

CATEGORIES = {
    "department": ["Depot", "Legal, Risk", "Études", "品質"],
    "education_field": ["Arts", "Law", "", "O'Neill \\ ${user.name} 100%"],
    # The last two values sort in the opposite order by UTF-16 code unit than by code point.
    "job_role": ["Clerk", "Courier", "Analyst", "Analyst ", "\uff21", "\U0001f600"],
}

# Field overrides that make a row invalid for training, invalid for scoring or just unusual.
EDGE_CASE_VALUES = [
    {"age": None},
    {"employee_number": None},
    {"department": None},
    {"gender": None, "education": None},
    {"attrition": None},
    {"attrition": "yes"},
    {"over_time": "Yes "},
    {"marital_status": ""},
    {"over18": None},
    {"department": "depot"},
    {"department": "E\u0301tudes"},
    {"job_role": "x" * 3_000},
    {"monthly_income": 2**31 - 1},
    {"monthly_income": -5, "age": 199},
    {"employee_number": 2**40 + 1},
]


def person(rng: random.Random, **overrides) -> dict:
    """Generate a valid employee. Attrition depends mainly on overtime, then on low courier pay."""
    record = {name: rng.randint(1, 5) for name in STAFF_SCHEMA.names}
    record |= {
        name: rng.choice(list(codes)) for name, codes in STAFF_SPEC.code_books.items()
    }
    record |= {name: rng.choice(values) for name, values in CATEGORIES.items()}
    record |= {
        "age": rng.randint(18, 65),
        "employee_count": 1,
        "employee_number": rng.randint(1_000, 9_999),
        "monthly_income": rng.randint(1_000, 20_000),
        "years_at_company": rng.randint(0, 12),
        "over18": "Y",
    }
    is_underpaid = record["job_role"] == "Courier" and record["monthly_income"] < 9_000
    attrition_prob = 0.03 + 0.65 * (record["over_time"] == "Yes") + 0.3 * is_underpaid
    return (
        record
        | {"attrition": "Yes" if rng.random() < attrition_prob else "No"}
        | overrides
    )


def records(size: int, seed: int = 1) -> list[dict]:
    """Generate labelled records, including edge cases, duplicates and singleton job roles."""
    rng = random.Random(seed)
    rows = [person(rng, **case) for case in EDGE_CASE_VALUES]
    rows += [person(rng, job_role=f"Only one {i}") for i in range(size // 100)]
    rows += [person(rng) for _ in range(size - size // 20 - len(rows))]
    rows += rng.choices(rows, k=size // 20)
    rng.shuffle(rows)
    return [
        {"record_id": record_id, **row} for record_id, row in enumerate(rows, start=1)
    ]


def _random_timestamp(rng: random.Random, day_offsets: list[int]) -> datetime:
    """Return 00:00 or 23:00 on one of the given days, so that timestamp ties are common."""
    return START + timedelta(days=rng.choice(day_offsets), hours=rng.choice([0, 23]))


def snapshots(size: int, employee_numbers: list[int], seed: int = 2) -> list[dict]:
    """Generate skewed snapshots: a third share one employee, and one is heavily duplicated."""
    rng, rows = random.Random(seed), []
    for i in range(size):
        taken_at = _random_timestamp(rng, [0, 30, 31, 58, 75])
        received_at = taken_at + timedelta(days=rng.choice([0, 0, 1, 20]))
        employee_number = AGENCY_NUMBER if i % 3 == 0 else rng.choice(employee_numbers)
        record = (
            person(rng, employee_number=employee_number)
            | (EDGE_CASE_VALUES + [{}] * size)[i]
        )
        timestamps = {
            "taken_at": None if i % 41 == 40 else taken_at,
            "received_at": received_at,
        }
        rows.append({"snapshot_id": i, **timestamps, **record})
    rows += rng.choices(rows, k=size // 10) + [rows[-1]] * (size // 2)
    rng.shuffle(rows)
    return rows


def inputs(record: dict) -> list:
    """Return a record's values in scoring schema order."""
    return [record[name] for name in SCORING_SCHEMA.names]


def csv_line(values) -> str:
    """Format values as a CSV line, quoting fields that contain a comma."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _make_export_lines() -> list[dict]:
    rng = random.Random(3)
    columns = STAFF_SCHEMA.names

    def make_line(**overrides) -> str:
        return csv_line(person(rng, **overrides).values())

    header = ",".join(columns)
    malformed_ages = [
        "41.0",
        " 41",
        "41 ",
        "+41",
        "0041",
        "forty",
        2**31,
        "-",
        "٤١",
        "1e1",
    ]
    lines_by_file = {
        "plain.csv": [header, *(make_line() for _ in range(1_200))],
        "odd values.csv": [
            "",
            "  ",
            header.upper(),
            *(make_line(**case) for case in EDGE_CASE_VALUES),
        ],
        "a+b=100%.csv": [
            "\ufeff" + header,
            *(make_line(age=age) for age in malformed_ages),
        ],
        "2025/ragged.gz": [
            header + ",extra",
            make_line()[:40],
            make_line() + ",7",
            "",
            header,
            ",,,",
            "\t",
        ],
        "_no_header.csv": [make_line(), *[make_line()] * 3, "   ", "3 rows"],
        "reordered.csv": [",".join([columns[0], *reversed(columns[1:])]), make_line()],
        "only_header.csv": [",".join(f'"{name}"' for name in columns)],
        "blank.csv": ["", " "],
    }
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    rng.shuffle(rows)
    return [{"line_id": line_id, **row} for line_id, row in enumerate(rows)]


def _make_batches(rng: random.Random) -> list[list]:
    def make_row(**overrides) -> list:
        return inputs(person(rng, **overrides))

    return [
        *([make_row() for _ in range(rng.randint(1, 4))] for _ in range(60)),
        [make_row() for _ in range(150)],
        [make_row()] * 3,
        [],
        [[]],
        [make_row(), None],
        [make_row()[:-1], make_row(age=None)],
        [make_row(), [*make_row(), 1]],
        *([make_row(), make_row(**case)] for case in EDGE_CASE_VALUES),
        *(
            [make_row(age=age, gender="Other")]
            for age in (41.0, "41", 2**31, True, " 41")
        ),
        *([make_row(age=age)] for age in ("+41", "0041", "", -(2**31))),
        [make_row(over18=1), make_row(department=7)],
    ]


def _make_requests() -> list[dict]:
    rng = random.Random(4)
    payloads = [
        json.dumps(batch, ensure_ascii=i % 2 == 0, indent=1 if i % 5 == 0 else None)
        for i, batch in enumerate(_make_batches(rng))
    ]
    valid = payloads[1]
    payloads += [
        None,
        "",
        " \t\n",
        "[ ]",
        "null",
        "{}",
        "score them",
        valid[:-9],
        valid + "x",
    ]
    payloads += [valid[1:-1], f"[{valid}]", valid.replace('"', "'"), json.dumps(valid)]
    rows = [
        {
            "request_id": request_id,
            "caller": rng.choice(["portal", "Portal", "", None]),
            "received_at": _random_timestamp(rng, [0, 10, 31, 40, 70]),
            "payload": payload,
        }
        for request_id, payload in enumerate(payloads)
    ]
    return rows + rng.choices(rows, k=30) + [rows[1]] * 60


def _make_row_batches() -> list[dict]:
    def stringify_row(row: list | None) -> list | None:
        return row and [None if value is None else str(value) for value in row]

    batches = [
        None,
        *(list(map(stringify_row, batch)) for batch in _make_batches(random.Random(5))),
    ]
    return [
        {"batch_id": batch_id, "batch_rows": batch}
        for batch_id, batch in enumerate(batches)
    ]


def random_tree(rng: random.Random, depth: int) -> Node:
    """Build a random tree on the staff features. Means are multiples of 1/1024 for exact sums."""
    mean = rng.randrange(1_025) / 1_024
    if depth == 0 or rng.random() < 0.08:
        return Node(mean)
    feature = rng.choice(
        [*STAFF_SPEC.features, *STAFF_SPEC.indexed, "over_time", "monthly_income"]
    )
    slot = STAFF_SPEC.features.index(feature)
    children = (random_tree(rng, depth - 1), random_tree(rng, depth - 1))
    if feature in CATEGORIES:
        left_codes = tuple(sorted(rng.sample(range(len(CATEGORIES[feature])), 2)))
        return Node(mean, 0.0, "category", slot, 0.0, left_codes, children)
    threshold = 0 if feature in STAFF_SPEC.code_books else person(rng)[feature]
    return Node(
        mean, 0.0, "threshold", slot, threshold + rng.choice([0.0, 0.5]), (), children
    )


def make_model_tables() -> dict[str, list[dict]]:
    """Build catalog tables: three full models saved out of ID order, then a forest-only model."""
    rng, id_counter = random.Random(6), count()
    tables = {"saved_models": [], "model_codes": [], "forest_nodes": []}
    for model_id, codes_model_id, day_offset in [
        (7, 7, 10),
        (2, 2, 40),
        (5, 5, 31),
        (9, 5, 50),
    ]:
        tables["saved_models"].append(
            {
                "model_id": model_id,
                "model_kind": "full" if model_id == codes_model_id else "bare",
                "saved_at": START + timedelta(days=day_offset),
                "codes_model_id": codes_model_id,
            }
        )
        forest = Forest(tuple(random_tree(rng, 3) for _ in range(10)))
        for node in reversed(forest.rows()):
            node_keys = {"node_id": next(id_counter), "model_id": model_id}
            tables["forest_nodes"].append(node_keys | node._asdict())
        if model_id != codes_model_id:
            continue
        vocabs = {
            name: rng.sample(values, len(values)) for name, values in CATEGORIES.items()
        }
        if model_id == 5:
            vocabs["department"][0] = "depot"
        mappings = {name: dict(zip(values, count())) for name, values in vocabs.items()}
        for name, mapping in (STAFF_SPEC.code_books | mappings).items():
            for category, code in mapping.items():
                entry = {"col_name": name, "category": category, "code": code}
                tables["model_codes"].append(
                    {"entry_id": next(id_counter), "model_id": model_id} | entry
                )
    return tables


def _make_order_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    customers = [
        {
            "c_custkey": key,
            "c_nationkey": rng.randrange(25),
            "c_acctbal": {3: None, 4: float("nan")}.get(key, rng.uniform(-999, 9_999)),
            "c_mktsegment": rng.choice(["BUILDING", "MACHINERY", "building"]),
        }
        for key in range(40)
    ]
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": rng.choice([1, rng.randrange(45), rng.randrange(45), None]),
            "o_orderstatus": rng.choice("OOPFFX"),
            "o_totalprice": rng.uniform(0, 500_000),
            "o_orderpriority": rng.choice(["1-URGENT", "2-HIGH", "5-LOW", "", None]),
        }
        for key in range(600)
    ]
    return {"customer": customers, "orders": orders}


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all standard tables with nulls, duplicates, skew, unusual text and malformed input."""
    employees = records(2_000)
    employee_numbers = [row["employee_number"] for row in employees[:120]]
    return {
        "employees": employees,
        "staff_snapshots": snapshots(500, employee_numbers),
        "employee_csv_lines": _make_export_lines(),
        "score_requests": _make_requests(),
        "row_batches": _make_row_batches(),
        **make_model_tables(),
        **_make_order_tables(),
    }


def _schema(**column_types) -> pa.Schema:
    return pa.schema(column_types.items())


_INT = pa.int32()
_LONG = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_SCHEMAS = {
    "employees": to_arrow_schema(RECORD_SCHEMA),
    "staff_snapshots": to_arrow_schema(SNAPSHOT_SCHEMA),
    "score_requests": to_arrow_schema(REQUEST_SCHEMA),
    "employee_csv_lines": _schema(
        line_id=_LONG, file_name=_TEXT, line_no=_INT, line_text=_TEXT
    ),
    "row_batches": _schema(batch_id=_LONG, batch_rows=pa.list_(pa.list_(_TEXT))),
    "saved_models": _schema(
        model_id=_LONG,
        model_kind=_TEXT,
        saved_at=pa.timestamp("us"),
        codes_model_id=_LONG,
    ),
    "model_codes": _schema(
        entry_id=_LONG, model_id=_LONG, col_name=_TEXT, category=_TEXT, code=_INT
    ),
    "forest_nodes": _schema(
        node_id=_LONG,
        model_id=_LONG,
        tree_no=_INT,
        node_no=_INT,
        split_kind=_TEXT,
        slot=_INT,
        threshold=_REAL,
        left_codes=pa.list_(_INT),
        left_no=_INT,
        right_no=_INT,
        node_mean=_REAL,
    ),
    "customer": _schema(
        c_custkey=_LONG, c_nationkey=_INT, c_acctbal=_REAL, c_mktsegment=_TEXT
    ),
    "orders": _schema(
        o_orderkey=_LONG,
        o_custkey=_LONG,
        o_orderstatus=_TEXT,
        o_totalprice=_REAL,
        o_orderpriority=_TEXT,
    ),
}


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of a standard table."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMAS[table_name]))


def write_file(table_name: str, rows: list[dict], path: Path) -> str:
    """Write rows to a single Parquet file using the schema of a standard table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, _SCHEMAS[table_name]), path)
    return str(path)


def write_tables(tables: dict[str, list[dict]], data_dir: Path) -> str:
    """Write each table as a Parquet file and return the data directory's path."""
    for name, rows in tables.items():
        write_file(name, rows, data_dir / f"{name}.parquet")
    return str(data_dir)
