"""Unoptimized, row-at-a-time reference implementations of the library's logic."""

import hashlib
import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from statistics import fmean

from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabforest.presets import STAFF_SPEC
from tabforest.trees import Forest, Node


def label(row: dict) -> int | None:
    return STAFF_SPEC.target_codes.get(row["attrition"])


def is_complete(row: dict) -> bool:
    is_encodable = all(
        row[name] in codes for name, codes in STAFF_SPEC.code_books.items()
    )
    return is_encodable and all(row[name] is not None for name in STAFF_SPEC.features)


def usable(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if is_complete(row) and label(row) is not None]


def bucket(key: int) -> int:
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 10_000


def filter_by_bucket_range(rows: Iterable[dict], start: int, end: int) -> list[dict]:
    return [row for row in rows if start <= bucket(row["employee_number"]) < end]


def fit_codes(rows: Sequence[dict]) -> dict[str, dict[str, int]]:
    """Return the fixed ordinal encodings together with the vocabularies fitted on ``rows``."""
    codes = dict(STAFF_SPEC.code_books)
    for name in STAFF_SPEC.indexed:
        counts = Counter(row[name] for row in rows)
        ranked = sorted((-count, value) for value, count in counts.items())
        codes[name] = {value: index for index, (_, value) in enumerate(ranked)}
    return codes


def vector(row: dict, codes: Mapping[str, Mapping[str, int]]) -> list[float] | None:
    """Return the row's feature vector, or ``None`` if it cannot be scored."""
    features = [
        codes[name].get(row[name]) if name in codes else row[name]
        for name in STAFF_SPEC.features
    ]
    return None if None in features else features


def scorable(
    rows: Iterable[dict], codes: Mapping[str, Mapping[str, int]]
) -> list[dict]:
    return [row for row in rows if vector(row, codes)]


def predict_tree(node: Node, features: Sequence[float]) -> float:
    while node.children:
        value = features[node.slot]
        goes_left = (
            value in node.left_codes
            if node.kind == "category"
            else value <= node.threshold
        )
        node = node.children[0 if goes_left else 1]
    return node.mean


def score(forest: Forest, features: Sequence[float] | None) -> float | None:
    return features and fmean(predict_tree(tree, features) for tree in forest.trees)


def rmse(pairs: Iterable[tuple[float, float]]) -> float:
    return math.sqrt(fmean((prediction - actual) ** 2 for prediction, actual in pairs))


def isotonic_regression(groups: Sequence[Sequence[int]]) -> list[float]:
    """Fit a non-decreasing least-squares value per group by pooling adjacent violators (PAVA)."""
    pools: list[tuple[list[int], int]] = []
    for group in groups:
        labels, num_groups = list(group), 1
        while pools and fmean(pools[-1][0]) >= fmean(labels):
            prev_labels, prev_num_groups = pools.pop()
            labels, num_groups = prev_labels + labels, prev_num_groups + num_groups
        pools.append((labels, num_groups))
    return [
        mean for labels, num_groups in pools for mean in [fmean(labels)] * num_groups
    ]


def holdout(train_rows: Sequence[dict], valid_rows: Sequence[dict]) -> dict:
    """Compute the holdout validation metrics that do not depend on the forest."""
    scored = scorable(valid_rows, fit_codes(train_rows))
    mean = fmean(map(label, train_rows))
    return {
        "train_rows": len(train_rows),
        "valid_rows": len(valid_rows),
        "scored_rows": len(scored),
        "baseline_rmse": rmse((mean, label(row)) for row in scored),
    }


def parse_payload(payload: str | None) -> list | None:
    """Parse a strict JSON array. Return ``[]`` for null or blank input and ``None`` if invalid."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    if not (payload or "").strip(" \t\r\n"):
        return []
    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def _matches_type(value: object, column: StructField) -> bool:
    if value is None or isinstance(column.dataType, StringType):
        return True
    limit = 2**63 if isinstance(column.dataType, LongType) else 2**31
    return type(value) is int and -limit <= value < limit


def get_payload_error(payload: str | None, schema: StructType) -> str | None:
    """Return the payload's validation error, or ``None`` if it is well formed."""
    rows = parse_payload(payload)
    if not rows:
        return "unreadable" if rows is None else "empty"
    if not all(isinstance(row, list) and len(row) == len(schema) for row in rows):
        return "shape"
    return None if all(all(map(_matches_type, row, schema)) for row in rows) else "type"
