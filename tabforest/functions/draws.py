"""Random draws made by hashing a key.

They depend on neither partitioning nor row order, so a retried task or a later run draws the same.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.functions.sql_text import double, quoted

BUCKETS = 10_000

# P(k) of the Poisson distribution with mean 1, as far as a double can tell it from zero.
POISSON_WEIGHTS = tuple(math.exp(-1) / math.factorial(k) for k in range(18))


def key_bucket(key: str, seed: int) -> Column:
    """A bucket below ``BUCKETS`` from the MD5 of ``<seed>:<key>``; null for a null key.

    MD5 is used because every database has it, so others can tell which rows were held out.
    """
    digest = f"md5(concat('{seed:d}:', CAST({quoted(key)} AS STRING)))"
    return F.expr(
        f"CAST(CAST(conv(substr({digest}, 1, 8), 16, 10) AS BIGINT) % {BUCKETS} AS INT)"
    )


def uniform_sql(*parts: object) -> str:
    """SQL for a number spread evenly over [0, 1), from a hash of the SQL expressions ``parts``."""
    return f"(shiftrightunsigned(xxhash64({', '.join(map(str, parts))}), 11) / {double(2**53)})"


def weighted_choice_sql(
    uniform: str, values: Sequence[str], weights: Sequence[float]
) -> str:
    """SQL that picks one of ``values`` in proportion to its weight, given a draw from [0, 1)."""
    total = sum(weights)
    cases = "".join(
        f"WHEN {uniform} < {double(bound / total)} THEN {value} "
        for value, bound in zip(values[:-1], accumulate(weights))
    )
    return f"CASE {cases}ELSE {values[-1]} END" if cases else values[-1]
