"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.sources.tables import create_local_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh wh".split(),
    "de": "en er ch ge ei sch ung ver be ü ö ß keit lich tz".split(),
    "es": "os as ción ñ que ar ra do ta ll rr ez ó í mente".split(),
    "ru": "ст но то на ен ов ни ра во ко ро ал пр ли ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "x",
    "  leading,   inner  and trailing  ",
    "It's DON'T we'll I'M o'clock ''s",
    "<|endoftext|>in<|startoftext|> <|ENDOFTEXT|> <|endoftext| <s> <0x41>",
    "cafe\u0301 \u0301 İstanbul ΟΔΟΣ ǅ ﬁn ß \u212b",
    "no\u00a0break\u2003em\u3000wide\u0085next\u2028line\x1cfile\u200bzero\ufeff",
    "\x00nul \x7f \ue000 \U0010ffff ▁mark▁▁",
    "漢字かな交じり文한국어 😀👍🏽 👩‍👩‍👧 ١٢٣ ½ 12345.67",
    "</w> a</w>b !!!???... ----====",
    "a" * 301 + " " + "ab" * 200 + " " + "thetherethen" * 40,
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row key node count counts group copies links found edits spans kept score start part tie "
    "bucket value entity code n_tokens token_ids host rule _salt a.b"
).split()


def generate_text(n_words: int, seed: object, lang: str = "en") -> str:
    """Generate random words from a language's syllables, 12 words per line."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, n_words, 12)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with edge-case, normal and very long texts.

    Includes duplicate rows, a null ID and an ID shared by different texts.
    """
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(40, i, lang) for i, lang in enumerate(SYLLABLES)),
    ]
    rows = list(enumerate([*texts, generate_text(20_000, "long")], start=-3))
    return [*rows, rows[5], rows[5], (None, "no id"), (2, "a shared id")]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, filling omitted trailing fields with null."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_COLUMNS
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal column names, each set to its own name."""
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def ids_of(packed: bytes) -> list[int]:
    """Unpack little-endian uint32 token IDs into a list."""
    return np.frombuffer(packed, "<u4").tolist()


def passes_luhn(number: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
