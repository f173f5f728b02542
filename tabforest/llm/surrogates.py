"""Pseudonymize personal data with realistic surrogates derived from a secret key.

:mod:`~tabforest.llm.personal_data` detects names, secrets, e-mail, street and network addresses,
and phone, card, bank account and social security numbers. Surrogates preserve the kind and format
of each value, and the script and gender of names. Across the corpus:

- all mentions of an entity get the same surrogate, regardless of spelling;
- different entities get different surrogates;
- no surrogate matches a real entity in the corpus, except that known given names are permuted.
"""

import hashlib
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted
from tabforest.llm import personal_data
from tabforest.llm.columns import fingerprint, let, sanitize_text
from tabforest.llm.personal_data import NAME
from tabforest.operators import joins
from tabforest.operators.parallelism import repartition_if_small
from tabforest.operators.projections import with_pushdown_barrier
from tabforest.sources.scratch import materialize

ATTEMPTS_IN_FORMAT = 8


def replace_personal_data(
    docs: DataFrame, key: str, text_col: str = "text", length_col: str | None = None
) -> DataFrame:
    """Pseudonymize the text column, keeping all rows and columns. See :func:`with_surrogates`.

    If ``length_col`` exists, it is updated with the new length of each edited text.
    """
    row = F.col("row")
    if length_col in docs.columns:
        length = F.length(row[text_col]).cast(docs.schema[length_col].dataType)
        length = F.when(F.size("spans") > 0, length).otherwise(row[length_col])
        row = row.withField(quoted(length_col), length)
    return (
        _pseudonymize_rows(docs, key, text_col).select(row.alias("row")).select("row.*")
    )


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Pseudonymize the text column and add or replace ``spans``, which records each replacement.

    A span holds the mention's ``kind``, its zero-based ``start`` and ``length`` in the original
    text, and the ``surrogate``. Surrogates are deterministic for a given ``key`` and corpus. Anyone
    with the key can verify guessed values, and an equally sensitive digest appears in Spark's query
    plans, so secure the event logs and the scratch folder as you would the corpus.

    Texts are scanned in full. Those without mentions, including nulls, are unchanged and have no
    spans. Duplicate rows are kept and edited identically, other columns pass through regardless of
    name, and empty input gives empty output. On a collision, the entity that was assigned the
    surrogate first keeps it, with ties broken by sort order. If all ``ATTEMPTS_IN_FORMAT`` attempts
    collide, later attempts generate longer surrogates to preserve uniqueness.
    """
    row = F.col("row").withField("spans", F.col("spans"))
    return (
        _pseudonymize_rows(docs, key, text_col).select(row.alias("row")).select("row.*")
    )


def _pseudonymize_rows(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """Return each input row as a ``row`` struct with pseudonymized text, plus its ``spans``."""
    if not key:
        raise ValueError("surrogates need a key")
    extracted = _extract_mentions(docs, text_col)
    mentions = extracted.filter("kind IS NOT NULL")
    surrogates = _assign_surrogates(mentions, hashlib.sha256(key.encode()).digest())
    edits = _collect_edits(
        joins.skew_safe_join(mentions, surrogates, "entity", "count")
    )
    # Include heavily duplicated texts even if they have no edits, so the join salts their keys.
    hot_keys = extracted.filter(_is_hot_key()).select("key", "copies").distinct()
    edits = materialize(edits.join(hot_keys, ["key", "copies"], "full"))

    rows = docs.select(
        F.struct("*").alias("row"), fingerprint(sanitize_text(text_col)).alias("key")
    )
    joined = joins.skew_safe_join(
        rows, edits, "key", "copies", "left", row_size=F.size("edits")
    )
    original = F.col("row")[text_col].cast("string")
    edited = _apply_edits(F.make_valid_utf8(original), F.col("edits"))
    text = F.when(F.col("edits").isNull(), original).otherwise(edited)
    return joined.select(
        F.col("row").withField(quoted(text_col), text).alias("row"),
        F.coalesce("edits.span", F.array()).alias("spans"),
    )


def _is_hot_key() -> Column:
    return F.col("copies") > joins.ROWS_PER_SALT


def _extract_mentions(docs: DataFrame, text_col: str) -> DataFrame:
    """Return one row per mention per distinct text, with its end offsets and the text's ``key``.

    A text with a hot key always has at least one row, and may have rows with a null ``kind``.
    """
    texts = repartition_if_small(docs).select(sanitize_text(text_col).alias("text"))
    scanned = with_pushdown_barrier(
        texts, "found", let(F.col("text"), personal_data.mentions)
    )
    exploded = (
        scanned.groupBy(fingerprint(F.col("text")).alias("key"), "found")
        .agg(F.count("*").alias("copies"))
        .filter(F.isnotnull("found") | _is_hot_key())
        .select("key", "copies", F.posexplode_outer("found").alias("no", "found"))
    )
    kind = F.col("found.kind")
    mention = F.col("found.mention")
    window = Window.partitionBy("key").orderBy("no")
    with_offsets = exploded.select(
        "key",
        "copies",
        kind,
        mention,
        F.sum(F.col("found.gap_chars") + F.length(mention))
        .over(window)
        .alias("end_char"),
        F.sum(F.col("found.gap_bytes") + F.octet_length(mention))
        .over(window)
        .alias("end_byte"),
        F.struct(kind, personal_data.entity_of(kind, mention).alias("value")).alias(
            "entity"
        ),
    )
    return materialize(with_offsets.filter(F.isnotnull("kind") | _is_hot_key()))


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``, for a key of up to 64 bytes."""
    inner, outer = (
        bytes(byte ^ pad for byte in key.ljust(64, b"\0")) for pad in (0x36, 0x5C)
    )
    digest = F.unhex(F.sha2(F.concat(F.lit(inner), message.cast("binary")), 256))
    return F.sha2(F.concat(F.lit(outer), digest), 256)


def _assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """Return each ``entity`` with its mention ``count`` and a collision-free ``surrogate``."""
    kind = F.col("entity.kind")
    value = F.col("entity.value")
    attempt = F.col("attempt")
    given_names = personal_data.given_name_surrogates(key)
    given_name_map = F.str_to_map(F.lit(",".join(map(":".join, given_names.items()))))

    def generate_candidate(seed: Column) -> Column:
        pad_char = F.when(kind == NAME.name, "n").otherwise("0")
        padding = F.repeat(pad_char, attempt - ATTEMPTS_IN_FORMAT + 1)
        suffix = personal_data.scrambled(padding, F.reverse(seed))
        return F.concat(personal_data.generate_surrogate(kind, value, seed), suffix)

    def lookup_given_name(name: Column) -> Column:
        return F.when(kind == NAME.name, F.try_element_at(given_name_map, name))

    seed = hmac_sha256(key, F.concat_ws("\n", kind, value, attempt.cast("string")))
    surrogate = F.coalesce(
        "surrogate", lookup_given_name(value), let(seed, generate_candidate)
    )

    entities = found.groupBy("entity").count()
    entities = entities.withColumns(
        {"attempt": F.lit(0), "surrogate": F.lit(None).cast("string")}
    )
    for next_attempt in count(1):
        assigned = materialize(entities.withColumn("surrogate", surrogate))
        # Reserve every real value by ranking it ahead of all generated surrogates.
        combined = assigned.union(
            assigned.withColumns({"attempt": F.lit(-1), "surrogate": value})
        )
        rank = F.row_number().over(
            Window.partitionBy(kind, "surrogate").orderBy(attempt, value)
        )
        collides = (rank > 1) | lookup_given_name(F.col("surrogate")).isNotNull()
        checked = combined.withColumn(
            "lost", collides & lookup_given_name(value).isNull()
        ).filter(attempt >= 0)
        if checked.filter("lost").isEmpty():
            return assigned
        entities = checked.select(
            "entity",
            "count",
            F.when(F.col("lost"), next_attempt).otherwise(attempt).alias("attempt"),
            F.when(~F.col("lost"), F.col("surrogate")).alias("surrogate"),
        )


def _collect_edits(found: DataFrame) -> DataFrame:
    """Collect each text's ``edits`` in order, each with the byte range to replace and its span."""
    n_chars = F.length("mention")
    n_bytes = F.octet_length("mention")
    span = F.struct(
        "kind",
        (F.col("end_char") - n_chars).cast("int").alias("start"),
        n_chars.alias("length"),
        personal_data.format_surrogate(
            *map(F.col, ("kind", "surrogate", "mention"))
        ).alias("surrogate"),
    )
    first_byte = (F.col("end_byte") - n_bytes).alias("first_byte")
    edit = F.struct(first_byte, "end_byte", span.alias("span"))
    return found.groupBy("key", "copies").agg(
        F.sort_array(F.collect_list(edit)).alias("edits")
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply ``edits`` by byte offset, since slicing by character slows down as the offset grows."""

    def splice(data: Column) -> Column:
        def build_segment(edit: Column, idx: Column) -> Column:
            prev_end = F.coalesce(F.get(edits, idx - 1)["end_byte"], F.lit(0))
            gap = F.substring(data, prev_end + 1, edit["first_byte"] - prev_end)
            return F.concat(gap.cast("string"), edit["span"]["surrogate"])

        tail = F.substr(data, F.element_at(edits, -1)["end_byte"] + 1).cast("string")
        return F.concat(F.array_join(F.transform(edits, build_segment), ""), tail)

    return let(text.cast("binary"), splice)
