"""Tests for entropy-coded blocks and the token files that store them."""

import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabforest.llm import rans
from tabforest.llm.queries import END_ID, WORD_TOKENIZER
from tabforest.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.duck import assert_same_rows
from tests.llm import made_up


def make_skewed_ids(count: int) -> np.ndarray:
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype("<u4")


def build_codec(ids: np.ndarray) -> rans.BlockCodec:
    return rans.BlockCodec(rans.scaled_frequencies(Counter(ids.tolist())))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return [
        *((900 - i, made_up.generate_text(i, i)) for i in range(150)),
        *made_up.make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "corpus"
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = made_up.with_clashing_columns(made_up.documents(session, rows))
    write_token_files(docs, str(path), WORD_TOKENIZER, END_ID, block_tokens=1_500)
    assert len(list(path.glob("*.parquet"))) > 1
    return path


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 70_001, 600_000])
def test_blocks_decode_fully_and_from_checkpoints(count):
    ids = make_skewed_ids(count)
    codec = build_codec(ids)
    block = codec.encode(ids)
    half = count // 2
    for start, end in [
        (0, None),
        (half, count),
        (count - 1, count + 9),
        (0, 0),
        (half // 2, half),
    ]:
        assert codec.decode(block, start, end).tolist() == ids[start:end].tolist()


def test_block_size_is_close_to_entropy_bound():
    ids = make_skewed_ids(2**20)
    counts = np.unique_counts(ids).counts
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert entropy_bytes < len(build_codec(ids).encode(ids)) < 1.06 * entropy_bytes


def test_single_repeated_id_needs_no_payload():
    ids = np.full(5_000, 7, "<u4")
    block = build_codec(ids).encode(ids)
    assert len(block) < 250 and build_codec(ids).decode(block).tolist() == ids.tolist()


def test_detects_corruption_and_frequency_table_mismatch():
    ids = make_skewed_ids(5_000)
    codec = build_codec(ids)
    block = codec.encode(ids)
    # These blocks are deliberately corrupted; the second has a recomputed, valid checksum.
    body = block[:1_000] + bytes([block[1_000] ^ 1]) + block[1_001:-4]
    for corrupted in (
        body + block[-4:],
        body + zlib.crc32(body).to_bytes(4, "little"),
        block[:-9],
    ):
        with pytest.raises(ValueError):
            codec.decode(corrupted)
    with pytest.raises(ValueError, match="frequency table"):
        build_codec(ids[:100]).decode(block)


def test_files_round_trip_all_documents_in_order(spark, folder, rows, library_ids):
    actual = read_token_files(spark, str(folder)).orderBy("start").collect()
    assert_same_rows(
        [(row.doc_id, made_up.ids_of(row.token_ids)) for row in actual],
        [(doc_id, library_ids(text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]


def test_range_read_matches_slice_of_full_stream(spark, folder):
    def collect_token_ids(df) -> list[int]:
        return made_up.ids_of(
            b"".join(row.token_ids for row in df.orderBy("start").collect())
        )

    all_ids = collect_token_ids(read_token_files(spark, str(folder)))
    start, end = 30_001, len(all_ids) - 777
    assert (
        collect_token_ids(read_token_range(spark, str(folder), start, end))
        == all_ids[start:end]
    )


def test_files_can_be_read_without_spark(folder, rows, library_ids):
    codec = rans.BlockCodec(json.loads((folder / "_frequencies.json").read_text()))
    blocks = (
        pq.read_table(folder).sort_by("start")["block"].cast(pa.binary()).to_pylist()
    )
    last_ids = library_ids(rows[0][1])
    assert codec.decode(blocks[-1])[-len(last_ids) :].tolist() == last_ids


def test_empty_input_existing_output_and_incomplete_output(spark, tmp_path):
    docs = made_up.documents(spark, [])
    path = str(tmp_path / "corpus")
    write_token_files(docs, path, WORD_TOKENIZER, END_ID)
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, WORD_TOKENIZER, END_ID)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
