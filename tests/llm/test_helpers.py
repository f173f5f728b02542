"""Tests for the operators' quantile sketches, connected components and worker helpers."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tabforest.llm import quantile_sketch
from tabforest.llm.components import connected_components
from tabforest.llm.workers import (
    WordCache,
    pack,
    slice_by_size,
    split_words,
    sum_runs,
    unpack,
)
from tabforest.sources.tables import create_local_df
from tests.duck import assert_same_rows


def test_merged_sketches_estimate_quantiles_within_one_percent(spark):
    rng = random.Random(1)
    values = [rng.lognormvariate(0, 2) for _ in range(3_000)]
    rows = [*((i % 7, value) for i, value in enumerate(values)), (0, None)]
    df = create_local_df(spark, rows, "part int, value double")
    sketches = quantile_sketch.build_sketch(df, ["part"], F.col("value"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = quantile_sketch.estimate_quantiles(sketches, [], probabilities).first()
    assert actual["count"] == len(values)
    for name, probability in probabilities.items():
        exact = sorted(values)[math.ceil(probability * len(values)) - 1]
        assert actual[name] == pytest.approx(exact, rel=0.01)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(480, 520)),
        (1, 2),
        (2, 1),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(480, 520), 480) | {1: 1, 2: 1}
    )
    assert_same_rows(actual.collect(), expected.items())


@pytest.mark.parametrize("slots, max_bytes", [(2**10, 2**20), (2, 2**20), (2**10, 1)])
def test_word_cache_handles_collisions_and_eviction(monkeypatch, slots, max_bytes):
    monkeypatch.setattr(WordCache, "_SLOTS", slots)
    cache = WordCache(lambda words: pc.utf8_upper(words).cast(pa.binary()), max_bytes)
    for texts in (["a b a", "", " c "], ["b d e f", "a"], [" "], ["f g a b"]):
        expected = [text.upper().encode().split() for text in texts]
        assert cache(split_words(pa.array(texts))).tolist() == expected


def test_word_cache_computes_each_word_once():
    computed_words = []
    cache = WordCache(
        lambda words: computed_words.extend(words.tolist()) or words.cast(pa.binary())
    )
    for texts in (["a b a"], ["b c", "a"]):
        cache(split_words(pa.array(texts)))
    assert computed_words == ["a", "b", "c"]


def test_pack_slice_and_sum_runs():
    packed = pack(np.arange(6, dtype="<u4"), np.array([0, 2, 2, 5, 6, 6]))
    values, offsets = unpack(packed[1:], np.dtype("<u4"))
    assert sum_runs(values, offsets).tolist() == [0, 9, 5, 0]
    assert slice_by_size(np.array([3, 3, 20, 0, 1]), 5) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert slice_by_size(np.array([], int), 5) == []
