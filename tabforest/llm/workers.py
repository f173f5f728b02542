"""Python worker utilities for Arrow batch slicing, word splitting and per-worker caching."""

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

SLICE_BYTES = 2**21

# Token ids are serialized as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    folder = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(folder, path).read_bytes()


class WorkerSingleton:
    """Lazily builds an object once per Python worker and reuses it across a job's tasks.

    The arguments are broadcast, so they must not grow with the corpus.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Return consecutive slices, each with a total size of at most ``limit`` plus one item."""
    bins = sizes_to_offsets(sizes)[:-1] // limit
    edges = [*np.flatnonzero(np.diff(bins, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(edges)]


def split_batches(
    batches: Iterable[pa.RecordBatch], col_name: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds a few megabytes of the column ``col_name``."""
    for batch in batches:
        for chunk in slice_by_size(byte_lengths(batch[col_name])):
            yield batch[chunk]


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each segment of ``values`` between consecutive offsets into one binary value."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and segment offsets. This is the zero-copy inverse of :func:`pack`."""
    _, offsets, data = (packed := packed.cast(pa.binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(packed) + 1, 4 * packed.offset
    ).astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = byte_lengths(parts.values) > 0
    offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    return pa.ListArray.from_arrays(offsets, parts.values.filter(is_word))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


class _BinaryStore:
    """Append-only store of binary values in buffers that grow in place. Row 0 is empty."""

    def __init__(self) -> None:
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + 4 * len(self._offsets)

    def add(self, values: pa.Array) -> np.ndarray:
        """Append values and return their row indices."""
        data, offsets = unpack(values, np.uint8)
        rows = len(self._offsets) - 1 + np.arange(len(values))
        self._offsets.frombytes(
            (len(self._data) + offsets[1:]).astype(np.int32).tobytes()
        )
        self._data += data.data
        return rows

    def take(self, rows: np.ndarray) -> pa.BinaryArray:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self._offsets) - 1, buffers).take(
            rows
        )


class WordCache:
    """Memoizes a function that maps words to binary values.

    Most words in a corpus are repeats. Entries are stored in flat buffers indexed by a
    direct-mapped hash table, using a fraction of a dict's memory. The cache is cleared once it
    exceeds ``max_bytes``. Hits are verified by comparing the words, so results are exact. Words
    must be non-empty.
    """

    _SLOTS = 2**23

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 2**26
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._row_of_slot = np.zeros(self._SLOTS, np.int32)
        self._words, self._values = _BinaryStore(), _BinaryStore()

    def __call__(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Replace each word in the lists with its value, computing it on a cache miss."""
        if self._words.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        pa.default_memory_pool().release_unused()
        encoded = word_lists.values.dictionary_encode()
        slots = hash_words(encoded.dictionary) % self._SLOTS
        rows = self._row_of_slot[slots]
        is_miss = pc.not_equal(
            self._words.take(rows), encoded.dictionary.cast(pa.binary())
        )
        if len(misses := pc.indices_nonzero(is_miss).to_numpy()):
            words = encoded.dictionary.take(misses)
            self._values.add(self._compute(words))
            rows[misses] = self._row_of_slot[slots[misses]] = self._words.add(words)
        values = self._values.take(rows).take(encoded.indices)
        return pa.ListArray.from_arrays(word_lists.offsets, values)


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each segment between consecutive offsets. Empty segments sum to zero."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums
