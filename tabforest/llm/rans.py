"""Static range asymmetric numeral system (rANS) codec for token ids (Duda 2013; Giesen 2014).

The id at index ``i`` of a block goes to lane ``i % lanes``. Each lane has a 64-bit state, and all
lanes share one stream of 32-bit words, so advancing every lane takes a few vectorized operations.
The block layout is little-endian:

- header: ``rANS``, the CRC-32 of the frequency table, id count, lane count and steps per span;
- one checkpoint per span: the offset of its first word, the CRC-32 of its ids and all lane states;
- the encoded words;
- the CRC-32 of all preceding bytes.
"""

import struct
import zlib
from collections.abc import Mapping

import numpy as np

from tabforest.llm.workers import TOKEN_ID_DTYPE, sizes_to_offsets

SCALE_BITS = 20
MAX_LANES = 2048
SPAN_STEPS = 256

_STATE_LOWER_BOUND = 2**31
_HEADER_FORMAT = "<4sIQII"
_MAGIC = b"rANS"
_WORD_DTYPE = np.dtype("<u4")


def scaled_frequencies(counts: Mapping[int, int]) -> list[int]:
    """Return frequencies indexed by id that sum to 2**SCALE_BITS. Observed ids get at least 1."""
    if not counts:
        return []
    total = sum(counts.values())
    free_slots = 2**SCALE_BITS - len(counts)
    if free_slots < 0:
        raise ValueError(
            f"a frequency table holds at most {2**SCALE_BITS} distinct ids"
        )
    frequencies = [0] * (max(counts) + 1)
    for token, count in counts.items():
        frequencies[token] = 1 + count * free_slots // total
    frequencies[frequencies.index(max(frequencies))] += 2**SCALE_BITS - sum(frequencies)
    return frequencies


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u4"), ("crc", "<u4"), ("states", "<i8", (lanes,))])


class BlockCodec:
    """Encodes and decodes independent blocks with a shared table of scaled frequencies."""

    def __init__(self, frequencies: list[int]) -> None:
        self._frequency = np.array(frequencies, np.int64)
        self._first_slot = sizes_to_offsets(frequencies)[:-1]
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self._id_of_slot = np.repeat(ids, frequencies)
        self._table_crc = zlib.crc32(self._frequency.astype(_WORD_DTYPE))

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode a non-empty array of ids as a block. Every id must have a nonzero frequency."""
        lanes = min(MAX_LANES, len(ids) // SPAN_STEPS + 1)
        steps = np.pad(ids, (0, -len(ids) % lanes), "edge").reshape(-1, lanes)
        checkpoints = np.zeros(-(-len(steps) // SPAN_STEPS), _checkpoint_dtype(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND)
        words = []
        # rANS is last-in, first-out, so encode the ids in reverse order.
        for step in reversed(range(len(steps))):
            step_ids = steps[step].astype(np.intp)
            if not (frequency := self._frequency.take(step_ids)).all():
                raise ValueError("an id is missing from the frequency table")
            renorm_lanes = np.flatnonzero(states >> (63 - SCALE_BITS) >= frequency)
            words.append(
                (renorm_states := states.take(renorm_lanes)).astype(_WORD_DTYPE)
            )
            states[renorm_lanes] = renorm_states >> 32
            states += states // frequency * (2**SCALE_BITS - frequency)
            states += self._first_slot.take(step_ids)
            if step % SPAN_STEPS == 0:
                span = np.asarray(
                    ids[step * lanes : (step + SPAN_STEPS) * lanes], TOKEN_ID_DTYPE
                )
                checkpoints[step // SPAN_STEPS] = (0, zlib.crc32(span), states)
        words.reverse()
        checkpoints["word"] = sizes_to_offsets([len(chunk) for chunk in words])[
            :-1:SPAN_STEPS
        ]
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._table_crc, len(ids), lanes, SPAN_STEPS
        )
        body = header + checkpoints.tobytes() + np.concatenate(words).tobytes()
        return body + zlib.crc32(body).to_bytes(4, "little")

    def decode(
        self, block: bytes, first: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Decode the ids at positions ``[first, end)``, starting from the nearest checkpoint."""
        body = memoryview(block)[:-4]
        if zlib.crc32(body) != int.from_bytes(block[-4:], "little"):
            raise ValueError("a block of token ids fails its checksum")
        magic, table_crc, count, lanes, span_steps = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if (magic, table_crc) != (_MAGIC, self._table_crc):
            raise ValueError(
                "a block of token ids was not written with this frequency table"
            )
        span_size = lanes * span_steps
        offset = struct.calcsize(_HEADER_FORMAT)
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-count // span_size), offset
        )
        words = np.frombuffer(body, _WORD_DTYPE, offset=offset + checkpoints.nbytes)

        end = count if end is None else min(end, count)
        decoded_spans = [np.empty(0, TOKEN_ID_DTYPE)]
        for start in range(first - first % span_size, end, span_size):
            checkpoint = checkpoints[start // span_size]
            span = self._decode_span(checkpoint, words, min(span_size, count - start))
            decoded_spans.append(span[max(first - start, 0) : end - start])
        return np.concatenate(decoded_spans)

    def _decode_span(
        self, checkpoint: np.void, words: np.ndarray, count: int
    ) -> np.ndarray:
        states = checkpoint["states"]
        offset = int(checkpoint["word"])
        steps = np.empty((-(-count // len(states)), len(states)), TOKEN_ID_DTYPE)
        for step in steps:
            slots = states & (2**SCALE_BITS - 1)
            step[:] = ids = self._id_of_slot.take(slots).astype(np.intp)
            states = self._frequency.take(ids) * (states >> SCALE_BITS)
            states += slots - self._first_slot.take(ids)
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            states[renorm_lanes] = (
                states.take(renorm_lanes) << 32
                | words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        ids = steps.ravel()[:count]
        if zlib.crc32(ids) != checkpoint["crc"]:
            raise ValueError("decoded token ids fail their checksum")
        return ids
