"""Vectorised tokenisation, shingling and normalisation of text batches, using Arrow and NumPy within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Texts are processed in chunks of about this size to bound task memory. A text is never split across chunks.
CHUNK_BYTES = 1 << 19

SPACE = ord(" ")

# By default Spark sends 64 MB Arrow batches and holds several copies of each outside the executor heap.
_BATCH_SETTING = ("spark.sql.execution.arrow.maxBytesPerBatch", 8 * CHUNK_BYTES)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS_AS_SPACES = bytes(
    code if code > 127 or chr(code).isalnum() else SPACE for code in range(256)
)


class Ragged(NamedTuple):
    """A ragged array with one row per text. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def where(self, keep: np.ndarray) -> "Ragged":
        dropped = np.flatnonzero(~keep)
        return Ragged(
            self.values[keep], self.offsets - np.searchsorted(dropped, self.offsets)
        )

    def sorted(self) -> "Ragged":
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        return Ragged(values, self.offsets)

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        starts = np.ones(len(self.values) + 1, bool)
        starts[1:-1] = self.values[1:] != self.values[:-1]
        starts[self.offsets] = True
        return starts[:-1]

    def distinct(self) -> "Ragged":
        ordered = self.sorted()
        return ordered.where(ordered.run_starts())

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to chunks of a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD.

    Also sets a low Arrow batch byte limit on the session, unless a limit is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING[0], None) is None:
        conf.set(*_BATCH_SETTING)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # Marked nondeterministic so the optimiser does not duplicate the UDF call in every filter on its result.
    udf = F.arrow_udf(apply, return_type).asNondeterministic()
    return udf(F.make_valid_utf8(F.coalesce(text, F.lit(""))))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES)) + 1
    for start, end in pairwise([0, *split_points.tolist(), len(texts)]):
        yield texts.slice(start, end - start)


def utf8_bytes(texts: pa.Array) -> Ragged:
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(text_bytes: Ragged) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(text_bytes.offsets.astype(np.int32)),
        pa.py_buffer(text_bytes.values),
    ]
    return pa.Array.from_buffers(pa.string(), len(text_bytes.offsets) - 1, buffers)


def normalised(texts: pa.Array) -> pa.Array:
    """Lower-case the texts, collapse runs of non-alphanumeric ASCII characters to one space, and trim the ends."""
    lowered = utf8_bytes(pc.utf8_lower(texts))
    values = np.frombuffer(
        lowered.values.tobytes().translate(_SEPARATORS_AS_SPACES), np.uint8
    )
    keep = values != SPACE
    keep[1:] |= keep[:-1].copy()
    return pc.ascii_trim(
        to_string_array(Ragged(values, lowered.offsets).where(keep)), " "
    )


def split_words(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Split on ASCII whitespace and return the hash and byte length of each word."""
    data = utf8_bytes(texts)
    return hash_byte_runs(
        data, (data.values != SPACE) & ((data.values < 9) | (data.values > 13))
    )


def hash_byte_runs(text_bytes: Ragged, mask: np.ndarray) -> tuple[Ragged, Ragged]:
    """Return the 64-bit hash and length of each contiguous run of bytes selected by ``mask`` within a text."""
    in_run = np.concatenate([[False], mask, [False]])
    continues_run = in_run[1:] & in_run[:-1]
    continues_run[text_bytes.offsets] = False
    starts = np.flatnonzero(in_run[1:] > continues_run)
    lengths = np.flatnonzero(in_run[:-1] > continues_run) - starts

    # Hash each run in 8-byte blocks, mixing each block with the number of bytes remaining in the run.
    padded = np.concatenate([text_bytes.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(text_bytes.values), "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return scramble(
            scramble(uint64_view[positions] << 8 * (8 - np.minimum(remaining, 8)))
            + remaining
        )

    hashes = hash_blocks(starts, lengths)
    long_runs = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_runs] - 1) // 8
    run_idx = np.repeat(long_runs, extra_blocks)
    block_offsets = 8 * (
        np.arange(1, len(run_idx) + 1)
        - np.repeat(np.cumsum(extra_blocks) - extra_blocks, extra_blocks)
    )
    np.add.at(
        hashes,
        run_idx,
        hash_blocks(starts[run_idx] + block_offsets, lengths[run_idx] - block_offsets),
    )
    offsets = np.searchsorted(starts, text_bytes.offsets)
    return Ragged(hashes, offsets), Ragged(lengths, offsets)


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    values = values ^ (values >> 32)
    for shift in (32, 29):
        values *= _HASH_MULTIPLIER
        values ^= values >> shift
    return values


def hash_shingles(
    words: Ragged, width: int, mix: Callable[[np.ndarray], np.ndarray] = scramble
) -> Ragged:
    """Hash each shingle of ``width`` consecutive words. A shorter text yields one hash, or none if it has no words.

    Word values are added one at a time, applying ``mix`` after each addition.
    """
    num_words = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.sizes) - np.arange(num_words)
    padded = np.concatenate(
        [words.values.astype(np.uint64), np.zeros(width, np.uint64)]
    )
    hashes = np.zeros(num_words, np.uint64)
    for step in range(width):
        hashes = mix(hashes + padded[step : step + num_words] * (remaining > step))
    keep = np.append(remaining >= width, True)
    keep[words.offsets] = True
    return Ragged(hashes, words.offsets).where(keep[:-1])
