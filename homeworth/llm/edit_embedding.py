"""Locality-sensitive hashing (LSH) for edit distance: the CGK embedding followed by coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string. Each step outputs the byte at
the pointer, and a random bit determined by the step and the byte decides whether the pointer advances. Two walks that
diverge at an edit tend to resynchronise, so strings a few edits apart have embeddings that agree in many coordinates.
Each LSH key is a hash of a few sampled coordinates.
"""

from collections.abc import Iterator

import numpy as np

from homeworth.llm.text_arrays import Ragged

KEYS_PER_WALK = 8

_WINDOW_BATCH_SIZE = 4096
_FILTER_BITS_PER_KEY = 5


class RandomWalkEmbedding:
    """A random embedding of ``width``-byte windows that produces several keys of ``coordinates`` coordinates each.

    The embedding is never materialised. Two lookup tables, indexed by step and byte, hold the step at which the pointer
    advances and the contribution of the intervening steps to the keys, so a walk costs two lookups per byte.
    """

    def __init__(self, width: int, coordinates: int, seed: int):
        rng = np.random.default_rng([seed, width])
        n_steps = 2 * width
        self.moves = rng.random((n_steps, 256)) < 0.5
        # Sample one coordinate per segment of the walk, since adjacent coordinates often hold the same byte.
        bounds = np.linspace(0, n_steps, min(coordinates, n_steps) + 1).astype(int)
        self.sampled = rng.integers(
            bounds[:-1], bounds[1:], (KEYS_PER_WALK, len(bounds) - 1)
        )
        self.codes = rng.integers(0, 2**32, (*self.sampled.shape, 256), np.uint32)

        next_step = np.where(self.moves, np.arange(1, n_steps + 1)[:, None], n_steps)
        next_step = np.minimum.accumulate(
            np.vstack([next_step, np.full(256, n_steps)])[::-1]
        )[::-1]
        step_codes = np.zeros((n_steps + 1, 256, KEYS_PER_WALK), np.uint32)
        step_codes[self.sampled + 1, :, np.arange(KEYS_PER_WALK)[:, None]] = self.codes
        prefix_sums = step_codes.cumsum(axis=0, dtype=np.uint32)
        self._next_row = (next_step * 256).ravel()
        self._added = (prefix_sums[next_step, np.arange(256)] - prefix_sums).reshape(
            -1, KEYS_PER_WALK
        )

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of LSH keys for each column of ``windows``."""
        row_offset, table_idx = np.zeros((2, windows.shape[1]), np.intp)
        keys, increments = np.zeros((2, windows.shape[1], KEYS_PER_WALK), np.uint32)
        for byte in windows:
            np.add(row_offset, byte, out=table_idx)
            self._next_row.take(table_idx, out=row_offset, mode="wrap")
            keys += self._added.take(table_idx, axis=0, out=increments, mode="wrap")
        return keys


def iter_window_batches(
    texts: Ragged, width: int, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of sliding windows as (text indices, offsets within each text, one column of bytes per window)."""
    counts = np.maximum((texts.sizes - width) // stride + 1, 0)
    text_indices = np.repeat(np.arange(len(counts)), counts)
    starts = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    ) * stride
    for i in range(0, len(text_indices), _WINDOW_BATCH_SIZE):
        batch_indices = text_indices[i : i + _WINDOW_BATCH_SIZE]
        batch_starts = starts[i : i + _WINDOW_BATCH_SIZE]
        rows = np.lib.stride_tricks.sliding_window_view(texts.values, width)[
            texts.offsets[batch_indices] + batch_starts
        ]
        yield batch_indices, batch_starts, np.ascontiguousarray(rows.T)


class WindowIndex:
    """An inverted index from LSH key to item for a single walk, covering the windows at every offset of each item."""

    def __init__(self, items: Ragged, width: int, coordinates: int, seed: int):
        self._walk = RandomWalkEmbedding(width, coordinates, seed)
        entries = [
            (
                self._walk.keys(batch).astype(np.int64) << 31 | item_indices[:, None]
            ).ravel()
            for item_indices, _, batch in iter_window_batches(items, width, 1)
        ]
        entries = np.sort(np.concatenate(entries))
        entries = entries[np.diff(entries, prepend=-1) > 0]
        self._keys = (entries >> 31).astype(np.uint32)
        self._items = (entries & (2**31 - 1)).astype(np.int32)
        self._shift = np.uint32(
            max(32 - len(entries).bit_length() - _FILTER_BITS_PER_KEY, 8)
        )
        self._filter = np.zeros(1 << (32 - int(self._shift)), bool)
        self._filter[self._keys >> self._shift] = True

    def hits(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the window and item indices of every key collision between the batch and the indexed items."""
        keys = self._walk.keys(batch).ravel()
        candidates = np.flatnonzero(self._filter.take(keys >> self._shift, mode="wrap"))
        starts = np.searchsorted(self._keys, keys[candidates])
        is_match = self._keys.take(starts, mode="clip") == keys[candidates]
        matched = candidates[is_match]
        starts = starts[is_match]
        counts = np.searchsorted(self._keys, keys[matched], side="right") - starts
        entry_indices = np.arange(counts.sum()) + np.repeat(
            starts - (np.cumsum(counts) - counts), counts
        )
        return np.repeat(matched // KEYS_PER_WALK, counts), self._items[entry_indices]
