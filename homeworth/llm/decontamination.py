"""Benchmark decontamination: detect exact and lightly edited copies of benchmark items in documents.

Items are bucketed into size classes, and each class scans the documents with its own window width: the largest power
of two that is at most two thirds of the item length, or less if such a window would contain too many edits. Document
windows use a stride of half the width and items are indexed at every offset, so at least one window always falls
inside a quoted item and exact matches are never missed. Windows are embedded and hashed as described in
:mod:`edit_embedding`, with as many repetitions as the target recall requires. Each hash collision is verified by
computing the exact edit distance between the whole item and the text around the window.
"""

import math
import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeworth.llm.documents import deduplicate_by_id, exclude_ids
from homeworth.llm.edit_distance import edit_distance, pieces
from homeworth.llm.edit_embedding import WindowIndex, iter_window_batches
from homeworth.llm.text_arrays import Ragged, normalised, map_text_chunks, utf8_bytes
from homeworth.runtime.scratch import materialise

# Embedding distortion grows with each edit in a window, so these limits cap the window width for long items.
MAX_WINDOW_BYTES = 128
MAX_WINDOW_EDITS = 11
MAX_WALKS = 64

# Keys are sized so that an unrelated window collides with probability about 2**-bits, using the first value that
# reaches the target recall. If an item's unedited segments can be short enough to occur anywhere, every collision
# costs an exact distance computation, so the stricter (longer) keys are tried first.
_SELECTIVITY_BITS = (13, 6)
_STRICT_SELECTIVITY_BITS = (27, 20)
_SELECTIVE_PIECE_BYTES = 8
_RECALL_TRIALS = 400

_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


@dataclass(frozen=True)
class SearchOptions:
    """Match threshold and recall settings for the benchmark search.

    A document substring matches an item if, after both are :func:`normalised`, their byte-level edit distance is at
    most ``edit_percent`` of the item length. Hashing is repeated until it reaches ``target_recall`` on synthetic copies
    with that many random edits; recall is higher for closer copies. Items shorter than ``min_item_bytes`` would match
    by chance, so they are skipped and a warning reports their count. Each task holds about ``part_bytes`` of items at
    a time; a larger benchmark is split into shards of that size, with one pass per shard.
    """

    edit_percent: int = 20
    target_recall: float = 0.95
    min_item_bytes: int = 24
    part_bytes: int = 1 << 19

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50
            and 0 < self.target_recall <= 1
            and self.min_item_bytes >= 3
        ):
            raise ValueError(
                f"The limits are under 50 percent of edits, a recall up to 1 and items of 3 bytes: {self}"
            )

    def max_edits(self, item: bytes) -> int:
        return len(item) * self.edit_percent // 100

    def window_width(self, item: bytes) -> int:
        max_width = min(
            2 * len(item) // 3,
            MAX_WINDOW_BYTES,
            100 * MAX_WINDOW_EDITS // max(self.edit_percent, 1),
        )
        return 1 << (max_width.bit_length() - 1)


class SizeClass(NamedTuple):
    """The indices of the items that share a window width, with their calibrated LSH parameters."""

    width: int
    members: np.ndarray
    coordinates: int
    walks: int
    recall: float


def find_quotations(
    documents: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``edits`` for each document row and each item found anywhere in its text.

    Null text is treated as empty in both inputs, null ids are passed through, and duplicate items count once. Other
    columns are ignored. If either input is empty, the result is empty. Documents are not shuffled.
    """
    cleaned = benchmark.select(
        F.col("item_id").cast("bigint"),
        map_text_chunks(normalised, "string").alias("text"),
    )
    deduped = materialise(cleaned.distinct())
    is_long_enough = F.octet_length("text") >= options.min_item_bytes
    if n_short := deduped.where(~is_long_enough).count():
        warnings.warn(
            f"Benchmark items under {options.min_item_bytes} bytes are not sought: {n_short}",
            stacklevel=2,
        )
    items = deduped.where(is_long_enough)
    n_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / options.part_bytes
    )

    def search_shard(shard: int) -> DataFrame:
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        ).collect()
        finder = QuotationFinder(
            [(row.item_id, row.text.encode()) for row in rows], options
        )
        matches = map_text_chunks(
            finder.find, "array<struct<item_id: bigint, edits: int>>"
        )
        return documents.select("doc_id", matches.alias("matches")).select(
            "doc_id", F.inline("matches")
        )

    return reduce(
        DataFrame.union, (materialise(search_shard(shard)) for shard in range(n_shards))
    )


def mark_contaminated(
    documents: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return ``contaminated``, ``n_items`` matched, ``closest_item`` and its ``edits`` for each document.

    Documents first go through :func:`deduplicate_by_id`. Ties for the closest item are broken by the smallest id.
    """
    documents = deduplicate_by_id(documents)
    closest = F.min(F.struct("edits", "item_id"))
    matches_by_doc = find_quotations(documents, benchmark, options).groupBy("doc_id")
    summary = matches_by_doc.agg(
        F.count("*").alias("n_items"),
        closest.item_id.alias("closest_item"),
        closest.edits.alias("edits"),
    )
    marked = (
        documents.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna({"n_items": 0})
    )
    return marked.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "closest_item",
        "edits",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Apply :func:`deduplicate_by_id` and drop documents that match any benchmark item, preserving all columns."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, find_quotations(documents, benchmark, options))


class QuotationFinder:
    """Searches texts for normalised benchmark items. Serialised without its indexes, which each task builds once."""

    def __init__(
        self, items: Sequence[tuple[int | None, bytes]], options: SearchOptions
    ):
        items = sorted(items, key=lambda item: item[1])
        self._ids = [item[0] for item in items]
        self._texts = [item[1] for item in items]
        self._options = options
        widths = np.array([options.window_width(text) for text in self._texts])
        self.classes = [
            self._calibrated(int(width), np.flatnonzero(widths == width))
            for width in np.unique(widths)
        ]

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the matching items for each text, with the minimum edit distance of each."""
        content = utf8_bytes(normalised(texts))
        data = content.values.tobytes()
        offsets = content.offsets.tolist()
        min_edits = {}
        for text_idx, item_idx, section in set(self._candidates(content)):
            if min_edits.get((text_idx, item_idx)) == 0:
                continue
            item_len = len(self._texts[item_idx])
            max_edits = self._options.max_edits(self._texts[item_idx])
            start = offsets[text_idx] + max((section - 1) * item_len - max_edits, 0)
            end = min(
                offsets[text_idx] + (section + 2) * item_len + max_edits,
                offsets[text_idx + 1],
            )
            if (
                edits := self._edits(item_idx, data[start:end], max_edits)
            ) <= max_edits:
                min_edits[text_idx, item_idx] = min(
                    edits, min_edits.get((text_idx, item_idx), edits)
                )
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), edits in sorted(min_edits.items()):
            matches[text_idx].append((self._ids[item_idx], edits))
        return pa.array(matches, _MATCHES_TYPE)

    @cached_property
    def _indexes(self) -> list[list[WindowIndex]]:
        return [
            [
                WindowIndex(self._content(sc.members), sc.width, sc.coordinates, seed)
                for seed in range(sc.walks)
            ]
            for sc in self.classes
        ]

    @cached_property
    def _pieces(self) -> list[list[bytes]]:
        return [pieces(text, self._options.max_edits(text) + 1) for text in self._texts]

    def _content(self, members: np.ndarray) -> Ragged:
        return utf8_bytes(
            pa.array([self._texts[member] for member in members], pa.binary())
        )

    def _candidates(self, content: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, section) per collision; the section is the window offset in item lengths."""
        for size_class, indexes in zip(self.classes, self._indexes):
            item_lens = self._content(size_class.members).sizes
            for text_indices, starts, batch in iter_window_batches(
                content, size_class.width, size_class.width // 2
            ):
                for window, member in (index.hits(batch) for index in indexes):
                    columns = (
                        text_indices[window],
                        size_class.members[member],
                        starts[window] // item_lens[member],
                    )
                    yield from zip(*(column.tolist() for column in columns))

    def _edits(self, item_idx: int, context: bytes, max_edits: int) -> int:
        """Return the exact edit distance if it is at most ``max_edits``, otherwise some larger value.

        Pigeonhole prefilter: any match leaves at least one of the item's ``max_edits + 1`` segments unedited.
        """
        if not any(map(context.__contains__, self._pieces[item_idx])):
            return max_edits + 1
        return (
            0
            if self._texts[item_idx] in context
            else edit_distance(self._texts[item_idx], context, anywhere=True)
        )

    def _calibrated(self, width: int, members: np.ndarray) -> SizeClass:
        """Size the keys from the items' byte entropy, then add walks until recall on edited copies meets the target."""
        content = self._content(members)
        rng = np.random.default_rng(width)
        bits_per_byte = max(
            -math.log2(
                np.square(np.bincount(content.values) / len(content.values)).sum()
            ),
            1,
        )
        window_bits = math.log2((content.sizes - width + 1).sum())
        strict_bits = (
            _STRICT_SELECTIVITY_BITS
            if self._options.edit_percent * _SELECTIVE_PIECE_BYTES > 100
            else ()
        )

        sample = rng.permutation(members)[:_RECALL_TRIALS]
        sources = np.arange(_RECALL_TRIALS) % len(sample)
        copies = [
            self._edited_copy(self._texts[sample[source]], width, rng)
            for source in sources
        ]
        trial_batches = list(
            iter_window_batches(utf8_bytes(pa.array(copies)), width, width // 2)
        )
        for bits in (*strict_bits, *_SELECTIVITY_BITS):
            coordinates = math.ceil((window_bits + bits) / bits_per_byte)
            found = np.zeros(len(copies), bool)
            for seed in range(MAX_WALKS):
                index = WindowIndex(self._content(sample), width, coordinates, seed)
                for copy_indices, _, batch in trial_batches:
                    window, item_idx = index.hits(batch)
                    found[
                        copy_indices[window][item_idx == sources[copy_indices[window]]]
                    ] = True
                if found.mean() >= self._options.target_recall:
                    return SizeClass(
                        width, members, coordinates, seed + 1, float(found.mean())
                    )
        raise ValueError(
            f"{MAX_WALKS} walks reach a recall of only {found.mean():.2f} with {self._options}"
        )

    def _edited_copy(self, item: bytes, width: int, rng: np.random.Generator) -> bytes:
        """Apply the maximum allowed number of random edits to the item, then pad it so its offset is random."""
        alphabet = np.frombuffer(item, np.uint8)
        edited = bytearray(item)
        for edit_type in rng.integers(3, size=self._options.max_edits(item)):
            pos = rng.integers(len(edited))
            edited[pos : pos + (edit_type > 0)] = alphabet[
                rng.integers(len(item))
            ].tobytes() * int(edit_type < 2)
        prefix, suffix = (
            rng.choice(alphabet, count).tobytes()
            for count in (rng.integers(width), width)
        )
        return prefix + edited + suffix
