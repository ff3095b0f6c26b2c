"""Block-level mixing of data sources to target weights, using only Spark built-in functions.

1. Compute a target word count for each source from its weight and the maximum number of epochs.
2. Concatenate each source's documents in pseudorandom order and split them into blocks of a fixed number of words.
3. Sample how many slots of each output shard go to each source.
4. Map each source's slots to block indexes with a pseudorandom permutation that changes every epoch.
5. Join slots to blocks on the block index.

All randomness comes from hashing ids with the seed, so results are deterministic regardless of input partitioning.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homeworth.llm.documents import beside, deduplicate_by_id, text_or_empty
from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import materialise

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_ROUNDS = 24

# Maps the ``source`` column to a weight. Evaluated on a DataFrame with one row per source.
WeightFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class MixOptions:
    """``share`` is the size of the mix relative to the corpus; no source is read more than ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.share < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                f"The share must not be negative, and the counts must be positive: {self}"
            )


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up sources by name. Unlisted sources are excluded from the mix."""

    def get_weight(source: Column) -> Column:
        cases = [
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))

    return get_weight


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``pattern``, with sources in code point order and null last."""

    def get_weight(source: Column) -> Column:
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.array(*[F.lit(float(weight)) for weight in pattern])[
            source_index % len(pattern)
        ]

    return get_weight


@dataclass(frozen=True)
class Mix:
    """Result of :func:`mix_sources`.

    ``pieces`` has one row per document slice in a sampled block: ``shard``, ``slot``, ``epoch``, ``doc_id``, ``size``,
    ``first_word`` (zero-based offset in the document), ``n_words`` and ``block_offset``.
    """

    documents: DataFrame
    layout: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken`` including repeats."""
        sampled_words = self.pieces.groupBy("doc_id").agg(
            F.sum("n_words").alias("taken")
        )
        usage = self.layout.join(sampled_words, "doc_id", "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self) -> DataFrame:
        """Return the mix as unchanged input rows, emitting a document once each time its middle word was sampled."""
        middle_offset = F.floor(F.col("size") / 2) - F.col("first_word")
        copy_counts = (
            self.pieces.where((middle_offset >= 0) & (middle_offset < F.col("n_words")))
            .groupBy("doc_id")
            .count()
        )
        sampled = beside(self.documents, materialise(copy_counts), "inner")
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "count"))).select(
            "row.*"
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block: ``shard``, ``slot``, ``source`` and ``words``."""
        positions = F.collect_list(
            F.struct("shard", "slot", "block_offset", "first_word", "n_words")
        ).alias("places")
        positions_by_doc = self.pieces.groupBy("doc_id").agg(positions)
        texts = self.documents.select("doc_id", "source", "text").join(
            positions_by_doc, "doc_id"
        )
        tokenised = texts.select(
            "source",
            "places",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        )
        word_slice = F.slice(
            "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
        ).alias("words")
        slices = tokenised.select("source", "words", F.inline("places")).withColumn(
            "words", word_slice
        )
        sorted_slices = F.sort_array(F.collect_list(F.struct("block_offset", "words")))
        return slices.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_slices["words"]).alias("words")
        )


def mix_sources(
    documents: DataFrame, weights: WeightFunction, options: MixOptions = MixOptions()
) -> Mix:
    """Sample each ``source`` up to its target, rounded to whole words.

    Documents first pass through :func:`deduplicate_by_id`. A null source is treated as a regular source. Null or blank
    texts have no words and are never sampled; long texts span multiple blocks. Only the last block of an epoch and the
    last block sampled from a source can be partial. Other columns are ignored, and empty input gives an empty mix.
    """
    documents = deduplicate_by_id(documents)
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    sizes = materialise(documents.select("doc_id", "source", word_count.alias("size")))
    sources = materialise(_with_quotas(_with_targets(sizes, weights, options), options))
    layout = materialise(_assign_word_offsets(sizes, sources, options.seed))
    sampled_blocks = _assign_blocks_to_slots(
        materialise(_assign_sources_to_slots(sources, options)), sources, options
    )
    return Mix(
        documents, layout, _join_blocks(layout, sampled_blocks, options.block_words)
    )


def permute_index(index: Column, count: Column, *key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``range(count)`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and works for any count.
    """

    def swap_or_not(value: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(round_number, *key), count) - value, count)
        return F.when(
            F.xxhash64(F.greatest(value, partner), round_number, *key) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _exclusive_cumsum(value: Column | str, window) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _with_targets(
    sizes: DataFrame, weights: WeightFunction, options: MixOptions
) -> DataFrame:
    """Return one row per source with its ``target`` word count, allocated by weighted water-filling.

    Sources reach their cap in ascending order of cap / weight. For each source, assume all earlier ones are capped and
    divide the remaining words by the remaining weight. The highest such level is the one where redistribution ends.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = sources.withColumn(
        "weight", F.greatest(weights(F.col("source")), F.lit(0.0))
    )
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(weight > 0, F.col("source_size") * options.max_epochs).otherwise(0)
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_first(), "source"
    )
    remaining_words = F.sum("source_size").over(
        global_window
    ) * options.share - _exclusive_cumsum(cap, saturation_window)
    remaining_weight = F.sum(weight).over(global_window) - _exclusive_cumsum(
        weight, saturation_window
    )
    levels = sources.withColumn(
        "level", F.coalesce(F.try_divide(remaining_words, remaining_weight), F.lit(0.0))
    )
    return levels.withColumn(
        "target", F.least(cap, weight * F.max("level").over(global_window))
    ).drop("level")


def _with_quotas(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Assign source ids and compute the number of words (``quota``) and blocks (``draws``) to sample from each."""

    def count_blocks(word_count: Column) -> Column:
        return _div(word_count + (options.block_words - 1), options.block_words)

    size = F.greatest("source_size", F.lit(1))
    quota = F.round("target").cast("bigint")
    draw_count = _div(quota, size) * count_blocks(size) + count_blocks(quota % size)
    source_window = Window.orderBy(F.asc_nulls_last("source"))
    return sources.withColumns(
        {
            "source_id": F.row_number().over(source_window),
            "quota": quota,
            "blocks": count_blocks(size),
            "draws": draw_count,
            "first_ticket": _exclusive_cumsum(draw_count, source_window),
            "tickets": F.sum(draw_count).over(Window.partitionBy()),
        }
    )


def _assign_word_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset (``start``) within its source.

    The cumulative sum over a source of n documents is split into about sqrt(n) hash buckets (``lane``), so no task
    processes more than about sqrt(n) of its rows.
    """
    join_key = F.struct("source").alias("name")
    source_stats = sources.select(
        join_key,
        "source_id",
        "source_size",
        "target",
        F.ceil(F.sqrt("documents")).alias("lanes"),
    )
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    bucketed = lookup_join(
        sizes.select("*", join_key), source_stats, ["name"], "inner"
    ).withColumn("lane", F.pmod(sort_key, F.col("lanes")))
    bucket_sizes = bucketed.groupBy("source_id", "lane").agg(
        F.sum("size").alias("words")
    )
    bucket_start = _exclusive_cumsum(
        "words", Window.partitionBy("source_id").orderBy("lane")
    )
    offset_in_bucket = _exclusive_cumsum(
        "size", Window.partitionBy("source_id", "lane").orderBy(sort_key, "doc_id")
    )
    with_offsets = bucketed.join(
        bucket_sizes.select("source_id", "lane", bucket_start.alias("lane_start")),
        ["source_id", "lane"],
    )
    start = (F.col("lane_start") + offset_in_bucket).alias("start")
    return with_offsets.select(
        "doc_id", "source", "source_id", "size", "source_size", "target", start
    )


def _assign_sources_to_slots(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Assign a ``source_id`` to every ``slot`` of every ``shard``.

    Each source gets one global index (ticket) per block it supplies, and a single permutation maps all indexes to
    slots. Per-shard counts are therefore multinomial, conditioned on the totals meeting the targets. Independent
    sampling would miss small targets by a wide margin.
    """
    shard_size = options.blocks_per_shard
    batch_start = F.explode(
        F.sequence(F.lit(0), F.col("draws") - 1, F.lit(shard_size))
    ).alias("bundle")
    batches = sources.where(F.col("draws") > 0).select(
        "source_id", "draws", "first_ticket", "tickets", batch_start
    )
    draw_index = F.explode(
        F.sequence("bundle", F.least(F.col("bundle") + shard_size, "draws") - 1)
    ).alias("number")
    num_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    position = permute_index(
        F.col("first_ticket") + F.col("number"), F.col("tickets"), F.lit(options.seed)
    )
    assignments = (
        batches.repartition(num_partitions, "source_id", "bundle")
        .select("*", draw_index)
        .withColumn("place", position)
    )
    shard = _div(F.col("place"), shard_size)
    slot = F.col("place") % shard_size
    return assignments.select("source_id", shard.alias("shard"), slot.alias("slot"))


def _assign_blocks_to_slots(
    slots: DataFrame, sources: DataFrame, options: MixOptions
) -> DataFrame:
    """Assign each slot a ``block`` and the maximum number of words to take from it (``room``).

    A shard's offset into a source is the cumulative slot count of the preceding shards, so a source is exhausted before
    any of its blocks repeats. A trailing partial block is excluded from the permutation and comes last in each epoch.
    """
    slot_counts = slots.groupBy("source_id", "shard").count()
    shard_offset = _exclusive_cumsum(
        "count", Window.partitionBy("source_id").orderBy("shard")
    )
    index_in_shard = (
        F.row_number().over(Window.partitionBy("source_id", "shard").orderBy("slot"))
        - 1
    )
    source_stats = sources.select(
        "source_id", "source", "source_size", "quota", "blocks"
    )
    offsets = lookup_join(
        slot_counts.select("source_id", "shard", shard_offset.alias("earlier")),
        source_stats,
        ["source_id"],
        "inner",
    )
    indexed_slots = slots.join(offsets, ["source_id", "shard"]).withColumn(
        "draw", F.col("earlier") + index_in_shard
    )

    epoch = _div(F.col("draw"), F.col("blocks"))
    index = F.col("draw") % F.col("blocks")
    full_blocks = _div(F.col("source_size"), options.block_words)
    permuted_index = permute_index(
        index, full_blocks, F.col("source"), epoch, F.lit(options.seed)
    )
    block = F.when(index < full_blocks, permuted_index).otherwise(index)
    consumed_words = epoch * F.col("source_size") + index * options.block_words
    max_words = F.least(F.col("quota") - consumed_words, F.lit(options.block_words))
    return indexed_slots.select(
        "shard",
        "slot",
        "source_id",
        epoch.alias("epoch"),
        block.alias("block"),
        max_words.alias("room"),
    )


def _join_blocks(
    layout: DataFrame, sampled_blocks: DataFrame, block_words: int
) -> DataFrame:
    doc_start = F.col("start")
    doc_end = F.col("start") + F.col("size")
    block_index = F.explode(
        F.sequence(_div(doc_start, block_words), _div(doc_end - 1, block_words))
    ).alias("block")
    doc_blocks = layout.where(F.col("size") > 0).select(
        "doc_id", "source_id", "start", "size", block_index
    )
    block_start = F.col("block") * block_words
    slice_start = F.greatest(doc_start, block_start)
    slice_end = F.least(doc_end, block_start + F.col("room"))
    slice_cols = {
        "first_word": slice_start - doc_start,
        "n_words": slice_end - slice_start,
        "block_offset": slice_start - block_start,
    }
    pieces = (
        doc_blocks.join(sampled_blocks, ["source_id", "block"])
        .where(slice_end > slice_start)
        .withColumns(slice_cols)
    )
    return pieces.select("shard", "slot", "epoch", "doc_id", "size", *slice_cols)
