"""Exact Jaccard similarity self-join of documents on their word shingles, using a token-group matrix.

A token is the 64-bit hash of a shingle. The matrix follows Li, Yu and Koudas, "LES3" (2021).

1. Partition similar documents into groups, each with a leader that matches all of its members.
2. Store the union of each group's tokens in the matrix, a sparse table of (token, group) rows.
3. Compute an upper bound on each document's overlap with every group, first from its rarest tokens and then from all
   of them. The bound holds because a document cannot share more tokens with a member than with the union.
4. Verify member by member only the groups whose upper bound reaches the threshold.

Before steps 1 and 2, a prefix filter prunes documents that overlap too little with the rest of the corpus combined, so
most tokens are never shuffled. Hashing only affects which groups form; every pruning step is exact. A group is already
connected, so its members are never compared pairwise, and the cost is linear in the number of duplicates of a text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeworth.llm.components import find_component_roots
from homeworth.llm.documents import deduplicate_by_id, exclude_ids
from homeworth.llm.skew import hide_partitioning, with_group_aggregates
from homeworth.llm.text_arrays import (
    Ragged,
    map_text_chunks,
    hash_shingles,
    split_words,
)
from homeworth.operators.joins import lookup_join
from homeworth.runtime.scratch import materialise

# Approximate number of tokens per block. Groups are stored and verified block by block.
BLOCK_TOKENS = 32_768

# Tokens are split into classes by hash. Documents share a bucket if their smallest hashes agree in any one class.
_BUCKET_CLASSES = 8
_TOKENS_PER_BUCKET = 2

# Extra prefix length, as a percentage of the set size, beyond the number of tokens that a matching set may lack.
_PREFIX_MARGIN = 12


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``percent`` between sets of ``shingle_words``-word shingles.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    yields a single shingle of all its words. A null or blank text has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"A shingle has a word or more, and the percentage is from 1 to 100: {self}"
            )

    def tokens(self) -> Column:
        """Return a text's distinct tokens in a global order: long shingles first, as they tend to be rare."""
        width = self.shingle_words

        def tokenise(texts: pa.Array) -> pa.Array:
            words, lengths = split_words(pc.ascii_lower(texts))
            hashes, offsets = hash_shingles(words, width)
            length_rank = 127 - np.minimum(
                hash_shingles(lengths, width, mix=np.asarray).values, 127
            )
            return (
                Ragged((length_rank << 56 | hashes >> 8).view(np.int64), offsets)
                .distinct()
                .to_arrow()
            )

        return map_text_chunks(tokenise, "array<bigint>")

    def overlap_needed(self, size: Column, other_size: Column) -> Column:
        """Return the minimum number of tokens that sets of these sizes must share to match."""
        return _ceil_fraction(
            size.cast("bigint") + other_size, self.percent, 100 + self.percent
        )

    def smallest_partner(self, size: Column) -> Column:
        return _ceil_fraction(size, self.percent)

    def prefix(self, tokens: Column) -> Column:
        size = F.size(tokens)
        return F.slice(
            tokens,
            1,
            (
                size
                - self.smallest_partner(size)
                + _ceil_fraction(size, _PREFIX_MARGIN)
            ).cast("int"),
        )

    def prefix_overlap_needed(self, size: Column) -> Column:
        """Return the minimum prefix overlap of a match.

        The first tokens that two matching sets share fall in both prefixes, up to the smaller of the two margins.
        """
        return _ceil_fraction(self.smallest_partner(size), _PREFIX_MARGIN)

    def links(self, tokens: Column, other_tokens: Column) -> Column:
        return F.size(F.array_intersect(tokens, other_tokens)) >= self.overlap_needed(
            F.size(tokens), F.size(other_tokens)
        )


@dataclass(frozen=True)
class JaccardJoin:
    """Result of the similarity join, stored as groups and the edges between them.

    ``sizes`` has the ``doc_id`` and ``n_shingles`` of every document. ``membership`` maps each document to its
    ``group``, which is either its own id or the id of a matching document. ``group_links`` has a ``group`` and
    ``other`` row for each pair of groups with at least one match between their members.
    """

    sizes: DataFrame
    membership: DataFrame
    group_links: DataFrame

    def duplicates(self) -> DataFrame:
        """Return ``doc_id`` and ``component_id`` for each document whose connected component has a smaller id."""
        return find_component_roots(self.membership.union(self.group_links)).toDF(
            "doc_id", "component_id"
        )

    def components(self) -> DataFrame:
        """Return each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component."""
        labelled = self.sizes.join(self.duplicates(), "doc_id", "left")
        return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def jaccard_join(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> JaccardJoin:
    """Self-join documents on the similarity of their full texts, after :func:`deduplicate_by_id`.

    Other columns are ignored. Empty input gives an empty result.
    """
    texts = deduplicate_by_id(documents).select("doc_id", "text")
    profiles = materialise(_build_profiles(texts, similarity))
    token_sets = materialise(_select_candidate_sets(texts, profiles, similarity))
    groups = materialise(_form_groups(token_sets, similarity))
    members = materialise(
        _select_cross_group_candidates(token_sets, groups, similarity)
    )
    matrix = materialise(_build_token_group_matrix(members))
    pairs = materialise(_find_candidate_group_pairs(members, matrix, similarity))
    with_groups = profiles.join(
        groups.withColumnRenamed("doc_id", "original"), "original", "left"
    )
    membership = with_groups.select(
        "doc_id", F.coalesce("group", "original").alias("group")
    )
    return JaccardJoin(
        profiles.select("doc_id", "n_shingles"),
        membership,
        _verify_group_pairs(pairs, members, similarity),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Apply :func:`deduplicate_by_id`, then keep the full row with the smallest id in each connected component."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, jaccard_join(documents, similarity).duplicates())


def _ceil_fraction(count: Column, numerator: int, denominator: int = 100) -> Column:
    """Return ``count * numerator / denominator``, rounded up."""
    return F.call_function(
        "div", count.cast("bigint") * numerator + (denominator - 1), F.lit(denominator)
    )


def _build_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's shingle count and its ``original``, the smallest id with the same token set.

    For originals, also count the prefix tokens that are unique to the set (``private``) and those that occur in other
    prefixes (``shared``).
    """
    tokens = F.col("tokens")
    token_sets = texts.select("doc_id", similarity.tokens().alias("tokens")).select(
        "doc_id",
        F.size(tokens).cast("bigint").alias("n_shingles"),
        F.array(F.xxhash64(tokens), F.xxhash64(F.lit(0), tokens)).alias("digest"),
        similarity.prefix(tokens).alias("prefix"),
    )
    postings = token_sets.select(
        "doc_id", F.col("digest")[0].alias("holder"), F.explode("prefix").alias("token")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("doc_id").alias("doc_id"), _is_constant("holder").alias("is_private")
    )
    private_counts = (
        token_stats.where("is_private")
        .groupBy("doc_id")
        .agg(F.count("*").alias("private"))
    )

    # Give each empty set a unique digest, because empty sets must not match anything, including each other.
    digest = (
        F.when(F.col("n_shingles") > 0, F.col("digest"))
        .otherwise(F.array("doc_id"))
        .alias("digest")
    )
    sizes = materialise(
        token_sets.select(
            "doc_id", "n_shingles", digest, F.size("prefix").alias("prefix_size")
        )
    )
    profiles = with_group_aggregates(
        sizes, "digest", F.min("doc_id").alias("original")
    ).join(private_counts, "doc_id", "left")
    shared_count = (F.col("prefix_size") - F.col("private")).alias("shared")
    return profiles.fillna({"private": 0}).select(
        "doc_id", "n_shingles", "original", "private", shared_count
    )


def _is_constant(name: str) -> Column:
    return F.min(name) == F.max(name)


def _select_candidate_sets(
    texts: DataFrame, profiles: DataFrame, similarity: Similarity
) -> DataFrame:
    size = F.col("n_shingles")
    is_original = F.col("doc_id") == F.col("original")
    candidates = profiles.where(
        is_original
        & (size > 0)
        & (F.col("shared") >= similarity.prefix_overlap_needed(size))
    )
    candidate_texts = lookup_join(
        texts,
        candidates.select("doc_id", "private"),
        ["doc_id"],
        "inner",
        spread_by=["doc_id"],
    )
    return candidate_texts.select(
        "doc_id", "private", similarity.tokens().alias("tokens")
    )


def _form_groups(token_sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Assign each document to the best-ranked matching leader of its buckets, or to its own group if none matches.

    A bucket's leader is the document with the fewest private tokens, as the others most likely derive from it.
    """

    def get_min_hashes(class_index: int) -> Column:
        class_hashes = F.filter(
            "hashes", lambda value: F.pmod(value, F.lit(_BUCKET_CLASSES)) == class_index
        )
        return F.slice(class_hashes, 1, _TOKENS_PER_BUCKET)

    rank = F.struct("private", "doc_id", F.size("tokens").alias("size")).alias("rank")
    hashes = F.sort_array(F.transform("tokens", lambda token: F.xxhash64(token))).alias(
        "hashes"
    )
    signatures = F.filter(
        F.array(*map(get_min_hashes, range(_BUCKET_CLASSES))),
        lambda signature: F.size(signature) > 0,
    )
    entries = token_sets.select("doc_id", rank, hashes).select(
        "doc_id", "rank", F.explode(signatures).alias("hashes")
    )
    buckets = materialise(
        entries.select("doc_id", "rank", F.xxhash64("hashes").alias("bucket"))
    )

    with_leaders = with_group_aggregates(
        buckets, "bucket", F.min("rank").alias("leader")
    )
    size_cols = ("rank.size", "leader.size")
    length_filter = F.least(*size_cols) >= similarity.smallest_partner(
        F.greatest(*size_cols)
    )
    candidates = with_leaders.where((F.col("rank") != F.col("leader")) & length_filter)
    candidate_pairs = (
        candidates.select("doc_id", "leader", F.col("leader.doc_id").alias("group"))
        .distinct()
        .join(token_sets.select("doc_id", "tokens"), "doc_id")
        .join(
            token_sets.select("doc_id", "tokens").toDF("group", "leader_tokens"),
            "group",
        )
    )
    matches = candidate_pairs.where(
        similarity.links(F.col("tokens"), F.col("leader_tokens"))
    )
    eligible_leaders = matches.select("doc_id", "leader").union(
        token_sets.select("doc_id", rank)
    )
    return eligible_leaders.groupBy("doc_id").agg(
        F.min("leader")["doc_id"].alias("group")
    )


def _select_cross_group_candidates(
    token_sets: DataFrame, groups: DataFrame, similarity: Similarity
) -> DataFrame:
    """Reapply the prefix filter, counting only tokens that are shared with other groups."""
    prefixes = token_sets.select(
        "doc_id",
        F.size("tokens").alias("size"),
        similarity.prefix(F.col("tokens")).alias("prefix"),
    )
    postings = prefixes.join(groups, "doc_id").select(
        "doc_id", "size", "group", F.explode("prefix").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(_is_constant("group").alias("is_private"))
        .where("NOT is_private")
    )
    shared_counts = (
        postings.join(hide_partitioning(shared_tokens), "token")
        .groupBy("doc_id", "size", "group")
        .count()
    )
    candidates = shared_counts.where(
        F.col("count") >= similarity.prefix_overlap_needed(F.col("size"))
    )
    return token_sets.join(candidates, "doc_id").select(
        "doc_id", "size", "group", "tokens"
    )


def _build_token_group_matrix(members: DataFrame) -> DataFrame:
    """Return one row per token and group, with the minimum and maximum size of the members containing the token."""
    postings = members.select("group", "size", F.explode("tokens").alias("token"))
    return postings.groupBy("token", "group").agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )


def _find_candidate_group_pairs(
    members: DataFrame, matrix: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the group pairs that pass the rare-token bound, with the one with fewer tokens as the query ``group``.

    Treat the smaller of two matching sets as the query. If it needs an overlap of k, and s of its tokens occur in other
    groups, then a union containing none of the s - k + 1 rarest of those cannot reach k. Frequent tokens, such as those
    of a widely quoted passage, are therefore only probed when a document has few other tokens.
    """
    shared_tokens = materialise(
        matrix.groupBy("token").count().where(F.col("count") > 1)
    )
    postings = members.select(
        "doc_id", "size", "group", F.explode("tokens").alias("token")
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("tokens")
    queries = (
        postings.join(shared_tokens, "token")
        .groupBy("doc_id", "size", "group")
        .agg(tokens_by_frequency)
    )
    probe_count = (
        F.size("tokens") - similarity.overlap_needed(F.col("size"), F.col("size")) + 1
    ).cast("int")
    probes = _build_token_group_matrix(
        queries.withColumn(
            "tokens", F.slice("tokens", 1, F.greatest(probe_count, F.lit(0)))
        )
    )

    hits = probes.alias("query").join(matrix.alias("union"), "token")
    is_large_enough = F.col("union.largest") >= F.col("query.smallest")
    length_filter = is_large_enough & (
        similarity.smallest_partner(F.col("union.smallest")) <= F.col("query.largest")
    )
    group_ids = F.col("query.group"), F.col("union.group")
    pairs = hits.where((group_ids[0] != group_ids[1]) & length_filter).select(
        F.least(*group_ids).alias("a"), F.greatest(*group_ids).alias("b")
    )

    group_sizes = hide_partitioning(
        members.groupBy("group").agg(F.struct(F.sum("size").alias("tokens"), "group"))
    )
    sized_pairs = (
        pairs.distinct()
        .join(group_sizes.toDF("a", "weight_a"), "a")
        .join(group_sizes.toDF("b", "weight_b"), "b")
    )
    smaller = F.least("weight_a", "weight_b")
    larger = F.greatest("weight_a", "weight_b")
    block_count = F.ceil(larger.tokens / BLOCK_TOKENS)
    return sized_pairs.select(
        smaller.group.alias("group"),
        larger.group.alias("other"),
        block_count.alias("blocks"),
    )


def _verify_group_pairs(
    pairs: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the candidate group pairs that have at least one match between their members.

    Each query is compared with a block's token union first, and with its members only if that overlap is large enough.
    One match confirms a pair, so the remaining blocks of a large group are checked only if the first has no match.
    """
    blocks = materialise(
        members.withColumnRenamed("group", "other")
        .join(hide_partitioning(pairs.select("other", "blocks").distinct()), "other")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
        .repartition("other", "block")
        .groupBy("other", "block")
        .agg(F.collect_list("tokens").alias("sets"), F.min("size").alias("smallest"))
        .withColumn("union", F.array_distinct(F.flatten("sets")))
    )
    size, tokens = F.col("size"), F.col("tokens")
    min_overlap = similarity.overlap_needed(
        size, F.greatest("smallest", similarity.smallest_partner(size))
    )
    passes_union_bound = F.size(F.array_intersect("union", tokens)) >= min_overlap
    has_match = F.when(
        passes_union_bound,
        F.exists("sets", lambda member: similarity.links(member, tokens)),
    )

    def find_matching_pairs(candidate_pairs: DataFrame, block: Column) -> DataFrame:
        queries = candidate_pairs.join(members, "group").withColumn("block", block)
        matches = queries.join(blocks, ["other", "block"]).where(has_match)
        return hide_partitioning(matches.select("group", "other")).distinct()

    verified_pairs = materialise(find_matching_pairs(pairs, F.lit(0)))
    remaining_pairs = pairs.where(F.col("blocks") > 1).join(
        verified_pairs, ["group", "other"], "left_anti"
    )
    return verified_pairs.union(
        find_matching_pairs(
            remaining_pairs, F.explode(F.sequence(F.lit(1), F.col("blocks") - 1))
        )
    )
