"""Query entry points that take ``(spark, data_dir)`` and run each operator with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeworth.llm.decontamination import mark_contaminated
from homeworth.llm.documents import text_or_empty
from homeworth.llm.exact_dedup import mark_exact_duplicates
from homeworth.llm.html_extraction import extract_main_text
from homeworth.llm.jaccard_join import Similarity, jaccard_join
from homeworth.llm.mixing import mix_sources, repeating_weights
from homeworth.llm.pii import detect_pii
from homeworth.llm.pii_patterns import RULE_BASED_KINDS
from homeworth.llm.quality import MIN_QUALITY_SCORE, train_quality_classifier
from homeworth.llm.sharding import (
    SlotMapStore,
    add_shard_row_number,
    plan_shards,
    record_bytes,
)
from homeworth.llm.tables import read_corpus_table
from homeworth.runtime.scratch import materialise, scratch_path

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using a Jaccard threshold of 0.9 on 3-word shingles."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(documents, Similarity(shingle_words=3, percent=90)).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. Labels for 20% of the ids are held out for evaluation."""
    documents, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    classifier = train_quality_classifier(documents, labels.where(~held_out))
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), classifier.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, marking the latest (largest id) as the one to keep."""
    return mark_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep="largest"
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains text from a benchmark item."""
    return mark_contaminated(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and a position (``slot``) within it.

    Identical texts are co-located unless they would exceed the target shard size.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    text = text_or_empty()
    metadata_cols = {
        "size": record_bytes(),
        "text_crc32": F.crc32(text.cast("binary")),
        "text_hash": F.xxhash64(text),
    }
    records = materialise(
        documents.withColumns(metadata_cols).select("doc_id", *metadata_cols)
    )
    store = SlotMapStore(spark, scratch_path(spark, "slot-map"))
    store.save(plan_shards(records, SHARDS, key="text_hash", size=F.col("size")))
    return add_shard_row_number(store.load().assign(records), "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents"),
        repeating_weights(SOURCE_WEIGHTS),
    ).usage()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise PII per document: counts by kind and a digest of the ``certain`` spans, plus a list of all spans."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("pii", lambda span: span.certain)
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, RULE_BASED_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )
