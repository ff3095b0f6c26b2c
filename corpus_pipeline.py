"""Build a sharded training mix from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output is
materialised to shared storage for the next stage to read. Run as a script, the module writes the shards to a directory.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from homeworth.llm.decontamination import drop_contaminated
from homeworth.llm.jaccard_join import drop_near_duplicates
from homeworth.llm.mixing import mix_sources, repeating_weights
from homeworth.llm.quality import train_quality_classifier
from homeworth.llm.queries import SHARDS, SOURCE_WEIGHTS
from homeworth.llm.sharding import SlotMapStore, plan_shards, write_shards
from homeworth.llm.tables import read_corpus_table
from homeworth.runtime.scratch import materialise, scratch_path
from homeworth.session import build_session
from homeworth.sources.files import Location


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return train_quality_classifier(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).keep_good(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Documents are not split; each appears zero to three times."""
    return mix_sources(docs, repeating_weights(SOURCE_WEIGHTS)).whole_documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``virtual_slot`` and a ``shard``, balancing the shards by size in bytes."""
    store = SlotMapStore(spark, scratch_path(spark, "slot-map"))
    store.save(plan_shards(docs, SHARDS))
    return store.load().assign(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a sharded training mix."
    )
    parser.add_argument(
        "data_dir",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "shards_path", help="a new folder, which gets a subfolder per shard"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if Location(spark, args.shards_path).exists():
        parser.error(f"{args.shards_path} exists already")
    write_shards(run(spark, args.data_dir), args.shards_path)


if __name__ == "__main__":
    main()
