"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables ``documents``, ``labels`` and
``benchmark``. The first stage drops null and empty texts and the second drops duplicates, but every stage accepts
such rows, as documented by its operator. Extra columns pass through, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES DESTINATION
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tablesync.llm.decontamination import drop_contaminated
from tablesync.llm.mixing import fit_mixture
from tablesync.llm.quality import drop_low_quality
from tablesync.llm.queries import (
    DOMAIN_WEIGHTS,
    SHARD_BYTES,
    train_domain_classifier,
    read_table,
)
from tablesync.llm.sharding import assign_shards, write_shards
from tablesync.llm.simhash import drop_near_duplicates
from tablesync.runtime.scratch import create_scratch_folder, scratch_scope
from tablesync.runtime.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or anomalous."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented domains and upsample underrepresented ones, preserving the total token count."""
    return fit_mixture(
        docs, train_domain_classifier(spark, sf_dir), DOMAIN_WEIGHTS
    ).resample(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column with each row's shard assignment."""
    return assign_shards(docs, SHARD_BYTES).documents


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared storage for the next stage to read.

    A stage's scratch files and materialized input are deleted as soon as its own output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_dir = None
    for name, stage in STAGES:
        previous_dir = stage_dir
        stage_dir = create_scratch_folder(spark, name)
        path = (stage_dir / "documents").path
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        if previous_dir:
            previous_dir.remove()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "destination", help="a new folder, which gets one Parquet file for each shard"
    )
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.destination)


if __name__ == "__main__":
    main()
