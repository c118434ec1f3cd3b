"""Predefined corpus queries with the signature ``(spark, data_dir)``, and their shared settings.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages`` and is treated as
read-only. Queries write any output to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tablesync.llm import chat, warc
from tablesync.llm.decontamination import contamination_report
from tablesync.llm.domains import DomainClassifier
from tablesync.llm.language_id import fit_language_model, identify_languages
from tablesync.llm.mixing import fit_mixture
from tablesync.llm.quality import assess_quality
from tablesync.llm.sharding import assign_shards, write_shards
from tablesync.llm.simhash import near_duplicate_groups
from tablesync.llm.token_counts import count_tokens
from tablesync.llm.vocabularies import load_vocabulary
from tablesync.runtime.scratch import materialize, create_scratch_folder

CAPTURED_AT = "2021-11-01T00:00:00Z"
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SHARD_BYTES = 16 * 2**20
JUNK = "junk"
# Downsample English relative to a raw crawl, and exclude documents similar to those labelled bad.
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14, JUNK: 0.0}
_DIGESTS_PER_BATCH = 1_024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train on labelled documents, using the language as the domain for good ones and ``JUNK`` for bad ones."""
    quality_labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    docs = read_table(spark, data_dir, "documents")
    domain = (
        F.when(F.col("quality") > 0, F.col("lang"))
        .when(F.col("quality") == 0, JUNK)
        .alias("domain")
    )
    domain_labels = (
        docs.select("doc_id", "lang")
        .distinct()
        .join(quality_labels, "doc_id")
        .select("doc_id", domain)
    )
    return DomainClassifier.fit(docs, materialize(domain_labels), DOMAIN_WEIGHTS)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, and summarize them via the salvage reader."""
    archive_dir = (create_scratch_folder(spark, "warc") / "archives").path
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    digests = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    entries = (
        warc.read_archives(spark, archive_dir).withColumns(digests).drop("payload")
    )
    records, _ = warc.salvage(
        entries, (create_scratch_folder(spark, "warc") / "entries").path
    )
    return warc.resolve_revisits(records, list(digests)).select(
        "page_id", *digests, "record_type", "refers_to"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    vocabulary = load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary, CONTEXT_TOKENS
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (``held_out``) from training."""
    docs = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    predictions = identify_languages(docs, fit_language_model(docs.where(fold != 2)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to size-bounded shards, and return each document's shard and that shard's size."""
    assigned, directory = assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_BYTES
    )
    documents = write_shards(
        assigned, (create_scratch_folder(spark, "shards") / "documents").path
    )
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    shard_stats = directory.selectExpr(
        "shard", "depth", "bytes AS shard_bytes", "rows AS shard_rows"
    )
    joined = documents.select("doc_id", text_bytes.alias("n_bytes"), "shard").join(
        shard_stats, "shard"
    )
    return joined.select("doc_id", "n_bytes", *shard_stats.columns)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities, and its sampling rate and copy count for the target mixture."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train_domain_classifier(spark, data_dir)
    sampled = fit_mixture(docs, classifier, DOMAIN_WEIGHTS).draw(docs)
    posteriors = {
        domain: F.col("posteriors")[index]
        for index, domain in enumerate(classifier.domains)
    }
    probability_cols = (
        posteriors.get(domain, F.lit(0.0)).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return sampled.select(
        "document.doc_id",
        F.col("tokens").alias("n_tokens"),
        *probability_cols,
        "rate",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics, anomaly score and quality filter result."""
    assessed = assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed.select(
        "doc_id", *count_cols, "base_failed", "kept", "anomaly_score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its connected component (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and the loss-span text parsed back from the output.

    SHA-256 is sequential, so a long conversation's segments are streamed in order through a single task, without
    loading them all into memory.
    """
    parsed = F.col("parsed")
    formatted = F.col("formatted")
    lines = F.transform(
        parsed, lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    segments = chat.format_chats(turns).withColumn(
        "parsed", chat.parse_turns(formatted, F.col("continued_role"))
    )
    hash_inputs = segments.select(
        *("conv_id", "segment", "is_whole"),
        F.size(parsed).cast("bigint").alias("n_turns"),
        F.array_join(lines, "").cast("binary").alias("transcript"),
        F.array_join(
            chat.extract_masked_texts(formatted, F.col("loss_spans")), ""
        ).alias("loss"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
    ).withColumns(
        {
            "loss_chars": F.length("loss").cast("bigint"),
            "loss": F.col("loss").cast("binary"),
        }
    )
    unsplit_digests = hash_inputs.where("is_whole").select(
        *("conv_id", "n_turns"),
        F.sha2("transcript", 256).alias("turns_sha256"),
        "loss_chars",
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    schema = to_arrow_schema(unsplit_digests.schema)

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _digest_segments(
            segment for batch in batches for segment in batch.to_pylist()
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(rows, _DIGESTS_PER_BATCH)
        )

    sorted_inputs = (
        hash_inputs.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    return unsplit_digests.union(
        sorted_inputs.mapInArrow(compute_digests, unsplit_digests.schema)
    )


def _digest_segments(segments: Iterator[dict]) -> Iterator[dict]:
    """Yield total counts and digests per conversation. ``segments`` must be grouped by conversation and ordered."""
    for conv_id, parts in groupby(segments, key=lambda segment: segment["conv_id"]):
        turns_sha = hashlib.sha256()
        loss_sha = hashlib.sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            turns_sha.update(part["transcript"])
            loss_sha.update(part["loss"])
            counts = {name: count + part[name] for name, count in counts.items()}
        yield {
            "conv_id": conv_id,
            "turns_sha256": turns_sha.hexdigest(),
            "loss_sha256": loss_sha.hexdigest(),
            **counts,
        }
