"""Helpers for keying and sampling documents, and for joining decisions made on narrow tables back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.runtime.scratch import materialize

# Composite join key for a document. Unlike doc_id, it is never null and distinguishes different texts.
KEY = ["id_hash", "text_hash"]


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.xxhash64("doc_id").alias(KEY[0]),
        F.xxhash64(null_to_empty(F.col("text"))).alias(KEY[1]),
    ]


def select_keyed_docs(docs: DataFrame) -> DataFrame:
    """Select ``KEY``, ``doc_id`` and a non-null ``text``, dropping other columns to avoid name collisions."""
    return docs.select(
        *_key_columns(), "doc_id", null_to_empty(F.col("text")).alias("text")
    )


def join_decisions(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    """Pack each row of ``docs`` into a ``document`` struct and join it to ``decisions`` on ``KEY``.

    Decisions grow with the corpus, so they are never broadcast; a shuffle hash join avoids sorting the texts.
    Materializing them first leaves two plain shuffles, so Spark can split partitions skewed by duplicate documents.
    """
    packed = docs.select(*_key_columns(), F.struct("*").alias("document"))
    return packed.join(materialize(decisions).hint("shuffle_hash"), KEY, how)


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``KEY`` is in ``rejected``, leaving the rest unchanged."""
    return join_decisions(docs, rejected.select(KEY).distinct(), "left_anti").select(
        "document.*"
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1) that is deterministic across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def balanced_sample(
    df: DataFrame, label_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows, balanced across non-null labels as far as class sizes allow.

    Rows are ranked by a hash scaled by class size, so each class has about one row per unit of rank. Ranks of
    ``max_rows`` or more are filtered out during the scan, and only the rank column is sorted to find the cutoff.
    """
    class_sizes = materialize(
        df.groupBy(label_col).agg(F.count("*").alias("class_size"))
    )
    rank = uniform(F.lit(seed), *df.columns) * F.col("class_size")
    ranked = df.join(class_sizes, label_col).withColumn("turn", rank)
    candidates = materialize(
        ranked.filter(F.col("turn") < max_rows).dropDuplicates(["turn"])
    )
    cutoff = (
        candidates.select("turn")
        .orderBy("turn")
        .limit(max_rows)
        .agg(F.max("turn"))
        .first()[0]
    )
    return candidates.filter(F.col("turn") <= F.lit(cutoff)).select(df.columns)
