"""Find benchmark text in documents using a prefix-filtered set join (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Each window of a benchmark item is a set of shingles at known offsets. Text missing at most k of them must contain
one of any k + 1, so the join prefix is the k + 1 shingles with the lowest corpus frequency, or just the rarest for
an exact match. Only their occurrences are candidates. Candidates whose window would extend outside the document
are pruned, and the rest are verified word by word. Only native Spark expressions are used.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.text import ascii_lower
from tablesync.llm.documents import KEY, select_keyed_docs, null_to_empty, drop_rejected
from tablesync.operators.skew import lookup_join
from tablesync.runtime.frames import union_all
from tablesync.runtime.scratch import materialize

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Broadcasting this many hashes takes about 200 MB. Larger benchmarks need one corpus scan per block.
BLOCK_SHINGLES = 4_000_000


class Overlaps(NamedTuple):
    """Matches between a corpus and a benchmark. Occurrences are not duplicated when items share a window.

    Attributes:
        occurrences: ``KEY``, ``doc_id``, ``window``, and the matching word range [``start``, ``end``).
        items: maps each ``window`` to every ``item_id`` that contains it.
    """

    occurrences: DataFrame
    items: DataFrame


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    shingle_words: int = 5,
    min_percent: int = 100,
    block_shingles: int = BLOCK_SHINGLES,
) -> Overlaps:
    """Find every occurrence in ``docs`` of ``window_words`` consecutive words from an item (``item_id``, ``text``).

    Shorter items form a single window, and items with null text or no words form none. Matching ignores
    punctuation, whitespace and ASCII case.

    Args:
        min_percent: minimum percentage of a window's shingles that must match at their offsets. Values below 100
            also find passages with substituted names or numbers. At 100, ``shingle_words`` only affects performance.
        block_shingles: target number of shingles per broadcast. Affects performance but never the result.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must lie between 1 and 100")
    items = materialize(_item_windows(benchmark, window_words))
    shingles = materialize(
        _window_shingles(items.select("window").distinct(), shingle_words)
    )
    postings = materialize(
        _build_postings(docs, shingles, window_words, block_shingles)
    )
    prefixes = materialize(_select_prefix_shingles(shingles, postings, min_percent))

    start = F.col("position") - F.col("offset")
    length = F.col("length")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    candidate = F.slice("context", start - F.col("context_start") + 1, length)
    exact = min_percent == 100
    is_match = F.when(
        in_bounds,
        (
            F.array_join(candidate, " ") == F.col("window")
            if exact
            else _is_near_match(candidate)
        ),
    )
    verified = lookup_join(
        postings,
        prefixes,
        ["shingle"],
        spread_by=[*KEY, "position"],
        how="inner",
        where=is_match,
    )
    occurrences = verified.select(
        *KEY, "doc_id", "window", start.alias("start"), (start + length).alias("end")
    )
    return Overlaps(occurrences.distinct(), items)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit`` (words in matching windows) and matched ``items``.

    Item IDs are listed as distinct, sorted strings. Items with a null ID count towards ``n_hit`` but are not listed.
    Null text has zero words. ``options`` are passed to ``find_overlaps``.
    """
    occurrences, items = find_overlaps(docs, benchmark, **options)
    occurrences = materialize(occurrences)
    hit_positions = occurrences.select(
        *KEY, F.explode(F.sequence("start", F.col("end") - 1)).alias("position")
    )
    hit_counts = hit_positions.groupBy(KEY).agg(
        F.count_distinct("position").alias("n_hit")
    )
    windows = occurrences.select(*KEY, "window").distinct()
    matched_items = lookup_join(
        windows, items, ["window"], spread_by=KEY, how="inner", profile=occurrences
    )
    items_by_doc = matched_items.groupBy(KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )

    word_counts = select_keyed_docs(docs).select(
        *KEY,
        "doc_id",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    return word_counts.join(
        materialize(hit_counts.join(items_by_doc, KEY)), KEY, "left"
    ).select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_overlaps`` finds no match."""
    return drop_rejected(docs, find_overlaps(docs, benchmark, **options).occurrences)


def _tokenize(text: Column) -> Column:
    # Both branches lowercase only A-Z; the first is a much faster path for pure ASCII text.
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(ascii_lower(text))
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def _ngram_starts(width: Column | int) -> Column:
    """Generate one row per start offset of a ``width``-word n-gram in ``words``."""
    last_start = F.size("words") - width
    return F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))


def _shingle_hash(start: Column, width: int) -> Column:
    """Hash up to ``width`` words from ``start``. Out-of-bounds positions are null, which ``xxhash64`` ignores."""
    return F.xxhash64(*(F.get("words", start + offset) for offset in range(width)))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"),
        _tokenize(null_to_empty(F.col("text"))).alias("words"),
    )
    length = F.least(F.size("words"), F.lit(window_words))
    exploded = items.filter(length > 0).withColumn("start", _ngram_starts(length))
    window = F.array_join(F.slice("words", F.col("start") + 1, length), " ")
    return exploded.select(window.alias("window"), "item_id").distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    width = F.least(F.size("words"), F.lit(shingle_words))
    exploded = windows.withColumn("words", F.split("window", " ")).withColumn(
        "offset", _ngram_starts(width)
    )
    shingle = _shingle_hash(F.col("offset"), shingle_words).alias("shingle")
    return exploded.select(
        "window",
        F.size("words").alias("length"),
        "offset",
        width.alias("width"),
        shingle,
    )


def _select_prefix_shingles(
    shingles: DataFrame, postings: DataFrame, min_percent: int
) -> DataFrame:
    """Select each window's k + 1 rarest shingles for k allowed mismatches, then drop those absent from the corpus."""
    frequencies = materialize(
        postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    )
    with_frequency = lookup_join(
        shingles, frequencies, ["shingle"], spread_by=["window"]
    ).fillna({"frequency": 0})
    windows = with_frequency.groupBy("window", "length", "width").agg(
        (F.count("*") * (100 - min_percent) / 100).cast("int").alias("missing"),
        F.sort_array(F.collect_list(F.struct("frequency", "shingle", "offset"))).alias(
            "by_rarity"
        ),
    )
    prefix = F.inline(F.slice("by_rarity", 1, F.col("missing") + 1))
    return windows.select("window", "length", "width", "missing", prefix).filter(
        "frequency > 0"
    )


def _is_near_match(candidate: Column) -> Column:
    """Check that at most ``missing`` shingles differ between ``window`` and ``candidate`` at the same offsets."""
    words = F.split("window", " ")
    width = F.col("width")
    starts = F.sequence(F.lit(1), F.col("length") - width + 1)
    mismatches = F.filter(
        starts,
        lambda start: F.slice(candidate, start, width) != F.slice(words, start, width),
    )
    return F.size(mismatches) <= F.col("missing")


def _build_postings(
    docs: DataFrame, shingles: DataFrame, window_words: int, block_shingles: int
) -> DataFrame:
    """Find each corpus occurrence of a benchmark shingle, with enough context to verify any window containing it.

    A broadcast join filters the corpus map-side, so tasks emit only matches and no text needs to be fetched again.
    """
    shingle_count, widths = shingles.agg(
        F.count_distinct("shingle"), F.collect_set("width")
    ).first()
    position, widths = F.col("position"), sorted(widths) or [1]
    hashes = F.array(*(_shingle_hash(position, width) for width in widths))
    tokenized = select_keyed_docs(docs).select(
        *KEY, "doc_id", _tokenize(F.col("text")).alias("words")
    )
    doc_shingles = tokenized.withColumn(
        "position", _ngram_starts(widths[0])
    ).withColumn(
        "shingle", F.explode(F.array_distinct(hashes)) if len(widths) > 1 else hashes[0]
    )

    num_blocks = max(math.ceil(shingle_count / block_shingles), 1)
    blocks = (
        shingles.select("shingle").filter(F.pmod("shingle", num_blocks) == i).distinct()
        for i in range(num_blocks)
    )
    context_start = F.greatest(position - window_words + widths[0], F.lit(0))
    return union_all(
        doc_shingles.join(F.broadcast(block), "shingle", "left_semi")
        for block in blocks
    ).select(
        *KEY,
        "doc_id",
        "shingle",
        "position",
        F.size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.slice(
            "words", context_start + 1, position + window_words - context_start
        ).alias("context"),
    )
