"""Statistical tests of whether a token is uniformly random over its alphabet, implemented as Spark expressions."""

from __future__ import annotations

import math
import re
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BASE62 = digits + ascii_uppercase + ascii_lowercase
# Ordered by increasing alphabet size. A token is assigned the first encoding that matches.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}
CHARACTER_CLASSES = ("0-9", "A-Z", "a-z", "+/_-")
# Round p-values up into this many bins per power of ten to bound the size of the histogram being ranked.
_STEPS_PER_DECADE = 20
_LEAST_P = 1e-20
# Process tokens in chunks of this many characters to limit memory use on multi-megabyte blobs.
_STRETCH_CHARS = 2**16


def with_randomness_tests(rows: DataFrame) -> DataFrame:
    """Add each ``token``'s ``encoding``, maximum entropy in ``bits``, and ``p_value`` under the randomness hypothesis.

    Applies chi-squared tests on symbols (``p_symbols``) and character classes (``p_classes``), a runs test around the
    alphabet midpoint (``p_runs``), and a serial correlation test (``p_serial``). The tests are not independent, so
    they are combined with a Bonferroni correction. All added columns are null for null tokens and unknown encodings.
    """
    token = F.col("token")
    alphabet = F.col("alphabet")
    alphabets = F.create_map(
        *(F.lit(text) for entry in ALPHABETS.items() for text in entry)
    )
    encoded = rows.withColumn("encoding", _detect_encoding(token)).withColumn(
        "alphabet", alphabets[F.col("encoding")]
    )
    with_sums = encoded.withColumn(
        "neighbours", F.when(alphabet.isNotNull(), _neighbour_sums(token, alphabet))
    )
    n_pairs = F.octet_length(token) - 1
    tests = {
        "p_symbols": _symbol_test(token, alphabet),
        "p_classes": _class_test(token, alphabet),
        "p_runs": _runs_test(F.col("neighbours.changes"), n_pairs),
        "p_serial": _serial_test(
            F.col("neighbours.products"), n_pairs, F.octet_length(alphabet)
        ),
    }
    combined_p = F.when(
        alphabet.isNotNull(), F.least(F.least(*tests) * len(tests), F.lit(1.0))
    )
    summary_cols = {
        "bits": F.octet_length(token) * F.log2(F.octet_length(alphabet)),
        "p_value": combined_p,
    }
    results = with_sums.withColumns(
        {name: F.when(alphabet.isNotNull(), test) for name, test in tests.items()}
    )
    return results.withColumns(summary_cols).drop("alphabet", "neighbours")


def filter_random_tokens(
    results: DataFrame, id_col: str, false_discovery_rate: float
) -> DataFrame:
    """Return the rows of ``results`` for which the Benjamini-Hochberg procedure does not reject randomness.

    Statistical power grows with length, so the table is grouped into one hypothesis family per encoding and
    power-of-two ``length`` band. Within each family, the expected fraction of rejected tokens that are truly random
    is at most ``false_discovery_rate``. Rows with the same ``id_col`` value count as one hypothesis, so duplicates
    do not affect the cutoff.
    """
    family = ["encoding", "length_band"]
    level = F.floor(
        -F.log10(F.greatest("p_value", F.lit(_LEAST_P))) * _STEPS_PER_DECADE
    )
    binned = results.withColumns(
        {"length_band": F.length(F.bin("length")), "level": level}
    )
    histogram = binned.groupBy(*family, "level").agg(
        F.count_distinct(id_col).alias("tokens")
    )

    family_window = Window.partitionBy(*family)
    rank_fraction = F.sum("tokens").over(
        family_window.orderBy(F.desc("level"))
    ) / F.sum("tokens").over(family_window)
    reject = (
        F.pow(10.0, -F.col("level") / _STEPS_PER_DECADE)
        <= false_discovery_rate * rank_fraction
    )
    cutoffs = (
        histogram.withColumn("passes", reject)
        .filter("passes")
        .groupBy(family)
        .agg(F.min("level").alias("cut"))
    )
    # Safe to broadcast: there is at most one cutoff per encoding and length band, regardless of table size.
    return (
        binned.join(F.broadcast(cutoffs), family, "left")
        .filter("cut IS NULL OR level < cut")
        .select(results.columns)
    )


def _detect_encoding(token: Column) -> Column:
    """Return the first encoding that matches the token.

    Letter-only tokens are treated as base62, where a word's lack of digits and uppercase letters is most significant.
    """

    def matches_alphabet(alphabet: str) -> Column:
        digit_lookahead = "(?=.*[0-9])" if len(alphabet) < len(_BASE62) else ""
        return token.rlike(rf"\A{digit_lookahead}[{re.escape(alphabet)}]{{2,}}\z")

    return F.coalesce(
        *(
            F.when(matches_alphabet(alphabet), name)
            for name, alphabet in ALPHABETS.items()
        )
    )


def _symbol_test(token: Column, alphabet: Column) -> Column:
    expected = F.octet_length(token) / F.octet_length(alphabet)

    def add_term(acc: Column, symbol: Column) -> Column:
        return (
            acc
            + (
                F.octet_length(token)
                - F.octet_length(F.replace(token, symbol))
                - expected
            )
            ** 2
            / expected
        )

    def to_p_value(statistic: Column) -> Column:
        return _chi_squared_tail(statistic, F.octet_length(alphabet) - 1)

    return F.aggregate(F.split(alphabet, ""), F.lit(0.0), add_term, to_p_value)


def _class_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on character classes. Pooling keeps expected counts large enough for short tokens."""

    def count_chars(text: Column, char_class: str) -> Column:
        return F.octet_length(F.regexp_replace(text, f"[^{char_class}]+", ""))

    statistic, n_classes = F.lit(0.0), F.lit(0)
    for char_class in CHARACTER_CLASSES:
        expected = (
            F.octet_length(token)
            / F.octet_length(alphabet)
            * count_chars(alphabet, char_class)
        )
        statistic += F.when(
            expected > 0, (count_chars(token, char_class) - expected) ** 2 / expected
        ).otherwise(0)
        n_classes += (expected > 0).cast("int")
    return F.when(n_classes > 1, _chi_squared_tail(statistic, n_classes - 1)).otherwise(
        1.0
    )


def _runs_test(changes: Column, n_pairs: Column) -> Column:
    """Return the two-sided runs test p-value. In a random token, each symbol starts a new run with probability 0.5."""
    return 2 * _normal_tail(
        F.greatest(F.abs(changes - n_pairs / 2) - 0.5, F.lit(0)) / F.sqrt(n_pairs / 4)
    )


def _serial_test(product_sum: Column, n_pairs: Column, alphabet_size: Column) -> Column:
    variance = (alphabet_size**2 - 1) / 12
    return 2 * _normal_tail(F.abs(product_sum) / variance / F.sqrt(n_pairs))


def _neighbour_sums(token: Column, alphabet: Column) -> Column:
    """Count sign ``changes`` and sum lag-1 ``products`` of symbol positions centred on the alphabet midpoint."""
    midpoint = (F.octet_length(alphabet) + 1) / 2

    def make_state(value: Column, changes: Column, products: Column) -> Column:
        return F.struct(
            value.alias("value"), changes.alias("changes"), products.alias("products")
        )

    def accumulate_symbol(acc: Column, value: Column) -> Column:
        product = acc.value * value
        return make_state(
            value, acc.changes + (product < 0).cast("int"), acc.products + product
        )

    def accumulate_chunk(acc: Column, chunk: Column) -> Column:
        values = F.transform(
            F.split(chunk, ""), lambda symbol: F.position(symbol, alphabet) - midpoint
        )
        return F.aggregate(values, acc, accumulate_symbol)

    chunks = F.regexp_extract_all(token, F.lit(f".{{1,{_STRETCH_CHARS}}}"), 0)
    return F.aggregate(
        chunks, make_state(F.lit(0.0), F.lit(0), F.lit(0.0)), accumulate_chunk
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Return the chi-squared upper tail probability using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Return the normal upper tail probability using the Börjesson-Sundberg approximation (within 0.3% for any z)."""

    def approximate_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, F.least(tail_prob, F.lit(0.5))).otherwise(1 - tail_prob)

    # Bind the z-score to a lambda variable so it is evaluated once rather than at every reference.
    return F.transform(F.array(z_score), approximate_tail)[0]
