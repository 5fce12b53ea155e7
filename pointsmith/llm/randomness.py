"""Statistical tests of whether a string was drawn at random from its encoding's alphabet.

The tests come from Knuth, The Art of Computer Programming, section 3.3, and are implemented as
column expressions. A small p-value indicates structure, as in words, identifiers and paths.
"""

from __future__ import annotations

import re
from math import sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    floor,
    instr,
    least,
    lit,
    log2,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    signum,
    size,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from pointsmith.llm.expressions import array_sum, let

# Encodings used for secret keys, smallest alphabet first, with symbols ordered by value.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "lower base32": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Vowels and consonants in each case, plus non-letters. Pronounceable text is skewed across these.
_SYMBOL_CLASSES = (
    "[aeiou]",
    "[a-z&&[^aeiou]]",
    "[AEIOU]",
    "[A-Z&&[^AEIOU]]",
    "[^a-zA-Z]",
)
# Each test's share of the significance level. Most goes to the most powerful test on short tokens.
_BONFERRONI_WEIGHTS = {"symbols": 0.1, "classes": 0.7, "runs": 0.1, "serial": 0.1}
# A token may be a multi-megabyte blob, so it is split into arrays this many symbols at a time.
_CHUNK_SIZE = 1024
_LEVELS_PER_HALVING = 16
_MIN_P_VALUE = 2.0**-64

# Error function approximation from Abramowitz and Stegun, formula 7.1.26.
_ERF_SCALE = 0.3275911
_ERF_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def detect_alphabet(token: Column) -> Column:
    """Return the smallest alphabet matching a token. Numbers and single-case words return null."""
    inferred = when(token.rlike("^([0-9]+|[a-z]+|[A-Z]+)$"), lit(None))
    for alphabet in ALPHABETS.values():
        inferred = inferred.when(token.rlike(f"^[{re.escape(alphabet)}]+$"), alphabet)
    return inferred


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a struct of per-test p-values for a token with at least two symbols from ``alphabet``.

    Uniformity is tested per symbol and, because that has little power on short tokens, also per
    symbol class. The runs test uses runs above and below the midpoint of the alphabet.
    """
    num_pairs = octet_length(token) - 1

    def compute_chunk_sums(data: Column) -> Column:
        def sum_chunk(start: Column) -> Column:
            return _neighbour_sums(
                substring(data, start, _CHUNK_SIZE + 1).cast("string"), alphabet
            )

        return transform(sequence(lit(1), num_pairs, lit(_CHUNK_SIZE)), sum_chunk)

    def compute_p_values(sums: Column) -> Column:
        return struct(
            _symbol_uniformity(token, alphabet).alias("symbols"),
            _class_uniformity(token, alphabet).alias("classes"),
            _two_sided_p_value(array_sum(sums.signs) / F.sqrt(num_pairs)).alias("runs"),
            _two_sided_p_value(array_sum(sums.products) / F.sqrt(num_pairs)).alias(
                "serial"
            ),
        )

    return let(let(token.cast("binary"), compute_chunk_sums), compute_p_values)


def p_value(token: Column) -> Column:
    """Return the combined p-value of all tests, or null if no alphabet is detected.

    Uses a weighted Bonferroni correction because the tests are dependent.
    """

    def combine(p_values: Column) -> Column:
        return least(
            lit(1.0),
            *(p_values[name] / weight for name, weight in _BONFERRONI_WEIGHTS.items()),
        )

    return let(
        detect_alphabet(token),
        lambda alphabet: when(
            alphabet.isNotNull(), let(run_randomness_tests(token, alphabet), combine)
        ),
    )


def compute_rejection_levels(
    tokens: DataFrame, column: str, false_discovery_rate: float
) -> dict[int, int]:
    """Return, per length bucket, the minimum evidence level at which a token counts as structured.

    Applies the Benjamini-Hochberg procedure to all tokens, so at most ``false_discovery_rate`` of
    the rejected ones are expected to be random. Buckets are controlled separately so that the many
    clear rejections of long tokens do not relax the threshold for short ones, where power is low.
    Runs on a histogram of p-values, which has about a thousand rows per bucket at any scale.
    """
    token = col(column)
    histogram = (
        tokens.groupBy(
            _length_bucket(token).alias("lengths"),
            _evidence_level(token).alias("level"),
        )
        .count()
        .filter(col("level").isNotNull())
    )
    bucket_window = Window.partitionBy("lengths")
    rank = F.sum("count").over(bucket_window.orderBy(desc("level")))
    critical_value = false_discovery_rate * rank / F.sum("count").over(bucket_window)
    significant = histogram.withColumn("allowed", critical_value).filter(
        F.pow(2.0, -col("level") / _LEVELS_PER_HALVING) <= col("allowed")
    )
    return dict(significant.groupBy("lengths").agg(F.min("level")).collect())


def looks_random(token: Column, rejection_levels: dict[int, int]) -> Column:
    """Return whether a token has a known alphabet and its evidence is below the rejection level.

    ``rejection_levels`` is the output of :func:`compute_rejection_levels`.
    """
    levels_by_bucket = array(
        *(lit(rejection_levels.get(bucket, 2**31)) for bucket in range(32))
    )
    return coalesce(
        _evidence_level(token) < levels_by_bucket[_length_bucket(token)], lit(False)
    )


def _length_bucket(token: Column) -> Column:
    return floor(log2(F.length(token) + 0.5)).cast("int")


def _evidence_level(token: Column) -> Column:
    """Bin the p-value on a negative log scale. The p-value is rounded up, so it remains valid."""
    return floor(-_LEVELS_PER_HALVING * log2(p_value(token) + _MIN_P_VALUE))


def _neighbour_sums(symbols: Column, alphabet: Column) -> Column:
    """Sum the ``products`` of adjacent standardised values, and the ``signs`` of those products.

    In a random token each term of either sum has mean 0 and variance 1.
    """
    alphabet_size = F.length(alphabet)
    standardised = transform(
        split(symbols, ""),
        lambda symbol: (instr(alphabet, symbol) - (alphabet_size + 1) / 2)
        / F.sqrt((alphabet_size**2 - 1) / 12),
    )

    def multiply_adjacent(values: Column) -> Column:
        num_pairs = size(values) - 1
        return zip_with(
            F.slice(values, 1, num_pairs),
            F.slice(values, 2, num_pairs),
            lambda a, b: a * b,
        )

    def sum_products_and_signs(products: Column) -> Column:
        signs = transform(products, lambda product: signum(product))
        return struct(
            array_sum(products).alias("products"), array_sum(signs).alias("signs")
        )

    return let(let(standardised, multiply_adjacent), sum_products_and_signs)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    length = octet_length(token)
    alphabet_size = F.length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: (length - octet_length(replace(token, symbol))) ** 2,
    )
    return _chi_squared_tail(
        array_sum(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity(token: Column, alphabet: Column) -> Column:
    def compute_term(class_pattern: str) -> Column:
        probability = regexp_count(alphabet, lit(class_pattern)) / F.length(alphabet)
        expected = probability * octet_length(token)
        observed = octet_length(token) - octet_length(
            regexp_replace(token, class_pattern, "")
        )
        return try_divide((observed - expected) ** 2, expected)

    terms = F.filter(
        array(*map(compute_term, _SYMBOL_CLASSES)), lambda value: value.isNotNull()
    )
    return let(
        terms,
        lambda valid_terms: _chi_squared_tail(
            array_sum(valid_terms), size(valid_terms) - 1
        ),
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transform."""
    variance = 2 / (9 * degrees_of_freedom)
    return let(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance),
        lambda z: F.abs((z < 0).cast("int") - _two_sided_p_value(z) / 2),
    )


def _two_sided_p_value(z: Column) -> Column:
    def erfc(x: Column) -> Column:
        series = lit(0.0)
        for coefficient in reversed(_ERF_COEFFICIENTS):
            series = (series + coefficient) / (1 + _ERF_SCALE * x)
        return series * exp(-x * x)

    return let(F.abs(z) / sqrt(2), erfc)
