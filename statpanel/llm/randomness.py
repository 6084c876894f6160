"""Statistical randomness tests for short tokens, implemented with built-in Spark functions.

The null hypothesis is that a token was drawn uniformly from its encoding's alphabet, as keys are.
Words, identifiers, paths and placeholders get small p-values.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    lit,
    octet_length,
    regexp_count,
    replace,
    sign,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    translate,
    when,
    zip_with,
)

from statpanel.functions.columns import array_sum
from statpanel.llm.expressions import bind

BASE62 = ascii_uppercase + ascii_lowercase + digits

# Maps each encoding's detection pattern to its alphabet; the first match takes precedence.
# Single-case tokens need a digit to count as base32 or base36, or any long word would match.
ALPHABETS = {
    "^[0-9a-f]+$": digits + "abcdef",
    "^[0-9A-F]+$": digits + "ABCDEF",
    "^(?=[A-Z]*+[2-7])[A-Z2-7]+$": ascii_uppercase + "234567",
    "^(?=[A-Z]*+[0-9])[A-Z0-9]+$": digits + ascii_uppercase,
    "^(?=[a-z]*+[0-9])[a-z0-9]+$": digits + ascii_lowercase,
    "^[A-Za-z0-9]+$": BASE62,
}
BASE64 = BASE62 + "+/"

CHARACTER_CLASSES = ("[0-9]", "[a-z]", "[A-Z]", "[+/]")


def randomness_p_value(token: Column) -> Column:
    """Return the p-value for a token of base64 characters, combining four tests by Simes' method."""

    def compute_p_values(normalized: Column, alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet)
        centred = transform(
            split(normalized, ""),
            lambda x: instr(alphabet, x) - (alphabet_size + 1) / 2,
        )
        return bind(
            centred,
            lambda values: array(
                _symbol_uniformity_test(normalized, alphabet),
                _class_uniformity_test(normalized, alphabet),
                _runs_test(values),
                _serial_correlation_test(values, alphabet_size),
            ),
        )

    def combined_p_value(normalized: Column) -> Column:
        p_values = sort_array(
            bind(infer_alphabet(normalized), lambda x: compute_p_values(normalized, x))
        )
        return bind(p_values, _simes_p_value)

    # URL-safe base64 differs from standard base64 only in its last two symbols.
    return bind(translate(token, "-_", "+/"), combined_p_value)


def infer_alphabet(token: Column) -> Column:
    """Return the alphabet of the narrowest common encoding that matches the token."""
    candidates = (
        when(token.rlike(pattern), alphabet) for pattern, alphabet in ALPHABETS.items()
    )
    return coalesce(*candidates, lit(BASE64))


def benjamini_hochberg_threshold(p_values: Column, fdr: float) -> Column:
    """Return the largest p-value in a bound array rejected by Benjamini-Hochberg, or -1 if none."""
    rejected = F.filter(
        sort_array(p_values), lambda p, i: p <= fdr * (i + 1) / size(p_values)
    )
    return coalesce(array_max(rejected), lit(-1.0))


def _simes_p_value(ascending: Column) -> Column:
    return array_min(transform(ascending, lambda p, i: p * size(ascending) / (i + 1)))


def _symbol_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test for uniform symbol frequencies."""
    length = octet_length(token)
    alphabet_size = octet_length(alphabet)
    symbols = split(alphabet, "")
    squared_counts = transform(
        symbols, lambda x: (length - octet_length(replace(token, x))) ** 2
    )
    return _chi_squared_tail(
        array_sum(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_test(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for character class frequencies, which suits short tokens."""
    counts = [
        (regexp_count(token, lit(pattern)), regexp_count(alphabet, lit(pattern)))
        for pattern in CHARACTER_CLASSES
    ]
    length = octet_length(token)
    alphabet_size = octet_length(alphabet)
    weighted_squares = sum(
        observed**2 / greatest(class_size, lit(1)) for observed, class_size in counts
    )
    n_classes = sum(sign(class_size) for _, class_size in counts)
    return _chi_squared_tail(
        weighted_squares * alphabet_size / length - length, n_classes - 1
    )


def _runs_test(values: Column) -> Column:
    """Test whether adjacent symbols fall in the same half of the alphabet with probability 1/2."""
    return _two_sided_p_value(
        _scaled_adjacent_pair_sum(values, lambda left, right: sign(left * right))
    )


def _serial_correlation_test(values: Column, alphabet_size: Column) -> Column:
    """Test the symbol values for lag-1 autocorrelation."""
    variance = (alphabet_size * alphabet_size - 1) / 12
    return _two_sided_p_value(
        _scaled_adjacent_pair_sum(values, lambda left, right: left * right) / variance
    )


def _scaled_adjacent_pair_sum(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``term`` over all adjacent pairs and divide by the square root of the pair count."""
    n_pairs = size(values) - 1
    terms = zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term)
    return array_sum(terms) / sqrt(greatest(n_pairs, lit(1)))


def _two_sided_p_value(z: Column) -> Column:
    return 2 * _normal_tail(F.abs(z))


def _normal_tail(z: Column) -> Column:
    """Approximate the normal upper-tail probability with a logistic curve, accurate to 0.0002."""
    return bind(z, lambda x: 1 / (1 + exp(1.5976 * x + 0.070566 * x**3)))


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty transformation."""

    def to_z_score(dof: Column) -> Column:
        variance = 2 / (9 * dof)
        return (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)

    return _normal_tail(bind(degrees_of_freedom, to_z_score))
