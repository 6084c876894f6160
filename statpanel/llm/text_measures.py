"""Text statistics computed with built-in Spark functions. Each measure takes a text and its words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from statpanel.llm.expressions import WHITE_SPACE, bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"

# Words per n-gram for repetition detection. Must be a power of two.
NGRAM_SIZE = 8

Measure = Callable[[Column, Column], Column]


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))


def _count_matches(pattern: str) -> Measure:
    return lambda text, _: regexp_count(text, lit(pattern))


def _count_matching_lines(pattern: str) -> Measure:
    return lambda text, _: size(
        F.filter(_non_blank_lines(text), lambda line: line.rlike(pattern))
    )


def _count_matching_words(pattern: str) -> Measure:
    return lambda _, words: size(F.filter(words, lambda word: word.rlike(pattern)))


def _count_duplicates(values: Column) -> Column:
    """Count the elements of a bound array that duplicate an earlier element."""
    return size(values) - size(array_distinct(values))


def _hash_ngrams(words: Column) -> Column:
    """Return a 64-bit hash of every n-gram. Each step combines two hashes, doubling the n-gram length."""

    def double_ngram_length(hashes: Column, length: int) -> Column:
        def hash_pairs(ngrams: Column) -> Column:
            n_pairs = greatest(size(ngrams) - length, lit(0))
            halves = F.slice(ngrams, 1, n_pairs), F.slice(ngrams, length + 1, n_pairs)
            return zip_with(*halves, lambda left, right: xxhash64(left, right))

        return bind(hashes, hash_pairs)

    hashes = words
    for step in range(NGRAM_SIZE.bit_length() - 1):
        hashes = double_ngram_length(hashes, 2**step)
    return hashes


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Find repeated n-grams by sorting, then count the words they cover, counting overlaps once."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                get(sorted_windows, i - 1)["hash"], get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        word_counts = transform(
            starts, lambda x, i: least(get(starts, i + 1) - x, lit(NGRAM_SIZE))
        )
        return aggregate(word_counts, lit(0), lambda total, n_words: total + n_words)

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    n_covered = bind(
        bind(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(_count_duplicates(windows) > 0, n_covered).otherwise(0)


MEASURES: dict[str, Measure] = {
    "n_words": lambda _, words: size(words),
    "word_chars": lambda _, words: F.length(concat_ws("", words)),
    "n_symbols": _count_matches(SYMBOL_PATTERN),
    "n_letter_words": _count_matching_words(r"\p{L}"),
    "n_capital_words": _count_matching_words(r"^\p{Lu}{2}\P{Ll}*+$"),
    "n_lines": lambda text, _: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, _: bind(_non_blank_lines(text), _count_duplicates),
    "n_bullet_lines": _count_matching_lines(r"^\s*+[-*•‣◦]\s"),
    "n_repeat_words": lambda _, words: bind(
        _hash_ngrams(words), _count_words_in_repeated_ngrams
    ),
}
