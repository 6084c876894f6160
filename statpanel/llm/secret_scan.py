"""Find and redact secrets using built-in Spark functions and no shuffle.

Three regex patterns detect secrets with a known format. In addition, every long run of key-like
characters is tested for randomness and treated as a secret unless the tests show that it has
structure. Within each text, the false discovery rate of these rejections is controlled by a weighted
Benjamini-Hochberg procedure (Genovese, Roeder and Wasserman, 2006). Weights decrease with length:
the tests have low power on short tokens, which therefore need a higher p-value to be flagged, while
long tokens are ruled out only on strong evidence.
"""

import operator
from codecs import BOM_UTF32_BE
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from statpanel.llm.expressions import (
    bind,
    element_or_zero,
    prefix_scan,
    text_or_empty,
    with_struct_fields,
)
from statpanel.llm.randomness import randomness_p_value, benjamini_hochberg_threshold


class SecretPattern(NamedTuple):
    """A regex, the index of its last group (which captures the secret), and that group's minimum length."""

    regex: str
    group: int = 0
    min_length: int = 1


PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)"""
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{16,}"),
    "hex": SecretPattern("[0-9a-f]{24,}"),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

# Prefilter: every assignment has this operator, which is much faster to search for than the keywords.
ASSIGNMENT_SIGN = r"""[:=](?<=(?i:password|passwd|secret|token|key|["'\x20]).)"""

# Test both base64 runs and the alphanumeric runs inside them,
# because keys often follow a prefix or are embedded in a path.
MIN_TOKEN_LENGTH = 20
BASE64_RUN, BASE62_RUN = (
    SecretPattern(f"(?<!{char_class}){char_class}{{{MIN_TOKEN_LENGTH},}}")
    for char_class in (r"[\w+/-]", r"\p{Alnum}")
)

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of every secret in ``text``.

    Positions are zero-based code point offsets with an exclusive end. Spans are sorted by start,
    then in ``SECRET_KINDS`` order. Pattern spans may overlap; a ``random`` span contained in another
    span is dropped. Null or empty text yields no spans, and texts are never truncated. Each input
    row produces one output row, so duplicate rows get the same result and empty input gives empty
    output. An existing ``secrets`` column is overwritten; other columns are preserved.

    An assignment's span covers only its value, or starts at its keyword if ``whole_matches`` is set.
    """
    spans = bind(
        text_or_empty(),
        lambda x: _find_secret_spans(x, false_discovery_rate, whole_matches),
    )
    return with_struct_fields(docs, ["secrets"], struct(spans))


def redact_secrets(
    docs: DataFrame,
    placeholder: str = PLACEHOLDER,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlapping secrets.

    No rows are dropped. Text without secrets is unchanged, so null text stays null.
    """

    def redact(text: Column) -> Column:
        spans = _find_secret_spans(text, false_discovery_rate)
        return bind(
            spans, lambda x: when(size(x) > 0, _mask_spans(text, x, placeholder))
        )

    return docs.withColumn("text", coalesce(bind(text_or_empty(), redact), "text"))


def _find_secret_spans(text: Column, fdr: float, whole: bool = False) -> Column:
    """Find secret spans. All kinds except assignments lie in long base64 runs, so only search there."""

    def find_spans(runs: Column) -> Column:
        def find_in_runs(pattern: SecretPattern) -> Column:
            return flatten(
                transform(
                    runs, lambda x: _find_match_spans(x["value"], pattern, x["start"])
                )
            )

        assignment_text = when(text.rlike(ASSIGNMENT_SIGN), text).otherwise("")
        candidates = concat(runs, flatten(transform(runs, _find_alphanumeric_subruns)))
        return concat(
            to_sortable(
                bind(
                    assignment_text,
                    lambda x: _find_match_spans(x, PATTERNS["assign"], whole=whole),
                ),
                "assign",
            ),
            to_sortable(find_in_runs(PATTERNS["access"]), "access"),
            to_sortable(find_in_runs(PATTERNS["hex"]), "hex"),
            to_sortable(
                bind(candidates, lambda tokens: _filter_random_tokens(tokens, fdr)),
                RANDOM_KIND,
            ),
        )

    def to_sortable(matches: Column, kind: str) -> Column:
        """Convert matches to span structs that sort by start, then by descending length."""
        return transform(
            matches,
            lambda x: struct(
                x["start"].alias("start"),
                (-x["end"]).alias("negated_end"),
                lit(SECRET_KINDS.index(kind)).alias("rank"),
                x["end"].alias("end"),
            ),
        )

    spans = sort_array(bind(_find_match_spans(text, BASE64_RUN), find_spans))
    return _sort_and_label_spans(bind(spans, _drop_covered_random_spans))


def _find_match_spans(
    text: Column, pattern: SecretPattern, offset: Column | int = 0, whole: bool = False
) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each matched secret, shifted by ``offset``.

    Spark cannot return the positions of all matches, so they are computed as a prefix sum of the
    match and gap lengths. If ``whole`` is set, each span covers the full match.
    """
    regex = lit(pattern.regex)

    def build_span(value: Column, end: Column) -> Column:
        end = offset + end
        start = end - length(value)
        return struct(start.alias("start"), end.alias("end"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = bind(lengths, lambda x: prefix_scan(x, operator.add))
        values = (
            regexp_extract_all(text, regex, pattern.group) if pattern.group else matches
        )

        def filter_by_min_length(secrets: Column) -> Column:
            spans = zip_with(matches if whole else secrets, ends, build_span)
            return F.filter(
                spans, lambda _, i: length(get(secrets, i)) >= pattern.min_length
            )

        return when(size(matches) > 0, bind(values, filter_by_min_length)).otherwise(
            array()
        )

    return bind(regexp_extract_all(text, regex, 0), locate_matches)


def _find_alphanumeric_subruns(run: Column) -> Column:
    """Return the long alphanumeric runs inside a base64 run, excluding the run itself."""
    subruns = _find_match_spans(run["value"], BASE62_RUN, run["start"])
    return F.filter(
        subruns, lambda x: x["end"] - x["start"] < run["end"] - run["start"]
    )


def _filter_random_tokens(tokens: Column, fdr: float) -> Column:
    """Keep the tokens for which the randomness hypothesis is not rejected."""

    def weighted_p_value(token: Column) -> Column:
        weight = (MIN_TOKEN_LENGTH / length(token["value"])) ** 2
        return randomness_p_value(token["value"]) / weight

    def filter_by_p_value(p_values: Column) -> Column:
        threshold = benjamini_hochberg_threshold(p_values, fdr)
        return bind(
            threshold,
            lambda cutoff: F.filter(tokens, lambda _, i: get(p_values, i) > cutoff),
        )

    return bind(transform(tokens, weighted_p_value), filter_by_p_value)


def _running_max_ends(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return bind(spans["end"], lambda ends: prefix_scan(ends, greatest))


def _drop_covered_random_spans(spans: Column) -> Column:
    def drop_covered(max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda x, i: (x["rank"] < len(PATTERNS))
            | (x["end"] > element_or_zero(max_ends, i - 1)),
        )

    return bind(_running_max_ends(spans), drop_covered)


def _sort_and_label_spans(spans: Column) -> Column:
    def select_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    def label_span(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span["rank"])
        return struct(kind.alias("kind"), *select_fields(span, "start", "end"))

    sortable = transform(
        spans, lambda span: struct(*select_fields(span, "start", "rank", "end"))
    )
    return transform(sort_array(sortable), label_span)


def _mask_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Mask the spans by joining the text around them with the placeholder.

    The text is sliced as fixed-width UTF-32, so finding an offset needs no scan from the start.
    """

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")

        def slice_before_span(span: Column, i: Column) -> Column:
            prev_end = element_or_zero(max_ends, i - 1)
            return when(span["start"] >= prev_end, slice_text(prev_end, span["start"]))

        tail = slice_text(array_max(max_ends), length(text))
        return concat_ws(placeholder, transform(spans, slice_before_span), tail)

    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return bind(
        utf32_text,
        lambda utf32: bind(
            _running_max_ends(spans), lambda x: build_masked_text(utf32, x)
        ),
    )
