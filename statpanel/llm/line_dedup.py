"""Remove boilerplate lines that appear on many distinct sites, using only built-in Spark functions.

Each task builds a HyperLogLog sketch of the sites per line hash, and the aggregation merges the
sketches, so even a line on a third of all pages shuffles only one small row per task. Estimates far
from the threshold are trusted; lines near it get an exact distinct count. Joins on the line hash
shuffle narrow rows and are structured so that Spark can split skewed keys. Texts are never sorted,
and are shuffled (once) only if the line numbers to remove are too many to broadcast.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from statpanel.functions.columns import quoted
from statpanel.llm.expressions import WHITE_SPACE, bind
from statpanel.operators.combine import with_id_join_hint
from statpanel.storage.parquet import materialize

MIN_SITES = 5

# A sketch has m = 2 ** SKETCH_BITS registers and a relative standard error of 1.04 / sqrt(m).
SKETCH_BITS = 10

# Estimates within this many standard errors of the threshold are verified with an exact count.
SKETCH_MARGIN_STD_ERRORS = 6

# Hash table overhead per document, measured in ids and excluding its line numbers.
IDS_PER_ENTRY = 4


def find_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the zero-based line ``numbers`` that ``remove_boilerplate`` drops from each text.

    Results are keyed by ``doc_id`` and ``text_hash``. Texts with no lines to remove are omitted.
    """
    lines = materialize(_explode_line_hashes(docs, site))
    boilerplate = lines.join(
        _find_frequent_lines(lines, min_sites, sketch_bits), "line_hash"
    )
    if spare_first:
        boilerplate = boilerplate.filter(~col("doc_id").eqNullSafe(col("first_doc_id")))
    return boilerplate.groupBy("doc_id", "text_hash").agg(
        collect_set("number").alias("numbers")
    )


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: str = "source",
    min_sites: int = MIN_SITES,
    spare_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text`` and add ``n_removed_lines``.

    Lines are split on ``\\n`` and compared after trimming whitespace. Blank lines and null texts
    are always preserved. Null sites do not count towards the threshold, but their documents are
    still cleaned. Duplicates within a site count once. Texts are never truncated. Returns one row
    per input row, so duplicate rows get the same result and empty input gives empty output.
    Overwrites any existing ``n_removed_lines`` and preserves the other columns.

    With ``spare_first``, each line is kept in the document with the lowest ``doc_id`` containing
    it. This retains one copy of an article that is mirrored across many sites.
    """
    boilerplate = materialize(
        find_boilerplate(
            docs,
            site=site,
            min_sites=min_sites,
            spare_first=spare_first,
            sketch_bits=sketch_bits,
        )
    )
    size_in_ids = boilerplate.agg(F.sum(size("numbers") + IDS_PER_ENTRY)).first()[0]
    removals = with_id_join_hint(boilerplate, size_in_ids or 0)

    text = col("doc.text")
    line_numbers = col("removal.numbers")
    join_condition = expr(
        "doc.doc_id <=> removal.doc_id AND xxhash64(doc.text) = removal.text_hash"
    )
    joined = docs.alias("doc").join(removals.alias("removal"), join_condition, "left")
    columns = {
        name: col(f"doc.{quoted(name)}")
        for name in docs.drop("n_removed_lines").columns
    }
    columns["text"] = when(line_numbers.isNull(), text).otherwise(
        _remove_lines(text, line_numbers)
    )
    columns["n_removed_lines"] = coalesce(array_size(line_numbers), lit(0)).cast("long")
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _explode_line_hashes(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow row per non-blank line. The 128-bit hash makes collisions negligible."""
    keyed_docs = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), col(site).alias("site"), "text"
    )
    lines = keyed_docs.select(
        "*", posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    return lines.filter(col("line").rlike(f"[^{WHITE_SPACE}]")).select(
        "doc_id",
        "text_hash",
        "site",
        "number",
        unhex(md5(trimmed_line)).alias("line_hash"),
    )


def _find_frequent_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line_hash`` and ``first_doc_id`` for lines found on at least ``min_sites`` sites."""
    sketch = hll_sketch_agg(
        when(col("site").isNotNull(), xxhash64("site")), sketch_bits
    )
    site_estimates = lines.groupBy("line_hash").agg(
        hll_sketch_estimate(sketch).alias("estimate"),
        F.min("doc_id").alias("first_doc_id"),
    )
    error_margin = math.ceil(
        min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    candidates = materialize(
        site_estimates.filter(col("estimate") >= min_sites - error_margin)
    )

    is_above_margin = col("estimate") >= min_sites + error_margin
    # Grouping by the join key would keep the aggregation in the join stage and prevent Spark from
    # splitting skewed keys. Grouping by a struct lets each task shuffle only its distinct sites.
    confirmed = (
        lines.join(candidates.filter(~is_above_margin), "line_hash")
        .select(struct("line_hash", "first_doc_id").alias("line"), "site")
        .groupBy("line")
        .agg(count_distinct("site").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .drop("estimate")
        .unionByName(confirmed.select("line.*"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return bind(split(text, "\n"), join_remaining_lines)
