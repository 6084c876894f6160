"""Build small corpora for tests. All words, sites and credentials here are synthetic."""

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from statpanel.session import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu än ço ñe".split()

# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    score kept secrets token_ids decoded n_tokens tokenizer failed_rule n_words n_removed_lines line
    number numbers site text_hash line_hash sketch digest pivot component label start code doc a.b
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate seeded random text with negligible repetition."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\n\nTwo  words\r\n",
    "no\xa0break and\x1cother\x85spaces \x00 stay",
    "İstanbul ΟΔΟΣ ǅ ß e\u0301 \u0301 漢字かな 🙂👍🏽 ½ ² µ",
    "x" * 30_000,
    generate_text(0, 60_000),
]


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame, defaulting to sequential IDs from 0 and a single source."""
    ids = range(len(texts)) if ids is None else ids
    sources = ["site"] * len(texts) if sources is None else sources
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_small_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES``, with its name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def collect_ordered_by_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def write_source(source_dir: Path, **tables: DataFrame) -> str:
    """Write each table as a Parquet file in ``source_dir`` and return the directory path."""
    source_dir.mkdir(exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), source_dir / f"{name}.parquet")
    return str(source_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark config values and unset them on exit. Previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)
