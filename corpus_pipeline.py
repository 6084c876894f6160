"""Five-stage pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py run corpus/ stages/ --save sequences/

Each stage consumes the output of the previous one. All but the last return only the columns of the
``documents`` table. See the operators' docstrings for how nulls, duplicate rows and very long texts
are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from statpanel import cli
from statpanel.llm.corpus import read_documents
from statpanel.llm.jobs import THRESHOLD, quality_model, with_checksums
from statpanel.llm.line_dedup import remove_boilerplate
from statpanel.llm.near_dedup import drop_near_duplicates
from statpanel.llm.packing import pack_documents
from statpanel.llm.quality_classifier import score_quality
from statpanel.llm.secret_scan import redact_secrets
from statpanel.llm.text_measures import WORD_PATTERN
from statpanel.llm.tokenizing import TokenizerFile
from statpanel.storage import files
from statpanel.storage.parquet import store_table
from statpanel.storage.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, such as those with no words."""
    scored = score_quality(docs, quality_model(spark, sf_dir))
    return scored.filter(col("score") >= THRESHOLD).select(*DOCUMENT_COLUMNS)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents that contained only boilerplate.

    Each such line is kept in the first document containing it, so mirrored articles are not lost.
    """
    cleaned = remove_boilerplate(docs.select(*DOCUMENT_COLUMNS), spare_first=True)
    return _recompute_char_count(
        cleaned.filter((col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder."""
    return _recompute_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token IDs and position."""
    return with_checksums(pack_documents(docs, TokenizerFile.read()))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents, writing each result as Parquet under ``output``."""
    output_dir = resolve_output_folder(spark, output)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), files.join(output_dir, name))
    return docs


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    cli.main(jobs=[run])
