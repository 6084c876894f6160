"""Decode a run's input documents in a single pass and report data quality findings."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exists, expr, lit

from statpanel.domain import (
    AGE_GROUPS,
    INCOME_BAND_HEADERS,
    INCOME_BANDS,
    LOCATION_HEADER,
    POLICY_COLUMNS,
    POLICY_COUNTS,
    SHARES,
)
from statpanel.functions.cells import is_malformed, parse_number
from statpanel.operators import filter_any_of, union_by_name
from statpanel.plans.estimates import ESTIMATE_TYPES
from statpanel.session import run_concurrently, create_small_df
from statpanel.sources import reports
from statpanel.sources.decoded import filter_data_rows
from statpanel.sources.documents import (
    NoDocumentsError,
    read_payloads,
    read_reports,
    repartition_documents,
)
from statpanel.sources.payloads import expected_dataset_headers, decode_payloads
from statpanel.sources.report_scans import SHARE_COLUMNS, extract_file_year
from statpanel.sources.tables import PAYLOADS, REPORTS, SCHEMAS
from statpanel.storage import files
from statpanel.storage.parquet import side_by_side, store_table, write_table
from statpanel.storage.workspace import checkpoint

INVALID_CELL = "junk cell"

# Flags stored rows that have a data quality finding.
HAS_FINDING_COLUMN = "_troubled"


@dataclass(frozen=True)
class DocumentKind:
    """A document type (API response or report), with its reader and its ID and name columns."""

    table: str
    id_col: str
    name_col: str
    read: Callable[[SparkSession, str], DataFrame]


RESPONSES = DocumentKind(PAYLOADS, "payload_id", "dataset", read_payloads)
REPORT_EXPORTS = DocumentKind(REPORTS, "file_id", "file_name", read_reports)
DOCUMENT_KINDS = (RESPONSES, REPORT_EXPORTS)


@dataclass(frozen=True, eq=False)
class Layout:
    """A document schema: its numeric column types and, for reports, its column binding."""

    name: str
    kind: DocumentKind
    numbers: Mapping[str, str]
    binding: Callable[[], reports.ColumnBinding] | None = None


@dataclass(frozen=True)
class Feed:
    """A table input: documents matching the given dataset or file names and a SQL condition.

    ``only`` maps columns to the values a row must have to be used by the table. Other rows are
    still checked for malformed values, but need not be stored.
    """

    layout: Layout
    names: tuple[str, ...]
    condition: str = "true"
    only: Mapping[str, Sequence[object]] = field(default_factory=dict, hash=False)

    def selects(self) -> Column:
        """Return a predicate matching the feed's documents and the rows decoded from them."""
        return col(self.layout.kind.name_col).isin(*self.names) & expr(self.condition)

    def uses(self, columns: Mapping[str, Column]) -> Column:
        """Return a predicate for the decoded rows the table needs, comparing numbers by value."""
        predicate = self.selects()
        for name, values in self.only.items():
            dtype = self.layout.numbers.get(name)
            predicate &= (
                parse_number(columns[name], dtype) if dtype else columns[name]
            ).isin(*values)
        return predicate


def _double_types(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, "double")


ESTIMATES = Layout("estimates", RESPONSES, ESTIMATE_TYPES)
POLICY = Layout(
    "policy",
    REPORT_EXPORTS,
    dict.fromkeys(POLICY_COUNTS, "bigint"),
    partial(reports.by_position, POLICY_COLUMNS),
)
COVERAGE = Layout(
    "coverage",
    REPORT_EXPORTS,
    _double_types(SHARES),
    lambda: reports.by_name(SHARE_COLUMNS, extract_file_year()),
)
INCOME = Layout(
    "income",
    REPORT_EXPORTS,
    _double_types(INCOME_BANDS),
    partial(reports.by_name, LOCATION_HEADER | INCOME_BAND_HEADERS),
)
AGES = Layout(
    "ages", REPORT_EXPORTS, _double_types(AGE_GROUPS), reports.by_year_and_group
)
LIMITS = Layout(
    "limits",
    REPORT_EXPORTS,
    _double_types(["elig_limit"]),
    partial(reports.by_period, "elig_limit"),
)

DocumentLoader = Callable[[DocumentKind], DataFrame]


def make_document_loader(
    spark: SparkSession, source: str, kinds: Iterable[DocumentKind] = DOCUMENT_KINDS
) -> DocumentLoader:
    """Return a loader for the documents in ``source``.

    A missing kind loads as an empty DataFrame. Raises ``NoDocumentsError`` if all are missing.
    """
    dfs_by_kind, errors = {}, []
    for kind in dict.fromkeys(kinds):
        try:
            dfs_by_kind[kind] = kind.read(spark, source)
        except NoDocumentsError as error:
            dfs_by_kind[kind] = create_small_df(spark, [], SCHEMAS[kind.table])
            errors.append(error)
    if len(errors) == len(dfs_by_kind):
        raise errors[0]
    return dfs_by_kind.__getitem__


@dataclass(frozen=True)
class DecodedFeeds:
    """The decoded documents of one run, keyed by layout."""

    tables: Mapping[Layout, DataFrame]

    def rows(self, feed: Feed) -> DataFrame:
        """Return a feed's stored data rows as text. May include rows stored for other tables."""
        return (
            filter_data_rows(self.tables[feed.layout])
            .filter(feed.selects())
            .drop(HAS_FINDING_COLUMN)
        )

    def write_findings(
        self, feeds: Iterable[Feed], path: str, keep: Sequence[DocumentKind] = ()
    ) -> None:
        """Write the feeds' data quality findings, with a ``problem`` and the offending ``text``.

        Documents that are unusable or lack a column have ``row_no`` 0. Malformed values are
        reported with their row number, ``column_name`` and, for reports, ``period``. All rows are
        validated, including unpublished ones. Existing findings at ``path`` are overwritten, except
        those for the document kinds in ``keep``.
        """
        layout_filters = _build_layout_filters(feeds)
        candidates_df = union_by_name(
            _get_candidate_findings(
                layout, self.tables[layout].filter(col(HAS_FINDING_COLUMN) & predicate)
            )
            for layout, predicate in layout_filters.items()
        )
        dtypes = sorted(
            {dtype for layout in layout_filters for dtype in layout.numbers.values()}
        )
        is_invalid = reduce(
            or_,
            ((col("dtype") == dtype) & is_malformed("text", dtype) for dtype in dtypes),
        )
        findings_df = candidates_df.filter(expr("row_no = 0") | is_invalid).drop(
            "dtype"
        )
        if keep:
            existing_df = findings_df.sparkSession.read.schema(
                findings_df.schema
            ).parquet(path)
            retained_df = filter_any_of(
                existing_df, "input_table", [kind.table for kind in keep]
            )
            # Checkpoint the retained findings first, since the write overwrites their source files.
            findings_df = findings_df.union(checkpoint(retained_df))
        # Findings are rare, so rebalance to avoid writing a nearly empty file per task.
        write_table(findings_df.hint("rebalance"), path)


def _build_layout_filters(feeds: Iterable[Feed]) -> dict[Layout, Column]:
    """Build a predicate per layout that matches documents belonging to any of its feeds."""
    by_layout: dict[Layout, list[Column]] = {}
    for feed in dict.fromkeys(feeds):
        by_layout.setdefault(feed.layout, []).append(feed.selects())
    return {layout: reduce(or_, predicates) for layout, predicates in by_layout.items()}


def _get_candidate_findings(layout: Layout, decoded: DataFrame) -> DataFrame:
    """Return one row per invalid document and one per numeric cell, with its expected ``dtype``."""
    stack_args = ", ".join(
        f"'{name}', '{dtype}', {name}" for name, dtype in layout.numbers.items()
    )
    stack_expr = (
        f"stack({len(layout.numbers) + 1}, NULL, NULL, rejected_text, {stack_args})"
    )
    period_expr = next(
        (name for name in ("period", "year") if name in decoded.columns), "NULL"
    )
    return decoded.selectExpr(
        f"'{layout.kind.table}' AS input_table",
        f"{layout.kind.id_col} AS input_id",
        "batch_id",
        f"{layout.kind.name_col} AS input_name",
        "row_no",
        f"string({period_expr}) AS period",
        f"if(row_no = 0, problem, '{INVALID_CELL}') AS problem",
        f"{stack_expr} AS (column_name, dtype, text)",
    ).filter("(row_no = 0) = (column_name IS NULL)")


def _has_finding(layout: Layout, columns: Mapping[str, Column]) -> Column:
    """Return a predicate for decoded rows with a document-level error or a malformed value."""

    def has_malformed_value(dtype: str) -> Column:
        # Repeating the check per column makes the generated code too large for the JIT compiler.
        values = array(
            *(
                columns[name]
                for name, col_type in layout.numbers.items()
                if col_type == dtype
            )
        )
        return exists(values, lambda value: is_malformed(value, dtype))

    return reduce(
        or_,
        map(has_malformed_value, sorted(set(layout.numbers.values()))),
        col("row_no") == 0,
    )


def _is_used(
    layout: Layout, columns: Mapping[str, Column], feeds: Iterable[Feed]
) -> Column:
    """Return a predicate for decoded rows used by any feed with this layout."""
    return reduce(or_, (feed.uses(columns) for feed in feeds if feed.layout is layout))


def decode_feeds(
    spark: SparkSession, documents: DocumentLoader, feeds: Iterable[Feed], folder: str
) -> DecodedFeeds:
    """Decode the feeds into tables in ``folder``, scanning each kind of document once.

    Decoding is the expensive part of a run. The result is stored as Parquet, partitioned by layout
    or dataset, so each chart reads only what it needs and executor loss does not trigger
    recomputation. Every row is validated in the same pass. Invalid rows go to separate partitions,
    the only ones scanned for findings. Valid rows are stored only if a feed uses them.
    """
    feeds = list(dict.fromkeys(feeds))
    layout_filters = _build_layout_filters(feeds)
    datasets = {
        name for feed in feeds if feed.layout is ESTIMATES for name in feed.names
    }
    max_partition_dirs = 2 * max(len(datasets), len(layout_filters))

    def materialize(
        flagged_df: DataFrame, is_used: Column, path: str, partition_col: str
    ) -> DataFrame:
        filtered_df = flagged_df.filter(is_used | col(HAS_FINDING_COLUMN))
        return store_table(
            filtered_df,
            path,
            [partition_col, HAS_FINDING_COLUMN],
            max_partition_dirs,
            own_turn=False,
        )

    def decode(kind: DocumentKind) -> dict[Layout, DataFrame]:
        kind_filters = {
            layout: predicate
            for layout, predicate in layout_filters.items()
            if layout.kind == kind
        }
        documents_df = repartition_documents(
            documents(kind).filter(reduce(or_, kind_filters.values()))
        )
        path = files.join(folder, kind.table)
        if kind == RESPONSES:
            decoded = decode_payloads(documents_df, needed=expected_dataset_headers())
            columns = {name: col(name) for name in decoded.columns}
            flagged_df = decoded.withColumn(
                HAS_FINDING_COLUMN, _has_finding(ESTIMATES, columns)
            )
            return {
                ESTIMATES: materialize(
                    flagged_df, _is_used(ESTIMATES, columns, feeds), path, "dataset"
                )
            }
        multi_binding = reports.MultiLayoutBinding(
            [
                (predicate, layout.binding())
                for layout, predicate in kind_filters.items()
            ]
        )
        is_used = has_finding = lit(False)
        for index, layout in enumerate(kind_filters):
            matches_layout = col(reports.LAYOUT_COLUMN) == index
            columns = multi_binding.cells_of(index)
            is_used |= matches_layout & _is_used(layout, columns, feeds)
            has_finding |= matches_layout & _has_finding(layout, columns)
        flagged_df = multi_binding.decode(documents_df).withColumn(
            HAS_FINDING_COLUMN, has_finding
        )
        stored_df = materialize(flagged_df, is_used, path, reports.LAYOUT_COLUMN)
        return dict(zip(kind_filters, multi_binding.separate(stored_df), strict=True))

    kinds = dict.fromkeys(layout.kind for layout in layout_filters)
    with side_by_side(spark, max_partition_dirs):
        tables = run_concurrently(spark, [partial(decode, kind) for kind in kinds])
    return DecodedFeeds(reduce(or_, tables))
