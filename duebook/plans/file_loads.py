"""Load and audit the files delivered by partners.

``allocation_dir`` and ``drop_dir`` must point to existing folders. If either is omitted, its files
are read from the archive table ``drop_files``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.errors import MissingInputError, MissingKeyError
from duebook.functions.aggregates import TOTAL_TYPE, money_total, total
from duebook.functions.keys import KEY, row_fingerprint
from duebook.functions.parsing import DEFAULT_FORMAT, NAMED_FORMATS, parse_with_format
from duebook.operators.columns import drop_nulls, union_by_name
from duebook.sources.decoding import UNREADABLE
from duebook.sources.feeds import (
    CALL_TIMES,
    PAYMENT_DATES,
    typed_calls,
    typed_payments,
    with_date_formats,
)
from duebook.sources.files import LOADED, DecodedFolder, load_status
from duebook.sources.folders import (
    ALLOCATION_FOLDER,
    DROP_FOLDER,
    WORKBOOK_FORMATS,
    open_folder,
)
from duebook.sources.layouts import ALLOCATION, CALLS, PAYMENT_HEADERS, PAYMENTS, Layout
from duebook.sources.outputs import OutputFolder
from duebook.sources.scratch import stage
from duebook.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)

# The only columns of each export that the features and live totals read.
SUMMARISED_COLUMNS = {
    PAYMENTS: (KEY, "amt_payment", *PAYMENT_DATES),
    CALLS: (KEY, *CALL_TIMES, "disposition"),
}


def drop_folder_manifest(
    spark: SparkSession,
    source: Source,
    *,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a manifest of every file in the drop folder: loaded as payments or calls, or skipped with a reason."""
    outputs = OutputFolder(spark, output_dir)
    statuses = file_statuses(_read_drop_folder(spark, source, drop_dir))
    manifest = outputs.write_table("drop_folder_manifest", statuses.hint("rebalance"))
    report_skipped_files(unused_files(manifest), DROP_FOLDER, outputs)
    return manifest.drop("reason")


def load_payment_files(
    spark: SparkSession,
    source: Source,
    *,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load all payment exports into one typed table, with the source file and row of each record.

    Unparseable values become null and their rows are kept.
    """
    exports = _read_drop_folder(spark, source, drop_dir, PAYMENTS)
    return _load_feed(
        exports, PAYMENTS, typed_payments, date_formats, OutputFolder(spark, output_dir)
    )


def load_call_files(
    spark: SparkSession,
    source: Source,
    *,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Load all dialer exports into one typed table, ignoring header case and order and allowing missing headers."""
    exports = _read_drop_folder(spark, source, drop_dir, CALLS)
    return _load_feed(
        exports, CALLS, typed_calls, date_formats, OutputFolder(spark, output_dir)
    )


def date_format_report(
    spark: SparkSession,
    source: Source,
    *,
    drop_dir: str | None = None,
    output_dir: str | None = None,
    date_formats: Sequence[str] = NAMED_FORMATS,
) -> DataFrame:
    """Report the detected formats, their time ranges and the unparsed cell count for each export and date column.

    Each cell is assigned the first format that parses it: the defaults, then ``date_formats`` in order. Additional
    formats therefore never override the defaults, and ``3/4/2025`` is always parsed as 4 March.
    """
    date_columns = {PAYMENTS: PAYMENT_DATES, CALLS: CALL_TIMES}
    outputs = OutputFolder(spark, output_dir)
    formats = [DEFAULT_FORMAT, *date_formats]
    parse_exprs = {
        f"as_{index}": parse_with_format(F.col("cell"), fmt)
        for index, fmt in enumerate(formats)
    }
    matched_format = F.coalesce(
        *(
            F.when(F.col(name).isNotNull(), fmt)
            for name, fmt in zip(parse_exprs, formats)
        )
    )
    with DecodedFolder(
        open_folder(open_tables(spark, source), DROP_FOLDER, drop_dir),
        needs=date_columns,
    ) as exports:
        cells = union_by_name(
            exports.rows(layout).unpivot("file_path", list(cols), "column_name", "cell")
            for layout, cols in date_columns.items()
        )
        report = (
            drop_nulls(cells, "cell")
            .withColumns(parse_exprs)
            .groupBy(
                "file_path",
                "column_name",
                F.coalesce(matched_format, F.lit("unparsed")).alias("date_format"),
            )
            .agg(
                F.count("*").alias("cell_count"),
                F.min(F.coalesce(*parse_exprs)).alias("first_time"),
                F.max(F.coalesce(*parse_exprs)).alias("last_time"),
            )
        )
        # Run this single scan first so the files are decoded once. The report's two scans would each decode them.
        report_skipped_files(unused_files(file_statuses(exports)), DROP_FOLDER, outputs)
        written_df = outputs.write_table("date_format_report", report)
    return written_df


def read_workbook_cells(
    spark: SparkSession,
    source: Source,
    *,
    allocation_dir: str | None = None,
    drop_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert the first sheet of every workbook into one table of non-null cells, regardless of schema."""
    outputs = OutputFolder(spark, output_dir)
    with DecodedFolder(
        _open_input_folders(open_tables(spark, source), allocation_dir, drop_dir),
        WORKBOOK_FORMATS,
    ) as workbooks:
        cells = outputs.write_table("workbook_cells", workbooks.cells())
        unreadable_files = workbooks.files().filter(F.col("status") == UNREADABLE)
        report_skipped_files(
            unreadable_files.select("file_path", "status", "reason"),
            "workbook",
            outputs,
        )
    return cells


def payment_header_mapping(
    spark: SparkSession, source: Source, *, drop_dir: str | None = None
) -> DataFrame:
    """Report how each readable file's headers map to payment columns, to help spot incorrect matches."""
    files = _read_drop_folder(spark, source, drop_dir).files()
    matches = files.select(
        "file_path",
        F.posexplode(PAYMENTS.claims(F.col("header"))).alias("index", "header"),
    )
    expected_header = F.get(
        F.lit([header for _, header, _ in PAYMENT_HEADERS]), "index"
    )
    return matches.filter(F.col("header").isNotNull()).select(
        "file_path",
        F.get(F.lit(list(PAYMENTS.columns)), "index").alias("column_name"),
        "header",
        F.when(F.lower("header") == F.lower(expected_header), "exact")
        .otherwise("substring")
        .alias("matched_by"),
    )


def header_drift_report(
    spark: SparkSession,
    source: Source,
    *,
    allocation_dir: str | None = None,
    drop_dir: str | None = None,
) -> DataFrame:
    """Report the file count, first and last seen times, and completeness of each header variant per folder."""
    files = _open_input_folders(open_tables(spark, source), allocation_dir, drop_dir)
    column_stats = DecodedFolder(files, needs={}, count_filled=True).column_fill()
    return column_stats.groupBy(
        F.substring_index("file_path", "/", 1).alias("folder"), "header"
    ).agg(
        F.count_if("opens_file").alias("file_count"),
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        total("size").alias("data_rows"),
        total("filled").alias("filled_cells"),
    )


def resent_rows_by_file(
    spark: SparkSession, source: Source, *, drop_dir: str | None = None
) -> DataFrame:
    """Report the row count and payment amount that each loaded export duplicates from earlier files.

    The daily jobs do not deduplicate, so a copied or overlapping export inflates the master. Rows are compared by
    their typed values. Each is attributed to the first file containing it, by modification time and then path, and
    a file's remaining rows count as resent. This avoids pairwise file comparisons.
    """
    with _read_drop_folder(spark, source, drop_dir, PAYMENTS, CALLS) as exports:
        fingerprints = union_by_name(
            cast_columns(exports.rows(layout, "modified_at")).select(
                F.lit(layout.name).alias("feed"),
                "file_path",
                "modified_at",
                row_fingerprint(*map(F.col, layout.columns)).alias("line"),
                (F.col("amt_payment") if layout is PAYMENTS else F.lit(None)).alias(
                    "amount"
                ),
            )
            for layout, cast_columns in (
                (PAYMENTS, typed_payments),
                (CALLS, typed_calls),
            )
        )
        occurrences = stage(
            fingerprints.groupBy("feed", "line", "modified_at", "file_path").agg(
                F.count("*").alias("rows"), F.sum("amount").alias("amount")
            )
        )
    earliest_file = F.min(F.struct("modified_at", "file_path", "rows", "amount")).alias(
        "first"
    )
    first_occurrences = (
        occurrences.groupBy("feed", "line")
        .agg(earliest_file)
        .select(
            "feed",
            "first.file_path",
            F.col("first.rows").alias("new_rows"),
            F.col("first.amount").alias("new_amount"),
        )
    )
    return (
        union_by_name([occurrences, first_occurrences])
        .groupBy("feed", "file_path")
        .agg(
            total("rows").alias("data_rows"),
            (total("rows") - total("new_rows")).alias("resent_rows"),
            (money_total("amount") - money_total("new_amount"))
            .cast(TOTAL_TYPE)
            .alias("resent_amount"),
        )
    )


def report_skipped_files(
    skipped_files: DataFrame, kind: str, outputs: OutputFolder
) -> None:
    """Write a table of skipped files with their reasons, and log a warning if there are any."""
    table_name = f"skipped_{kind}_files"
    outputs.write_table(table_name, skipped_files.hint("rebalance"))
    if skipped_count := outputs.rows_written[table_name]:
        log.warning(
            "skipped %d files while reading %s; see %s",
            skipped_count,
            kind,
            outputs.location(table_name),
        )


def delivered_feed(
    delivery: DecodedFolder, layout: Layout, outputs: OutputFolder
) -> DataFrame:
    """Return the exports matching ``layout`` as a raw feed, with only the columns present in at least one file.

    If no files match, return an empty feed with all summarised columns.
    """
    columns = delivery.columns_delivered(layout) or SUMMARISED_COLUMNS[layout]
    report_skipped_files(delivery.skipped(layout), layout.name, outputs)
    return delivery.rows(layout).select(*columns)


def read_allocation_workbooks(files: DataFrame) -> DecodedFolder:
    """Read only the id column from the workbooks in an allocation folder."""
    return DecodedFolder(files, WORKBOOK_FORMATS, {ALLOCATION: ALLOCATION.columns})


def extract_allocation_rows(
    workbooks: DecodedFolder, outputs: OutputFolder
) -> DataFrame:
    """Extract the id cells from all allocation workbooks. At least one workbook must have an id column."""
    id_columns = workbooks.columns_delivered(ALLOCATION)
    report_skipped_files(workbooks.skipped(ALLOCATION), ALLOCATION.name, outputs)
    if id_columns:
        return workbooks.rows(ALLOCATION)
    if workbooks.files().isEmpty():
        raise MissingInputError("no allocation file was delivered")
    raise MissingKeyError(
        "no readable allocation workbook has a column of customer ids"
    )


def file_statuses(exports: DecodedFolder) -> DataFrame:
    """Return each file's payment and call load statuses, row count and skip reason."""
    return exports.files().select(
        "file_path",
        load_status(PAYMENTS).alias("payments_status"),
        load_status(CALLS).alias("calls_status"),
        "data_rows",
        "reason",
    )


def unused_files(statuses: DataFrame) -> DataFrame:
    """Filter the output of :func:`file_statuses` to files that neither feed loads."""
    unused_df = statuses.filter(
        (F.col("payments_status") != LOADED) & (F.col("calls_status") != LOADED)
    )
    reason = F.coalesce("reason", F.lit("no id column for payments or calls"))
    return unused_df.select(
        "file_path", F.col("payments_status").alias("status"), reason.alias("reason")
    )


def _read_drop_folder(
    spark: SparkSession, source: Source, drop_dir: str | None, *layouts: Layout
) -> DecodedFolder:
    """Read the drop folder, keeping only the columns of the given layouts."""
    files = open_folder(open_tables(spark, source), DROP_FOLDER, drop_dir)
    return DecodedFolder(files, needs={layout: layout.columns for layout in layouts})


def _open_input_folders(
    tables: Tables, allocation_dir: str | None, drop_dir: str | None
) -> DataFrame:
    paths = {ALLOCATION_FOLDER: allocation_dir, DROP_FOLDER: drop_dir}
    return union_by_name(
        open_folder(tables, name, path) for name, path in paths.items()
    )


def _load_feed(
    exports: DecodedFolder,
    layout: Layout,
    cast_columns: Callable[[DataFrame], DataFrame],
    date_formats: Sequence[str],
    outputs: OutputFolder,
) -> DataFrame:
    with exports:
        df = outputs.write_table(
            f"loaded_{layout.name}",
            cast_columns(with_date_formats(exports.rows(layout), date_formats)),
        )
        report_skipped_files(exports.skipped(layout), layout.name, outputs)
    return df
