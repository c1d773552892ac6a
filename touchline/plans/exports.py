"""Jobs over CSV export files on a file system, for deployments that receive
the player export as CSV rather than as stored tables.

Export columns are bound to the player table by name (snake case), so
exports with extra, missing or reordered columns work the same. Lines that can't
be loaded are written to ``quarantine_dir``, by default a new run folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.csv_lines import classify_lines, quarantined_lines, typed_players
from touchline.plans.ingest import ingest_cells, ingest_lines
from touchline.plans.loads import relational_rows
from touchline.plans.reports import reports_for
from touchline.session import run_folder
from touchline.sources.csv_files import cast_export_columns, read_export_lines, read_player_csv
from touchline.sources.sinks import CASSANDRA_FORMAT, write_quarantine, write_relational, write_wide_column


def read_export(
    spark: SparkSession, csv_path: str, infer_types: bool = False, quarantine_dir: str | None = None
) -> DataFrame:
    """The export as player rows. By default each file's columns are bound by
    its own header, so the files of a folder may differ; lines that can't become
    a player row are set aside. With ``infer_types`` Spark's CSV reader infers the
    types (one extra pass), which needs files of one layout."""
    if not infer_types:
        return ingest_lines(read_export_lines(spark, csv_path), quarantine_path=quarantine_dir)
    return cast_export_columns(read_player_csv(spark, csv_path, infer_types=infer_types))


def reports_from_export(
    spark: SparkSession,
    csv_path: str,
    slots_path: str,
    output_dir: str,
    infer_types: bool = False,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """Answer the six questions from CSV export files and write the reports.
    ``slots_path`` is a Parquet formation slot table."""
    return reports_for(read_export(spark, csv_path, infer_types, quarantine_dir), spark.read.parquet(slots_path), output_dir)


def relational_load_from_export(
    spark: SparkSession,
    csv_path: str,
    url: str,
    table: str,
    properties: Mapping[str, str],
    unit_aware: bool = False,
    quarantine_dir: str | None = None,
) -> None:
    """Load typed rows from CSV export files into a JDBC table (fails when the
    table exists)."""
    quarantine_dir = quarantine_dir or run_folder(spark, "quarantine")
    lines = read_export_lines(spark, csv_path)
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_relational(relational_rows(typed_players(classified), unit_aware), url, table, properties)
        write_quarantine(quarantined_lines(classified), quarantine_dir, lines)
    finally:
        classified.unpersist()


def wide_column_load_from_export(
    spark: SparkSession,
    csv_path: str,
    keyspace: str,
    table: str,
    fmt: str = CASSANDRA_FORMAT,
    quarantine_dir: str | None = None,
) -> None:
    """Copy every field of the CSV export files to a wide-column table, one row
    per cell, under the column name that its own file's header gives it."""
    ingest_cells(read_export_lines(spark, csv_path), lambda cells: write_wide_column(cells, keyspace, table, fmt), quarantine_dir)
