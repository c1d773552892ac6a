"""Raw CSV export jobs: typed rows, quarantined lines, per-file summaries and
per-file schema drift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from touchline.operators import csv_lines
from touchline.session import run_folder
from touchline.sources.sinks import read_quarantine, write_quarantine
from touchline.sources.tables import read_player_csv_lines


def ingest_lines(lines: DataFrame, output_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Typed player rows from raw export lines, columns bound by header name, as written
    to a new table. The quarantined lines are written from the same pass over the lines.
    Paths that are not given lie in a new run folder."""
    spark = lines.sparkSession
    output_path = output_path or run_folder(spark, "typed-players")
    classified = csv_lines.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv_lines.typed_players(classified).write.mode("errorifexists").parquet(output_path)
        write_quarantine(csv_lines.quarantined_lines(classified), quarantine_path or run_folder(spark, "quarantine"), lines)
    finally:
        classified.unpersist()
    return spark.read.parquet(output_path)


def ingest_cells(lines: DataFrame, write_cells: Callable[[DataFrame], None], quarantine_path: str | None = None) -> None:
    """Hand every field of the raw export lines to ``write_cells``, one row per cell, and
    write the lines with an open quote or another field count to the quarantine. Headers
    are checked before anything is written, and lines are parsed once."""
    headers = csv_lines.stored_headers(lines)
    classified = csv_lines.classify_lines(lines, headers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_cells(csv_lines.named_cells(lines, headers, classified))
        write_quarantine(csv_lines.incomplete_lines(classified), quarantine_path or run_folder(lines.sparkSession, "quarantine"), lines)
    finally:
        classified.unpersist()


def ingest_player_csv(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Typed player rows from the stored export lines (see ``ingest_lines``)."""
    return ingest_lines(read_player_csv_lines(spark, data_dir), output_path, quarantine_path)


def quarantine_bad_csv_lines(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """The lines that can't become a player row, as written to the quarantine."""
    quarantine_path = quarantine_path or run_folder(spark, "quarantine")
    lines = read_player_csv_lines(spark, data_dir)
    write_quarantine(csv_lines.quarantined_lines(csv_lines.classify_lines(lines)), quarantine_path, lines)
    return read_quarantine(spark, quarantine_path)


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.schema_drift(read_player_csv_lines(spark, data_dir))


def csv_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.file_summary(read_player_csv_lines(spark, data_dir))
