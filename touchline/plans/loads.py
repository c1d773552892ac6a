"""Load jobs: typed relational rows and raw wide-column rows.

Each function returns the rows that the load writes; the ``load_*_to``
variants also write them to a target supplied by the caller.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import parse_join_date
from touchline.functions.money import (
    fixed_scale_value,
    fixed_scale_wage,
    unit_aware_value,
    unit_aware_wage,
)
from touchline.operators.cleaning import cleaned_players, lowercase_columns
from touchline.operators.csv_lines import classify_lines, quarantined_lines, typed_players
from touchline.plans.ingest import ingest_cells, ingest_lines
from touchline.schema import RELATIONAL_COLUMNS
from touchline.session import run_folder
from touchline.sources.sinks import CASSANDRA_FORMAT, write_quarantine, write_relational, write_wide_column
from touchline.sources.tables import read_player_csv_lines, read_players


def relational_rows(players: DataFrame, unit_aware: bool = False) -> DataFrame:
    """Rows with club and position, nine typed columns in load order.

    By default money is read at a fixed scale: the number is rounded half up
    and multiplied by 1,000 (wage) or 1,000,000 (value) whatever its unit,
    so '€600K' becomes a value of 600,000,000. With ``unit_aware`` the K and M
    units are applied and amounts are whole euros.
    """
    wage = unit_aware_wage("wage") if unit_aware else fixed_scale_wage("wage")
    value = unit_aware_value("value") if unit_aware else fixed_scale_value("value")
    typed = {
        "overall": F.col("overall").try_cast("int"),
        "wage": wage,
        "value": value,
        "joined": parse_join_date("joined"),
    }
    return cleaned_players(players).select(
        *[typed.get(c, F.col(c)).alias(c) for c in RELATIONAL_COLUMNS]
    )


def load_relational(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational_rows(read_players(spark, data_dir))


def load_relational_unit_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational_rows(read_players(spark, data_dir), unit_aware=True)


def load_relational_to(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    properties: Mapping[str, str],
    unit_aware: bool = False,
) -> None:
    """Read the export and write the typed rows over JDBC; fails without
    writing when the table already exists."""
    write_relational(relational_rows(read_players(spark, data_dir), unit_aware), url, table, properties)


def wide_column_rows(players: DataFrame) -> DataFrame:
    """Every row and column, names lower-cased; no filter, no conversion."""
    return lowercase_columns(players)


def load_wide_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_column_rows(read_players(spark, data_dir))


def load_wide_column_to(
    spark: SparkSession, data_dir: str, keyspace: str, table: str, fmt: str = CASSANDRA_FORMAT
) -> None:
    write_wide_column(wide_column_rows(read_players(spark, data_dir)), keyspace, table, fmt)


def _csv_players(spark: SparkSession, data_dir: str, quarantine_dir: str | None) -> DataFrame:
    return ingest_lines(read_player_csv_lines(spark, data_dir), quarantine_path=quarantine_dir)


def load_relational_from_csv(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Relational rows from the raw CSV export lines (bad lines set aside)."""
    return relational_rows(_csv_players(spark, data_dir, quarantine_dir))


def load_wide_column_from_csv(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Wide-column rows from the raw CSV export lines (bad lines set aside)."""
    return wide_column_rows(_csv_players(spark, data_dir, quarantine_dir))


def load_wide_column_all_csv_columns(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every field of the raw CSV export lines under the name its file's header
    gives it, known or not, one row per cell. Lines with an open quote or another
    field count are set aside."""
    output = run_folder(spark, "named-cells")
    ingest_cells(read_player_csv_lines(spark, data_dir), lambda cells: cells.write.parquet(output), quarantine_dir)
    return spark.read.parquet(output)


def load_relational_from_csv_to(
    spark: SparkSession,
    data_dir: str,
    url: str,
    table: str,
    properties: Mapping[str, str],
    quarantine_dir: str,
    unit_aware: bool = False,
) -> None:
    """Type the raw CSV export lines, write the relational rows over JDBC
    (failing before anything is written when the table exists), then write
    the bad lines to ``quarantine_dir``. The lines are classified once."""
    lines = read_player_csv_lines(spark, data_dir)
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_relational(relational_rows(typed_players(classified), unit_aware), url, table, properties)
        write_quarantine(quarantined_lines(classified), quarantine_dir, lines)
    finally:
        classified.unpersist()


def load_wide_column_from_csv_to(
    spark: SparkSession,
    data_dir: str,
    keyspace: str,
    table: str,
    quarantine_dir: str,
    fmt: str = CASSANDRA_FORMAT,
) -> None:
    """Type the raw CSV export lines, copy every row to the wide-column table
    and write the bad lines to ``quarantine_dir``."""
    lines = read_player_csv_lines(spark, data_dir)
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_wide_column(wide_column_rows(typed_players(classified)), keyspace, table, fmt)
        write_quarantine(quarantined_lines(classified), quarantine_dir, lines)
    finally:
        classified.unpersist()


def reconcile_relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts: rows read, dropped (no club or position), loaded, and
    loaded rows whose joined, wage or value text the load turns into null."""
    p = read_players(spark, data_dir)
    loaded = F.col("club").isNotNull() & F.col("position").isNotNull()

    def bad(text: str, converted) -> F.Column:
        return F.count(F.when(loaded & F.col(text).isNotNull() & converted.isNull(), 1))

    return p.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.count(F.when(~loaded, 1)).alias("dropped_rows"),
        F.count(F.when(loaded, 1)).alias("loaded_rows"),
        bad("joined", parse_join_date("joined")).alias("bad_joined"),
        bad("wage", fixed_scale_wage("wage")).alias("bad_wage"),
        bad("value", fixed_scale_value("value")).alias("bad_value"),
    )
