"""Report jobs: the six squad questions, alone or all together.

Each function takes a SparkSession and the folder holding the tables, and
returns the answer as a DataFrame; ``run_reports`` can also write the report
lines.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from touchline.operators import questions
from touchline.operators.cleaning import cleaned_players
from touchline.operators.lineups import strongest_formation_club as _strongest
from touchline.operators.lineups import strongest_formation_club_distinct as _strongest_distinct
from touchline.operators.reports import REPORT_NAMES, report_lines
from touchline.plans.ingest import ingest_lines
from touchline.schema import SKILLS
from touchline.session import run_folder
from touchline.sources.sinks import read_reports, write_reports
from touchline.sources.tables import read_formation_slots, read_player_csv_lines, read_players

# Columns the six questions read; the cleaned rows keep only these.
REPORT_COLUMNS = [
    "club",
    "position",
    "overall",
    "value",
    "wage",
    "preferred_foot",
    "age",
    "player_id",
    *SKILLS,
]


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_players(read_players(spark, data_dir))


def top_left_foot_club(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.top_left_foot_club(_cleaned(spark, data_dir))


def left_foot_midfielder_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.left_foot_midfielder_leaders(_cleaned(spark, data_dir))


def strongest_formation_club(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strongest(_cleaned(spark, data_dir), read_formation_slots(spark, data_dir))


def strongest_formation_club_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _strongest_distinct(_cleaned(spark, data_dir), read_formation_slots(spark, data_dir))


def value_vs_wage_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.value_vs_wage_leader(_cleaned(spark, data_dir))


def value_vs_wage_leader_unit_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.value_vs_wage_leader(_cleaned(spark, data_dir), unit_aware=True)


def highest_wage_position(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.highest_wage_position(_cleaned(spark, data_dir))


def highest_wage_position_unit_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.highest_wage_position(_cleaned(spark, data_dir), unit_aware=True)


def top_goalkeeper_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.top_goalkeeper_attributes(_cleaned(spark, data_dir))


def top_striker_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return questions.top_striker_attributes(_cleaned(spark, data_dir))


def reports_for(players: DataFrame, slots: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Report lines of the six questions. With an ``output_dir``, the cleaned
    rows are kept (memory, spilling to disk) for all questions while the lines
    are written there, and the written lines are returned."""
    cleaned = cleaned_players(players).select(*REPORT_COLUMNS)
    if output_dir is None:
        return report_lines(cleaned, slots)
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Keep the rows first. The questions run side by side, and on a cluster several of
        # them would each read and clean the same players before the rows are kept.
        cleaned.count()
        write_reports(report_lines(cleaned, slots), output_dir, REPORT_NAMES)
    finally:
        cleaned.unpersist()
    return read_reports(players.sparkSession, output_dir)


def run_reports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read the player export, answer the six questions and write one text
    line per report, to a new run folder if ``output_dir`` names none."""
    output_dir = output_dir or run_folder(spark, "reports")
    return reports_for(read_players(spark, data_dir), read_formation_slots(spark, data_dir), output_dir)


def run_reports_from_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quarantine_dir: str | None = None,
) -> DataFrame:
    """As ``run_reports``, starting from the raw CSV export lines: valid lines
    become player rows, and bad lines are written to ``quarantine_dir``."""
    output_dir = output_dir or run_folder(spark, "reports")
    players = ingest_lines(read_player_csv_lines(spark, data_dir), quarantine_path=quarantine_dir)
    return reports_for(players, read_formation_slots(spark, data_dir), output_dir)
