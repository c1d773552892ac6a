"""Lineup jobs: best player per slot, slot coverage and best lineups for
every formation of the slot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import lineups
from touchline.operators.cleaning import cleaned_players
from touchline.sources.tables import read_formation_slots, read_players


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return cleaned_players(read_players(spark, data_dir)), read_formation_slots(spark, data_dir)


def formation_lineup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.formation_lineup(*_inputs(spark, data_dir))


def club_slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.club_slot_coverage(*_inputs(spark, data_dir))


def best_lineup_per_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.best_lineup_per_formation(*_inputs(spark, data_dir))


def best_lineup_distinct_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.best_lineup_distinct_assignment(*_inputs(spark, data_dir))
