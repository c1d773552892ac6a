"""Readers for the player tables stored as Parquet, one file or folder per
table under a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAYERS = "players"
PLAYER_CSV = "player_csv"
PLAYER_UPDATES = "player_updates"
FORMATION_SLOTS = "formation_slots"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and column selections made
    later are pushed into the Parquet scan by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def read_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYERS)


def read_player_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYER_CSV)


def read_player_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PLAYER_UPDATES)


def read_formation_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FORMATION_SLOTS)
