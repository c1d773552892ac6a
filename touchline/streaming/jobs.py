"""Streaming jobs run over the stored tables, each in a fresh run folder.

Each function streams the table file from ``data_dir`` to completion
(``availableNow``) and returns what its sink holds afterwards. Run folders
(checkpoint and sink) are created under the shared folder named by the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.session import run_folder
from touchline.sources.tables import read_players
from touchline.streaming import feed_streams as fs


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # A pattern reads the table whether it is one file or a folder of files.
    return fs.read_update_stream(spark, f"{data_dir.rstrip('/')}/player_updates.parque[t]")


def stream_player_updates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "player_updates_upsert")
    fs.start_player_updates_upsert(_feed(spark, data_dir), f"{run}/table", f"{run}/checkpoint")
    return fs.read_player_updates_table(spark, f"{run}/table")


def stream_dedupe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "dedupe_updates")
    fs.start_dedupe_updates(_feed(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return fs.read_deduplicated_updates(spark, f"{run}/out")


def stream_late_update_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "late_update_alerts")
    fs.start_late_update_alerts(_feed(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return fs.read_deduplicated_updates(spark, f"{run}/out")


def stream_club_transfer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every club move, reported when its update arrived; late updates move nobody."""
    run = run_folder(spark, "club_transfer_alerts")
    fs.start_transfer_alerts(_feed(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return fs.read_transfer_alerts(spark, f"{run}/out")


def stream_hourly_update_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "hourly_update_counts")
    fs.start_hourly_update_counts(_feed(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return fs.read_hourly_update_counts(spark, f"{run}/out", f"{run}/checkpoint")


def stream_club_wage_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_folder(spark, "club_wage_bill")
    fs.start_club_wage_bill(read_players(spark, data_dir), _feed(spark, data_dir), f"{run}/out", f"{run}/checkpoint")
    return fs.read_club_wage_bills(spark, f"{run}/out")
