"""Change-feed jobs: redeliveries, effective updates, transfers, lateness, and
squad questions asked after the feed is merged into the player table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.money import money_euros_exact
from touchline.operators import feed, seasons
from touchline.operators.cleaning import cleaned_players
from touchline.operators.communities import trading_communities
from touchline.operators.history import state_history
from touchline.operators.lineups import strongest_formation_club
from touchline.session import run_folder
from touchline.sources.tables import read_formation_slots, read_player_updates, read_players


def apply_player_updates(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The player table with the feed merged in, as written to ``output_path``
    (which must not exist yet) or to a new run folder."""
    output_path = output_path or run_folder(spark, "merged-players")
    merged = feed.apply_updates(read_players(spark, data_dir), read_player_updates(spark, data_dir))
    merged.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def latest_update_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.effective_updates(read_player_updates(spark, data_dir))


def dedupe_update_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.deduplicated_deliveries(read_player_updates(spark, data_dir))


def late_update_report(spark: SparkSession, data_dir: str, lateness_seconds: int = 3600) -> DataFrame:
    return feed.late_update_report(read_player_updates(spark, data_dir), lateness_seconds)


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.club_transfers(read_player_updates(spark, data_dir))


def player_state_history(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every state of every player in the change feed with the time it held, as
    written to ``output_path`` (which must not exist yet) or to a new run folder.

    To see a past day, keep the rows with valid_from up to then and valid_to after it."""
    output_path = output_path or run_folder(spark, "player-history")
    state_history(read_player_updates(spark, data_dir)).write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def transfer_outcomes(spark: SparkSession, data_dir: str, days: int = 180) -> DataFrame:
    """How the rating and value of every transferred player stood ``days`` later."""
    return seasons.transfer_outcomes(read_player_updates(spark, data_dir), days)


def club_wage_bill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each club's head count and wage bill in euros, day by day as the feed changed
    them. A club's last row is what wage_bill_after_updates gives."""
    return seasons.wage_bill_history(read_players(spark, data_dir), read_player_updates(spark, data_dir))


def club_trading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clubs in groups that trade players mostly among themselves: the markets within
    the transfer network."""
    return trading_communities(feed.club_transfers(read_player_updates(spark, data_dir)))


def transfer_value_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (from_club, to_club) pair of the change feed's club moves: how many
    transfers, and the summed unit-aware value in euros that the moving
    players carry in their transfer updates (null when none converts).
    Moves to or from no club keep a null club name."""
    updates = read_player_updates(spark, data_dir)
    moves = feed.club_transfers(updates)
    values = updates.select("update_id", money_euros_exact("value").alias("_v")).dropDuplicates(["update_id"])
    return (
        moves.join(values, "update_id")
        .groupBy("from_club", "to_club")
        .agg(F.count(F.lit(1)).alias("transfers"), F.sum("_v").cast("double").alias("value_euros"))
    )


def club_wage_bills(merged: DataFrame) -> DataFrame:
    """Per club of rows with club and position: distinct players and the
    summed unit-aware wage (null when no wage converts)."""
    return cleaned_players(merged).groupBy("club").agg(
        F.count_distinct("player_id").alias("players"),
        F.sum(money_euros_exact("wage")).cast("double").alias("wage_bill"),
    )


def wage_bill_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = feed.apply_updates(read_players(spark, data_dir), read_player_updates(spark, data_dir))
    return club_wage_bills(merged)


def strongest_formation_club_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = feed.apply_updates(read_players(spark, data_dir), read_player_updates(spark, data_dir))
    return strongest_formation_club(cleaned_players(merged), read_formation_slots(spark, data_dir))
