"""The player change feed: redeliveries, each player's effective update, and
merging the feed into the player table.

An update's identity is its update_id; rows sharing it are redeliveries. A
player's effective update is the one with the greatest updated_at, ties to the
greatest update_id. Arrival order (received_at) never decides anything, so
applying the feed again or in another order gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import materialized
from touchline.schema import PLAYER_COLUMNS, UPDATE_FIELDS

UPDATE_COLUMNS = ["update_id", "player_id", "updated_at", *UPDATE_FIELDS]


def _recency() -> Column:
    return F.struct(F.col("updated_at"), F.col("update_id"))


def effective_updates(updates: DataFrame) -> DataFrame:
    """One row per player_id: its effective update (update_id, player_id,
    updated_at and the five replaced fields).

    A ``max_by`` aggregate: redeliveries are identical, so they need no prior
    de-duplication, and partial aggregation bounds the shuffle.
    """
    latest = F.max_by(F.struct(*UPDATE_COLUMNS), _recency())
    return updates.groupBy("player_id").agg(latest.alias("_u")).select(
        *[F.col(f"_u.{c}").alias(c) for c in UPDATE_COLUMNS]
    )


def deduplicated_deliveries(updates: DataFrame) -> DataFrame:
    """One row per update_id with its fields, the earliest received_at
    (first_received) and the number of deliveries."""
    first = F.min_by(F.struct(*UPDATE_COLUMNS), F.col("received_at"))
    return updates.groupBy("update_id").agg(
        first.alias("_u"),
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("deliveries"),
    ).select(*[F.col(f"_u.{c}").alias(c) for c in UPDATE_COLUMNS], "first_received", "deliveries")


def apply_updates(players: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the feed into the player table by player_id.

    Every players row keeps its other columns; when its player_id has an
    effective update, club, position, overall, value and wage take that
    update's values (nulls included). A player_id known only to the feed adds
    one row with the other columns null.

    Planned as a left join (the per-player update side is the build side, which
    adaptive execution broadcasts when it is small, so the large player table
    is not shuffled) plus the feed's new ids found with an anti join on the
    player_id column alone.
    """
    eff = effective_updates(updates)
    renamed = eff.select("player_id", *[F.col(c).alias(f"_new_{c}") for c in UPDATE_FIELDS], F.lit(True).alias("_hit"))
    types = dict(PLAYER_COLUMNS)
    merged_existing = players.join(renamed, "player_id", "left").select(
        *[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c)
            if c in UPDATE_FIELDS
            else F.col(c)
            for c in players.columns
        ]
    )
    known_ids = players.select("player_id").distinct()
    new_players = eff.join(known_ids, "player_id", "left_anti").select(
        *[
            F.col(c).alias(c) if c in UPDATE_FIELDS or c == "player_id" else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in players.columns
        ]
    )
    return merged_existing.unionByName(new_players)


def club_transfers(updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every update whose club differs from the same player's previous update
    (null differs from any name and equals null); first updates are never
    transfers.

    No window spans a player's whole history. The de-duplicated updates are
    range-partitioned by (player_id, updated_at, update_id), so Spark's
    sampled range bounds split even a player holding a large share of all
    updates over many partitions, and the result is computed once
    (``materialized``) so partition ids stay fixed. The previous update is
    looked up within (partition, player) windows; for a player's first row
    in a partition it is the last row of the nearest earlier non-empty
    partition, taken from a table of one row per partition.
    """
    n = partitions or int(updates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    once = updates.select(*UPDATE_COLUMNS).dropDuplicates(["update_id"])
    ranged = materialized(
        once.repartitionByRange(n, "player_id", "updated_at", "update_id").withColumn(
            "_part", F.spark_partition_id()
        )
    )
    in_part = Window.partitionBy("_part", "player_id").orderBy("updated_at", "update_id")
    within = ranged.withColumn("_seq", F.row_number().over(in_part)).withColumn("_prev", F.lag("club").over(in_part))
    last = ranged.groupBy("_part").agg(
        F.max_by(F.struct("player_id", "club"), F.struct("player_id", "updated_at", "update_id")).alias("_last")
    )
    carried = last.select(
        "_part",
        F.lag("_last").over(Window.orderBy("_part")).alias("_carry"),
    )
    joined = within.join(F.broadcast(carried), "_part", "left")
    continues = (F.col("_seq") == 1) & (F.col("_carry.player_id") == F.col("player_id"))
    from_club = F.when(F.col("_seq") > 1, F.col("_prev")).when(continues, F.col("_carry.club"))
    has_previous = (F.col("_seq") > 1) | F.coalesce(continues, F.lit(False))
    return joined.where(has_previous & ~F.col("club").eqNullSafe(from_club)).select(
        "update_id", "player_id", "updated_at", from_club.alias("from_club"), F.col("club").alias("to_club")
    )


def late_update_report(updates: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Per UTC day of updated_at: distinct updates, those whose first delivery
    came more than ``lateness_seconds`` after the change, and the longest
    delay in whole seconds."""
    once = updates.groupBy("update_id").agg(
        F.min("updated_at").alias("updated_at"), F.min("received_at").alias("received_at")
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("updated_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / F.lit(86400)).cast("int"))
    return (
        once.select(day.alias("day"), delay_micros.alias("_delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count(F.when(F.col("_delay") > F.lit(lateness_seconds * 1000000), 1)).alias("late_updates"),
            F.floor(F.max("_delay") / F.lit(1000000)).cast("bigint").alias("max_delay_seconds"),
        )
    )
