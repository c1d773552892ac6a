"""Each player's state over time, from the change feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.sequences import highest_before, in_sequence
from touchline.schema import UPDATE_FIELDS


def state_history(updates: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per player and version: ``player_id, version, valid_from, valid_to``
    and the fields an update replaces.

    A version holds from its first update until the player's next version begins
    (null for the last). Updates that repeat the state before them start none; of
    several with the same time only the one with the greatest id counts. Arrival
    order and redeliveries make no difference.
    """
    states = (
        updates.groupBy("player_id", "updated_at")
        .agg(F.max_by(F.struct(*UPDATE_FIELDS), "update_id").alias("state"))
        .select("player_id", "updated_at", "state")
    )
    sequence = in_sequence(states, "player_id", ["updated_at"], ["state"], partitions)
    changes = sequence.where((F.col("_place") == 1) | ~F.col("state").eqNullSafe(F.col("_before.state")))
    versions = in_sequence(changes.select("player_id", "updated_at", "state"), "player_id", ["updated_at"], ["updated_at"], partitions)
    return versions.select(
        "player_id",
        F.col("_place").cast("int").alias("version"),
        F.col("updated_at").alias("valid_from"),
        F.col("_after.updated_at").alias("valid_to"),
        *[F.col(f"state.{c}").alias(c) for c in UPDATE_FIELDS],
    )


def newest_state() -> Column:
    """What is remembered of an update: compares by time, then by id."""
    return F.struct("updated_at", "update_id", "club")


def moves_on_arrival(updates: DataFrame, known: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Club moves in the order in which updates arrive: ``update_id, player_id,
    updated_at, from_club, to_club``.

    An update is late, and ignored, if a newer one of its player arrived before it.
    Any other one is compared with the newest that did. ``known`` holds each player's
    newest update from before these (``player_id, newest``). A redelivery is never
    newer than what is known, so it moves nobody again.
    """
    rows = updates.select("update_id", "player_id", "updated_at", "received_at", "club").distinct()
    rows = highest_before(rows, "player_id", ["received_at", "updated_at", "update_id"], newest_state(), partitions)
    if known is not None:
        rows = rows.join(known, "player_id", "left").withColumn("_highest", F.greatest("_highest", "newest"))
    last = F.col("_highest")
    newer = F.struct("updated_at", "update_id") > F.struct(last["updated_at"], last["update_id"])
    return rows.where(last.isNotNull() & newer & ~F.col("club").eqNullSafe(last["club"])).select(
        "update_id", "player_id", "updated_at", last["club"].alias("from_club"), F.col("club").alias("to_club")
    )
