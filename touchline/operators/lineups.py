"""Formation lineups: which club can field every slot of a formation, and how
strong its best lineup is.

The slot table (formation, slot, eligible position) is a dimension of a few
dozen rows, which Spark's size check broadcasts to the player rows; every
later step is a grouped aggregate with map-side combining, which keeps a club
that holds a large share of all rows from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pyspark import cloudpickle

from touchline.operators import assignment
from touchline.operators.assignment import solve_club_lineups
from touchline.operators.ranking import best_row_per_group, competition_rank, top_one

DEFAULT_FORMATION = "4-4-2"

# The per-club solver runs in Python workers; ship its module with the task
# so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(assignment)


def formation_slots(slots: DataFrame, formation: str | None = None) -> DataFrame:
    s = slots.select("formation", "slot", "position").distinct()
    if formation is not None:
        s = s.where(F.col("formation") == F.lit(formation))
    return s


def slot_counts(slots: DataFrame, formation: str | None = None) -> DataFrame:
    """Number of slots of each formation."""
    return formation_slots(slots, formation).groupBy("formation").agg(
        F.count_distinct("slot").alias("slots")
    )


def slot_candidates(cleaned: DataFrame, slots: DataFrame, formation: str | None = None) -> DataFrame:
    """Every (formation, club, slot, row) pairing where the row's position is
    eligible for the slot. Reduce the rows per club and position first. The
    slot table is a formation definition of a few dozen rows; Spark's size
    check broadcasts it, and would fall back to a shuffle join if a slot table
    were ever large."""
    return cleaned.join(formation_slots(slots, formation), "position")


def formation_lineup(cleaned: DataFrame, slots: DataFrame, formation: str = DEFAULT_FORMATION) -> DataFrame:
    """Per club and slot the best eligible row (highest overall, ties to the
    smallest player_id); slots are chosen independently."""
    order, kept = [-F.col("overall"), F.col("player_id")], ["player_id", "overall"]
    per_position = best_row_per_group(cleaned, ["club", "position"], order, kept)
    best = best_row_per_group(slot_candidates(per_position, slots, formation), ["club", "slot"], order, kept)
    return best.select("club", "slot", "player_id", "overall")


def lineup_totals(cleaned: DataFrame, slots: DataFrame, formation: str | None = None) -> DataFrame:
    """Per formation and club: slots filled, whether all are filled, and the
    summed best rating, with slots chosen independently (a CB or CM row may
    fill two slots). A slot counts as filled if a player with a rating fits it."""
    per_position = cleaned.groupBy("club", "position").agg(F.max("overall").alias("overall"))
    cand = slot_candidates(per_position, slots, formation)
    per_slot = cand.groupBy("formation", "club", "slot").agg(F.max("overall").alias("rating"))
    per_club = per_slot.groupBy("formation", "club").agg(
        F.count("rating").alias("slots_filled"),
        F.sum("rating").cast("bigint").alias("total_overall"),
    )
    return per_club.join(slot_counts(slots, formation), "formation").withColumn(
        "complete", F.col("slots_filled") == F.col("slots")
    )


def club_slot_coverage(cleaned: DataFrame, slots: DataFrame, formation: str = DEFAULT_FORMATION) -> DataFrame:
    """Per club: slots filled, completeness, lineup total and rank among the
    complete clubs (null for incomplete ones)."""
    totals = lineup_totals(cleaned, slots, formation)
    # Null totals rank last, so incomplete clubs never shift a complete one.
    strength = totals.withColumn("_strength", F.when(F.col("complete"), F.col("total_overall")))
    ranked = competition_rank(strength, "_strength", "_rank")
    rank = F.when(F.col("complete"), F.col("_rank")).alias("strength_rank")
    return ranked.select("club", "slots_filled", "complete", "total_overall", rank)


def best_lineup_per_formation(cleaned: DataFrame, slots: DataFrame) -> DataFrame:
    """Per formation, every club that rates all its slots, its total and rank."""
    complete = lineup_totals(cleaned, slots).where(F.col("complete"))
    ranked = competition_rank(complete, "total_overall", "rank", partition_by=["formation"])
    return ranked.select(
        "formation", "club", F.col("slots").cast("bigint").alias("slots"), "total_overall", "rank"
    )


def strongest_formation_club(cleaned: DataFrame, slots: DataFrame, formation: str = DEFAULT_FORMATION) -> DataFrame:
    """The complete club with the highest independent-slot total."""
    complete = lineup_totals(cleaned, slots, formation).where(F.col("complete"))
    return top_one(complete.select("club", "total_overall"), "total_overall", "club")


def distinct_player_lineups(
    cleaned: DataFrame, slots: DataFrame, formation: str | None = None, max_slots: int | None = None
) -> DataFrame:
    """Per formation and club, the best total when each player_id fills at most
    one slot; clubs that cannot seat a different player in every slot are
    left out.

    Pruning is exact: an optimal lineup only ever uses, for each slot, one of
    that slot's ``slots`` best candidates. (If a slot held a weaker player,
    one of its top candidates would be unused, since the other slots seat at
    most ``slots - 1`` of them, and swapping it in does not lower the total.)
    So each position of a club keeps at most ``slots`` players, however large
    the club is. A club is then one row that holds those players, and it meets
    each formation as a whole: players are listed once, not once for every
    slot of every formation that they could fill. ``max_slots`` is the
    largest slot count of any formation; it is read from the slot table when
    not given.
    """
    if max_slots is None:
        max_slots = slot_counts(slots, formation).agg(F.max("slots")).first()[0] or 0
    # A slot's best candidates are among the best of each of its positions.
    in_position = Window.partitionBy("club", "position").orderBy(F.col("score").desc(), F.col("player_id"))
    per_position = (
        cleaned.groupBy("club", "position", "player_id")
        .agg(F.max("overall").alias("score"))
        .withColumn("_place", F.row_number().over(in_position))
        .where(F.col("_place") <= F.lit(max_slots))
    )
    eligible = formation_slots(slots, formation)
    squads = (
        per_position.join(eligible, "position", "left_semi")
        .groupBy("club")
        .agg(F.collect_list(F.struct("position", "player_id", "score")).alias("_squad"))
    )
    formations = eligible.groupBy("formation").agg(F.collect_list(F.struct("slot", "position")).alias("_slots"))
    return squads.crossJoin(formations).select(
        "formation",
        "club",
        F.col("_slots.slot").alias("slot"),
        F.col("_slots.position").alias("slot_position"),
        F.col("_squad.position").alias("position"),
        F.col("_squad.player_id").alias("player_id"),
        F.col("_squad.score").alias("score"),
    ).mapInPandas(
        solve_club_lineups,
        schema="formation string, club string, slots bigint, total_overall bigint",
    )


def best_lineup_distinct_assignment(cleaned: DataFrame, slots: DataFrame) -> DataFrame:
    lineups = distinct_player_lineups(cleaned, slots)
    return competition_rank(lineups, "total_overall", "rank", partition_by=["formation"]).select(
        "formation", "club", "slots", "total_overall", "rank"
    )


def strongest_formation_club_distinct(
    cleaned: DataFrame, slots: DataFrame, formation: str = DEFAULT_FORMATION
) -> DataFrame:
    lineups = distinct_player_lineups(cleaned, slots, formation)
    return top_one(lineups.select("club", "total_overall"), "total_overall", "club")
