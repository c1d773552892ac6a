"""Players worth signing: those nobody beats, and those a club can afford."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.money import money_euros_exact
from touchline.operators.lineups import formation_slots, slot_candidates
from touchline.operators.ranking import materialized


def unbeaten_players(cleaned: DataFrame) -> DataFrame:
    """``position, player_id, overall, age, price`` of every row that no row of its
    position beats: one that is rated no lower, is no older and no dearer, and differs in
    at least one of these.

    Prices are compared between the cheapest rows of each rating and age. There are at
    most as many as ratings times ages, however many players a position has.
    """
    rows = cleaned.select("position", "player_id", "overall", "age", money_euros_exact("value").alias("price")).dropna(subset=["age", "price"])
    cells = rows.groupBy("position", "overall", "age").agg(F.min("price").alias("price"))
    ages = cells.groupBy("position").agg(F.collect_set("age").alias("ages"))
    # The cheapest of each rating who is at most that old, then of all better ratings.
    up_to = cells.join(ages, "position").select("position", "overall", F.explode(F.filter("ages", lambda a: a >= F.col("age"))).alias("age"), "price")
    up_to = up_to.groupBy("position", "overall", "age").agg(F.min("price").alias("price"))
    better = Window.partitionBy("position", "age").orderBy(F.desc("overall")).rowsBetween(Window.unboundedPreceding, -1)
    rival = up_to.select("position", "overall", "age", F.min("price").over(better).alias("better_rated"))
    younger = Window.partitionBy("position", "overall").orderBy("age").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("younger", F.min("price").over(younger)).join(rival, ["position", "overall", "age"])
    beaten = F.coalesce(F.least("younger", "better_rated") <= F.col("price"), F.lit(False))
    kept = cells.where(~beaten).select("position", "overall", "age", "price")
    found = rows.join(kept, ["position", "overall", "age", "price"]).distinct()
    return found.select("position", "player_id", "overall", "age", F.col("price").cast("double").alias("price"))


def _owners(cleaned: DataFrame, offered: DataFrame) -> DataFrame:
    """``position, overall, owner``: clubs that have the player offered for a position and
    rating, and may still want somebody like that.

    A club whose own row of the player has this position and no lower rating does not: it
    signs only players who are better than that."""
    own = cleaned.select("player_id", F.col("club").alias("owner"), F.col("position").alias("own_position"), F.col("overall").alias("own_overall"))
    content = F.coalesce((F.col("own_position") == F.col("position")) & (F.col("own_overall") >= F.col("overall")), F.lit(False))
    found = own.join(F.broadcast(offered), "player_id").groupBy("position", "overall", "owner").agg(F.bool_or(content).alias("content"))
    return found.where("not content").drop("content")


def offers_by_slot(offers: DataFrame, slots: DataFrame) -> DataFrame:
    """``formation, slot, positions, offers``: what each slot can choose from.

    An offer is left out if a higher rating costs no more, as nobody chooses it. Where a
    club must take another player than the first, that rating may cost it more, so such an
    offer rules out no other."""
    higher = Window.partitionBy("formation", "slot").orderBy(F.desc("offer.overall")).rangeBetween(Window.unboundedPreceding, -1)
    best_deal = F.min(F.when(F.col("offer.others").isNull(), F.col("offer.first.price"))).over(higher)
    beaten = F.coalesce(F.col("offer.overall").isNotNull() & (best_deal <= F.col("offer.first.price")), F.lit(False))
    fitting = slot_candidates(offers, slots).withColumn("offer", F.when(~beaten, F.col("offer")))
    return fitting.groupBy("formation", "slot").agg(F.collect_set("position").alias("positions"), F.collect_list("offer").alias("offers"))


def affordable_signings(cleaned: DataFrame, slots: DataFrame, budget_share: Decimal) -> DataFrame:
    """For every formation, club and slot, whom to sign: ``formation, club, slot,
    current_overall, player_id, overall, price``.

    A club may spend ``budget_share`` of the value of its squad. The signing is the
    highest-rated player of other clubs who fits the slot, is affordable and beats the
    club's own best one; then the cheapest, then the smallest id.

    Clubs are not compared with players. Of each position and rating, only the cheapest
    player can be the answer. A club that has this player already takes the cheapest of
    the others. These few offers are attached to the slots, and each club picks from them.
    """
    rows = cleaned.select("position", "club", "player_id", "overall", money_euros_exact("value").alias("price"))
    for_sale = rows.where("price >= 0")
    cheapest = F.min(F.struct("price", "player_id"))
    first = materialized(for_sale.groupBy("position", "overall").agg(cheapest.alias("first")))
    owners = materialized(_owners(cleaned, first.select("position", "overall", "first.player_id")))
    # One player of each position and rating has few clubs.
    squads_of_owners = cleaned.select("player_id", F.col("club").alias("owner")).join(F.broadcast(owners.select("owner").distinct()), "owner", "left_semi")
    strangers = for_sale.join(F.broadcast(owners), ["position", "overall"]).join(squads_of_owners, ["player_id", "owner"], "left_anti")
    other = owners.join(strangers.groupBy("position", "overall", "owner").agg(cheapest.alias("other")), ["position", "overall", "owner"], "left")
    others = other.groupBy("position", "overall").agg(F.collect_list(F.struct("owner", "other.price", "other.player_id")).alias("others"))
    offers = first.join(others, ["position", "overall"], "left").select("position", F.struct("overall", "first", "others").alias("offer"))
    wanted = offers_by_slot(offers, slots)

    # One shuffle by club: a squad has few different positions and ratings, however large it is.
    squads = rows.groupBy("club").agg((F.sum("price") * F.lit(budget_share)).alias("budget"), F.collect_set(F.struct("position", "overall")).alias("best"))
    # A formation table has a few dozen slots, so this pairs each club with each of them.
    # The offers are many times larger than a club: no shuffle may follow.
    fitting = F.filter("best", lambda b: F.array_contains("positions", b["position"]))
    choices = squads.crossJoin(F.broadcast(wanted)).withColumn("current_overall", F.array_max(F.transform(fitting, lambda b: b["overall"])))

    def for_this_club(offer: Column) -> Column:
        """The offer as (rating, price, player), negated so that the least is best."""
        other = F.get(F.filter(offer["others"], lambda o: o["owner"] == F.col("club")), F.lit(0))
        owned = other.isNotNull()
        return F.struct(
            (-offer["overall"]).alias("rank"),
            F.when(owned, other["price"]).otherwise(offer["first"]["price"]).alias("price"),
            F.when(owned, other["player_id"]).otherwise(offer["first"]["player_id"]).alias("player_id"),
        )

    better = F.filter("offers", lambda o: F.col("current_overall").isNull() | (o["overall"] > F.col("current_overall")))
    affordable = F.filter(F.transform(better, for_this_club), lambda o: o["price"] <= F.col("budget"))
    # Spark would work out a filtered column twice, but not what it makes rows of.
    picks = choices.select("formation", "club", "slot", "current_overall", F.inline(F.array(F.array_min(affordable))))
    return picks.where("player_id is not null").select(
        "formation", "club", "slot", "current_overall", "player_id", (-F.col("rank")).alias("overall"), F.col("price").cast("double").alias("price")
    )
