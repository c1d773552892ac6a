"""How squads, wage bills and transferred players develop over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import parse_join_date
from touchline.functions.money import money_euros, money_euros_exact
from touchline.operators.sequences import highest_before, in_sequence


def squads_after_contracts(cleaned: DataFrame, year: int) -> DataFrame:
    """Per club, its players now and once all contracts and loans up to ``year`` have
    ended: ``players_now, players_lost, players_gained, players_next, value_now,
    value_next``. A player whose loan ends returns to the owning club; one whose contract
    ends has no club."""
    until = F.col("contract_valid_until")
    last_year = F.when(until.rlike("^[0-9]{4}$"), until.try_cast("int")).otherwise(F.year(parse_join_date(until)))
    following = F.when(F.coalesce(last_year <= year, F.lit(False)), F.col("loaned_from")).otherwise(F.col("club"))
    stays = following.eqNullSafe(F.col("club"))
    places = F.when(stays, F.array(F.struct(F.col("club"), F.lit(True).alias("now"), F.lit(True).alias("next")))).otherwise(
        F.array(F.struct(F.col("club"), F.lit(True).alias("now"), F.lit(False).alias("next")), F.struct(following.alias("club"), F.lit(False).alias("now"), F.lit(True).alias("next")))
    )
    rows = cleaned.select("player_id", money_euros_exact("value").alias("value"), F.explode(places).alias("at")).select("player_id", "value", "at.*").where("club is not null")
    players = rows.groupBy("club", "player_id").agg(
        F.max("now").alias("now"),
        F.max("next").alias("next"),
        F.sum(F.when(F.col("now"), F.col("value"))).alias("value_now"),
        F.sum(F.when(F.col("next"), F.col("value"))).alias("value_next"),
    )
    return players.groupBy("club").agg(
        F.count_if("now").alias("players_now"),
        F.count_if(F.expr("now and not next")).alias("players_lost"),
        F.count_if(F.expr("next and not now")).alias("players_gained"),
        F.count_if("next").alias("players_next"),
        F.sum("value_now").cast("double").alias("value_now"),
        F.sum("value_next").cast("double").alias("value_next"),
    )


def latest_as_of(asked: DataFrame, rows: DataFrame, key: str, at: str, order: list[str], columns: list[str]) -> DataFrame:
    """An as-of join: ``asked`` plus ``latest``, a struct of ``columns`` of the last row
    of ``rows`` with the same ``key`` and a time of at most ``at``.

    ``order`` names the columns that order ``rows``, the time first. Both tables are put
    into one sequence per key, in which each question sees the greatest row before it."""
    state = F.struct(*order, *columns)
    known = rows.select(key, F.col(order[0]).alias("_at"), F.lit(0).alias("_asked"), state.alias("_state"), F.lit(None).cast(asked.select(F.struct("*")).schema[0].dataType).alias("_row"))
    questions = asked.select(key, F.col(at).alias("_at"), F.lit(1).alias("_asked"), F.lit(None).cast(known.schema["_state"].dataType).alias("_state"), F.struct("*").alias("_row"))
    seen = highest_before(known.unionByName(questions), key, ["_at", "_asked"], F.col("_state"))
    latest = F.when(F.col("_highest").isNotNull(), F.struct(*[F.col(f"_highest.{c}").alias(c) for c in columns]))
    return seen.where("_asked = 1").select("_row.*", latest.alias("latest"))


def transfer_outcomes(updates: DataFrame, days: int) -> DataFrame:
    """Every transfer with the player's rating and value then and ``days`` later, as the
    last update until that time states them. They are null if the feed ends earlier."""
    states = updates.select("update_id", "player_id", "updated_at", "club", "overall", money_euros("value").alias("value_euros")).dropDuplicates(["update_id"])
    sequence = in_sequence(states, "player_id", ["updated_at", "update_id"], ["club"])
    moves = sequence.where((F.col("_place") > 1) & ~F.col("club").eqNullSafe(F.col("_before.club")))
    moves = moves.withColumn("until", F.timestamp_micros(F.unix_micros("updated_at") + F.lit(days * 86_400_000_000)))
    end = updates.agg(F.max("updated_at")).first()[0]
    later = latest_as_of(moves.drop("_place", "_before", "_after"), states, "player_id", "until", ["updated_at", "update_id"], ["club", "overall", "value_euros"])
    known = F.col("until") <= F.lit(end)
    return later.select(
        "update_id",
        "player_id",
        "updated_at",
        F.col("club").alias("to_club"),
        "overall",
        "value_euros",
        *[F.when(known, F.col(f"latest.{c}")).alias(f"later_{c}") for c in ("club", "overall", "value_euros")],
    )


def _share(sign: int, rows: Column) -> list[Column]:
    """What a player with ``rows`` rows adds to a club (or takes, if ``sign`` is -1)."""
    wage = money_euros_exact("wage")
    return [F.lit(sign).alias("players"), (wage * rows * sign).alias("wages"), F.when(wage.isNotNull(), rows * sign).otherwise(0).alias("paid")]


def wage_bill_history(players: DataFrame, updates: DataFrame) -> DataFrame:
    """``club, day, players, wage_bill``: every club on the first day of the feed, then
    a row for each day on which its head count or wage bill changed.

    Only changes are computed: an update takes a player and the old wage from one club and
    adds the new wage to another. Summed over the days, these changes give the bills.
    Windows run over the days of one player or club, of which there are few.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("updated_at") / 86_400).cast("int"))
    fields = F.struct("club", "position", "wage")
    states = updates.groupBy("player_id", day.alias("day")).agg(F.max_by(fields, F.struct("updated_at", "update_id")).alias("state"))
    first_day = states.agg(F.min("day")).first()[0]
    rows = players.groupBy("player_id").agg(F.count("*").alias("rows"))
    along = Window.partitionBy("player_id").orderBy("day")
    states = states.withColumn("before", F.lag("state").over(along)).join(rows, "player_id", "left").withColumn("rows", F.coalesce("rows", F.lit(1)))

    base = players.where("club is not null and position is not null").groupBy("player_id", "club").agg(
        F.sum(money_euros_exact("wage")).alias("wages"), F.count(money_euros_exact("wage")).alias("paid")
    )
    replaced = base.join(states.where("before is null").select("player_id", "day"), "player_id")
    placed = "club is not null and position is not null"
    changes = [
        base.select("club", F.lit(first_day).alias("day"), F.lit(1).alias("players"), "wages", "paid"),
        replaced.select("club", "day", F.lit(-1).alias("players"), -F.col("wages"), -F.col("paid")),
        states.select("state.*", "day", "rows").where(placed).select("club", "day", *_share(1, F.col("rows"))),
        states.where("before is not null").select("before.*", "day", "rows").where(placed).select("club", "day", *_share(-1, F.col("rows"))),
    ]
    total = changes[0]
    for part in changes[1:]:
        total = total.union(part)
    daily = total.groupBy("club", "day").agg(*[F.sum(c).alias(c) for c in ("players", "wages", "paid")])
    until = Window.partitionBy("club").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    bills = daily.select("club", "day", *[F.sum(c).over(until).alias(c) for c in ("players", "wages", "paid")])
    bills = bills.select("club", "day", "players", F.when(F.col("paid") > 0, F.coalesce("wages", F.lit(0))).alias("bill"))
    here = F.struct("players", "bill")
    changed = ~here.eqNullSafe(F.coalesce(F.lag(here).over(Window.partitionBy("club").orderBy("day")), F.struct(F.lit(0).cast("long").alias("players"), F.lit(None).cast(bills.schema["bill"].dataType).alias("bill"))))
    return bills.where("day is not null").withColumn("changed", changed).where("changed").select("club", "day", "players", F.col("bill").cast("double").alias("wage_bill"))
