"""The six squad report questions, on cleaned player rows.

Each function takes the cleaned rows (club and position non-null) and returns
a small result DataFrame. Ties are broken by the smaller club name or
position code, and an empty input gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.money import money_euros_exact, money_magnitude_exact
from touchline.operators.profiles import top_attributes
from touchline.operators.ranking import leaders, top_one
from touchline.schema import GOALKEEPER_SKILLS, OUTFIELD_SKILLS


def left_foot_midfielder_counts(cleaned: DataFrame, max_age: int = 30) -> DataFrame:
    """Per club, the distinct player ids that are left-footed midfielders under
    ``max_age``: preferred_foot exactly 'Left', age below the bound (null age
    excluded) and an upper-case 'M' anywhere in the position code."""
    cohort = cleaned.where(
        (F.col("preferred_foot") == F.lit("Left"))
        & (F.col("age") < F.lit(max_age))
        & F.col("position").contains("M")
    )
    return cohort.groupBy("club").agg(F.count_distinct("player_id").alias("player_count"))


def top_left_foot_club(cleaned: DataFrame) -> DataFrame:
    """Club with the most distinct young left-footed midfielders."""
    return top_one(left_foot_midfielder_counts(cleaned), "player_count", "club")


def left_foot_midfielder_leaders(cleaned: DataFrame) -> DataFrame:
    """Every club tied for the most distinct young left-footed midfielders."""
    return leaders(left_foot_midfielder_counts(cleaned), "player_count")


def club_money_totals(cleaned: DataFrame, unit_aware: bool = False) -> DataFrame:
    """Per club, summed value and wage (exact decimal sums, returned as double).

    Without ``unit_aware`` the unit is ignored, so '€600K' adds 600 and
    '€110.5M' adds 110.5: the report questions compare unit-less magnitudes.
    """
    amount = money_euros_exact if unit_aware else money_magnitude_exact
    return cleaned.groupBy("club").agg(
        F.sum(amount("value")).cast("double").alias("total_value"),
        F.sum(amount("wage")).cast("double").alias("total_wage"),
    )


def value_vs_wage_leader(cleaned: DataFrame, unit_aware: bool = False) -> DataFrame:
    """Club with the largest squad value, club with the largest wage bill, and
    whether they are the same. Both leaders come from one aggregate pass."""
    totals = club_money_totals(cleaned, unit_aware)

    def leader(metric: str):
        order = F.struct(F.col(metric).isNull(), -F.col(metric), F.col("club"))
        return F.min_by(F.struct("club", metric), order)

    picked = totals.agg(leader("total_value").alias("v"), leader("total_wage").alias("w"))
    return picked.where(F.col("v.club").isNotNull()).select(
        F.col("v.club").alias("value_club"),
        F.col("v.total_value").alias("total_value"),
        F.col("w.club").alias("wage_club"),
        F.col("w.total_wage").alias("total_wage"),
        (F.col("v.club") == F.col("w.club")).alias("same_club"),
    )


def position_mean_wage(cleaned: DataFrame, unit_aware: bool = False) -> DataFrame:
    """Per position code as written, the mean of its non-null wages."""
    amount = money_euros_exact if unit_aware else money_magnitude_exact
    return (
        cleaned.groupBy("position")
        .agg(F.avg(amount("wage")).cast("double").alias("avg_wage"))
        .where(F.col("avg_wage").isNotNull())
    )


def highest_wage_position(cleaned: DataFrame, unit_aware: bool = False) -> DataFrame:
    """Position code with the highest mean wage; null wages are skipped."""
    return top_one(position_mean_wage(cleaned, unit_aware), "avg_wage", "position")


def top_goalkeeper_attributes(cleaned: DataFrame, k: int = 4) -> DataFrame:
    """The k goalkeeper skills with the highest mean over 'GK' rows."""
    return top_attributes(cleaned, "GK", GOALKEEPER_SKILLS, k)


def top_striker_attributes(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """The k outfield skills with the highest mean over 'ST' rows."""
    return top_attributes(cleaned, "ST", OUTFIELD_SKILLS, k)
