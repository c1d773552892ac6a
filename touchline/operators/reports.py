"""The six report questions rendered as one sentence each.

Sentences are built with Spark string functions on the (small) answers, so
nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import questions
from touchline.operators.lineups import strongest_formation_club
from touchline.operators.profiles import attribute_means, rank_attributes
from touchline.schema import GOALKEEPER_SKILLS, OUTFIELD_SKILLS, SKILLS

REPORT_NAMES = [
    "top_left_foot_club",
    "strongest_formation_club",
    "value_vs_wage_leader",
    "highest_wage_position",
    "top_goalkeeper_attributes",
    "top_striker_attributes",
]


def _named(report: str, line) -> list:
    return [F.lit(report).alias("report"), line.alias("line")]


def joined_names(ranked: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The attribute names of a ranked (group..., rank, attribute) result, in rank
    order, joined by commas without spaces; no row when it is empty."""
    ordered = F.array_sort(F.collect_list(F.struct("rank", "attribute")))
    return ranked.groupBy(*group_cols).agg(
        F.array_join(F.transform(ordered, lambda s: s["attribute"]), ",").alias("names"),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0).drop("_n")


def report_lines(cleaned: DataFrame, slots: DataFrame) -> DataFrame:
    """(report, line): one row per question that has an answer."""
    left = questions.top_left_foot_club(cleaned).select(
        *_named(
            "top_left_foot_club",
            F.format_string(
                "%s has the most left-footed midfielders under 30 (%d players).",
                F.col("club"),
                F.col("player_count"),
            ),
        )
    )
    strongest = strongest_formation_club(cleaned, slots).select(
        *_named(
            "strongest_formation_club",
            F.format_string(
                "%s fields the strongest complete 4-4-2 (total overall %d).",
                F.col("club"),
                F.col("total_overall"),
            ),
        )
    )
    money = questions.value_vs_wage_leader(cleaned).select(
        *_named(
            "value_vs_wage_leader",
            F.format_string(
                "%s has the most valuable squad and %s the highest wage bill; same club: %s.",
                F.col("value_club"),
                F.col("wage_club"),
                F.when(F.col("same_club"), F.lit("yes")).otherwise(F.lit("no")),
            ),
        )
    )
    wage = questions.highest_wage_position(cleaned).select(
        *_named(
            "highest_wage_position",
            F.format_string("%s is the position with the highest mean wage.", F.col("position")),
        )
    )
    # Both skill questions are answered together, so the cleaned rows are read once for
    # the two of them. Each apart would filter and average the rows again.
    means = attribute_means(cleaned.where(F.col("position").isin("GK", "ST")), SKILLS, ["position"])
    keeper = F.col("position") == F.lit("GK")
    asked = means.where(F.when(keeper, F.col("attribute").isin(*GOALKEEPER_SKILLS)).otherwise(F.col("attribute").isin(*OUTFIELD_SKILLS)))
    top_skills = rank_attributes(asked, ["position"]).where(F.col("rank") <= F.when(keeper, 4).otherwise(5))
    skills = joined_names(top_skills, ["position"]).select(
        F.when(keeper, F.lit("top_goalkeeper_attributes")).otherwise(F.lit("top_striker_attributes")).alias("report"),
        F.format_string("Top %s attributes: %s", F.when(keeper, F.lit("goalkeeper")).otherwise(F.lit("striker")), F.col("names")).alias("line"),
    )
    out = left
    for part in (strongest, money, wage, skills):
        out = out.unionByName(part)
    return out
