"""Skill profiles: per-group means of many skills in one pass, reshaped to
long form and ranked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attribute_means(df: DataFrame, skills: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Long table (group..., attribute, mean) of skill means, skipping nulls.

    All skills are averaged in a single aggregate, then unpivoted. A skill with
    no non-null value (or an empty group) has no mean and gives no row.
    """
    wide = df.groupBy(*group_cols).agg(*[F.avg(c).alias(c) for c in skills])
    long = wide.unpivot(list(group_cols), list(skills), "attribute", "mean")
    return long.where(F.col("mean").isNotNull())


def rank_attributes(means: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank skills by descending mean, ties by ascending name, 1..n per group.

    Each window partition holds at most one row per skill, so it stays small.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.col("mean").desc(), F.col("attribute").asc())
    return means.withColumn("rank", F.row_number().over(w).cast("int"))


def top_attributes(df: DataFrame, position_code: str, skills: Sequence[str], k: int) -> DataFrame:
    """The k skills with the highest mean over rows whose position is exactly
    ``position_code``: columns rank, attribute, mean."""
    group = df.where(F.col("position") == F.lit(position_code))
    ranked = rank_attributes(attribute_means(group, skills))
    return ranked.where(F.col("rank") <= k).select("rank", "attribute", "mean")
