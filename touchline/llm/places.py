"""The place of every row within its group, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.sides import small_side


def placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``place`` (from 0, within the rows of equal ``group``, in
    ascending order with nulls first) and ``size``, the rows of that group.

    Rows are dealt by ranges of (group, order), so a group that holds a large
    share of them is spread over many tasks. A task numbers its own rows; what
    precedes them in the group comes from one count per group and range. Rows
    that are equal in ``order`` get consecutive places in no set order.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Stored before ranges are sampled, so that rows are computed once.
    stored = rows.withColumn("_tie", F.monotonically_increasing_id()).checkpoint()
    keys = [F.col(c).asc_nulls_first() for c in [group, *order, "_tie"]]
    ranged = stored.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).drop("_tie")
    # The upper bits of this number are the task's, the lower 33 count its rows.
    ranged = ranged.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_row", 33)
    runs = ranged.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "_group",
        "_part",
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(Window.partitionBy("_group")).alias("size"),
    ).checkpoint()
    same = ranged[group].eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return ranged.join(small_side(runs), same).select(*[ranged[c] for c in rows.columns], (F.col("_row") + F.col("_shift")).alias("place"), "size")
