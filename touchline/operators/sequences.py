"""Rows of a key in order: their neighbours and numbers, for keys of any size.

Rows are dealt by ranges of (key, order), so a player with a large share of all rows is
spread over many tasks. Windows run within a range; what lies beyond its edge comes from
a table with the few keys that more than one range holds, at most two rows per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.ranking import materialized


def _ranged(rows: DataFrame, key: str, order: list[str], partitions: int | None) -> DataFrame:
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialized(rows.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()))


def _edges(ranged: DataFrame, key: str, *values: Column) -> DataFrame:
    """One row per range for each key that lies in several ranges."""
    split = ranged.groupBy(key).agg(F.min("_part").alias("_a"), F.max("_part").alias("_b")).where("_a < _b").select(key)
    return ranged.join(F.broadcast(split), key, "left_semi").groupBy(key, "_part").agg(*values)


def in_sequence(rows: DataFrame, key: str, order: list[str], look: list[str], partitions: int | None = None) -> DataFrame:
    """``rows`` plus ``_place`` (from 1, within the rows of equal ``key``) and the
    ``look`` columns of the row before and the row after, as structs ``_before`` and
    ``_after`` (null at either end). ``key`` and ``order`` tell all rows apart."""
    ranged, sight, at = _ranged(rows, key, order, partitions), F.struct(*look), F.struct(*order)
    edges = _edges(ranged, key, F.count("*").alias("_n"), F.min_by(sight, at).alias("_first"), F.max_by(sight, at).alias("_last"))
    along = Window.partitionBy(key).orderBy("_part")
    edges = edges.select(
        key,
        "_part",
        F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.lag("_last").over(along).alias("_entry"),
        F.lead("_first").over(along).alias("_exit"),
    )
    within = Window.partitionBy("_part", key).orderBy(*order)
    found = ranged.select(
        *rows.columns,
        "_part",
        F.row_number().over(within).alias("_place"),
        F.lag(sight).over(within).alias("_before"),
        F.lead(sight).over(within).alias("_after"),
    )
    return found.join(F.broadcast(edges), [key, "_part"], "left").select(
        *rows.columns,
        (F.col("_place") + F.coalesce("_earlier", F.lit(0))).alias("_place"),
        F.coalesce("_before", "_entry").alias("_before"),
        F.coalesce("_after", "_exit").alias("_after"),
    )


def highest_before(rows: DataFrame, key: str, order: list[str], value: Column, partitions: int | None = None) -> DataFrame:
    """``rows`` plus ``_highest``: the greatest ``value`` among the earlier rows of the
    same ``key`` (null for the first)."""
    ranged = _ranged(rows.withColumn("_value", value), key, order, partitions)
    earlier = (Window.unboundedPreceding, -1)
    edges = _edges(ranged, key, F.max("_value").alias("_top"))
    edges = edges.select(key, "_part", F.max("_top").over(Window.partitionBy(key).orderBy("_part").rowsBetween(*earlier)).alias("_entry"))
    within = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(*earlier)
    found = ranged.withColumn("_highest", F.max("_value").over(within)).join(F.broadcast(edges), [key, "_part"], "left")
    return found.select(*rows.columns, F.greatest("_highest", "_entry").alias("_highest"))
