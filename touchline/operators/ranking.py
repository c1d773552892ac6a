"""Ranking building blocks: leaders, top-one rows, best row per group and
competition ranks.

None of them funnels a whole table through one task:

* ``top_one`` is an ordered limit, planned as a per-partition top-1 followed
  by a merge of one row per partition;
* ``best_row_per_group`` is an aggregate (``min_by``) with map-side partial
  aggregation, so a club holding a third of all rows is reduced before the
  shuffle;
* ``competition_rank`` ranks distinct metric values in quantile buckets, so no
  global window sorts every value in one task; the bucket boundaries are
  stored once, so every branch of the plan sees the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def top_one(df: DataFrame, metric: str, key: str | Sequence[str]) -> DataFrame:
    """The row with the highest ``metric`` (nulls last), ties to the smallest key."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(F.col(metric).desc_nulls_last(), *[F.col(k).asc() for k in keys]).limit(1)


def leaders(df: DataFrame, metric: str) -> DataFrame:
    """Every row whose ``metric`` equals the maximum; ties return several rows.

    The maximum is a one-row global aggregate joined back on the metric value,
    an equi-join rather than a global window.
    """
    best = df.agg(F.max(metric).alias("_best")).where(F.col("_best").isNotNull())
    return df.join(best, F.col(metric) == F.col("_best"), "left_semi")


def best_row_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_key: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """One row per group: the row with the smallest ``order_key`` struct.

    ``order_key`` lists the sort expressions (use a negated metric for
    descending order); ``keep`` lists the columns to return. This is an
    aggregate, not a window, so Spark combines rows map-side before the
    shuffle and a hot group costs no more than a small one.
    """
    picked = F.min_by(
        F.struct(*[F.col(c) for c in keep]),
        F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(order_key)]),
    )
    return df.groupBy(*group_cols).agg(picked.alias("_best")).select(
        *group_cols, *[F.col(f"_best.{c}").alias(c) for c in keep]
    )


# Boundary rows (one per ranked group) that are sent to every executor; more of
# them are joined by a shuffle.
SMALL_BOUNDARY_TABLE = 10000


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later uses: a reliable checkpoint in
    the shared checkpoint folder when one is configured (which also cuts the
    lineage, so a lost executor costs no recomputation of the upstream plan),
    else a memory-and-disk cache."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def competition_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    partition_by: Sequence[str] = (),
    descending: bool = True,
    buckets: int = 32,
    materialize_input: bool = True,
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows of the same partition with a
    strictly better ``value`` (greater when ``descending``). Null values rank
    after all others, tied among themselves.

    No window sorts a whole partition in one task. Ranks are computed on the
    distinct values with their row counts, so a value shared by a third of
    all rows is one row. Approximate quantiles of the distinct values cut them
    into ``buckets`` ranges; each range is ranked by its own window task, and a
    prefix sum over the per-range row counts (one small row per range) gives
    each range its offset. Equal values always fall in the same range, so the
    ranks are exact; only the balance of the ranges is approximate. The ranks
    are joined back on (partition, value), null-safe.

    The range boundaries, at most ``buckets - 1`` values per partition key,
    are computed once (``materialized``), which keeps the ranks consistent even
    when Spark recomputes a branch of the plan.

    ``df`` feeds the boundaries, the ranks and the final join, so it is
    computed once (``materialized``) unless ``materialize_input`` is False,
    for inputs that are already cheap to recompute.
    """
    keys = list(partition_by)
    base = materialized(df) if materialize_input else df
    if not keys:
        base = base.withColumn("_rank_group", F.lit(0))
        keys = ["_rank_group"]
    v = F.col(value)
    distinct = base.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = materialized(
        distinct.where(v.isNotNull()).groupBy(*keys).agg(F.percentile_approx(value, fractions, 1000).alias("_bounds"))
    )
    if bounds.limit(SMALL_BOUNDARY_TABLE + 1).count() <= SMALL_BOUNDARY_TABLE:
        bounds = F.broadcast(bounds)
    if descending:
        in_range = F.size(F.filter(F.col("_bounds"), lambda b: b > v))
        order = v.desc()
    else:
        in_range = F.size(F.filter(F.col("_bounds"), lambda b: b < v))
        order = v.asc()
    # Nulls go to a range after the last one, so they never shift an offset;
    # a partition with only nulls has no boundaries and no other range.
    bucketed = distinct.join(bounds, keys, "left").withColumn(
        "_b", F.when(v.isNull(), F.lit(buckets)).otherwise(in_range)
    )
    earlier = Window.unboundedPreceding
    offsets = (
        bucketed.groupBy(*keys, "_b")
        .agg(F.sum("_n").alias("_bn"))
        .withColumn(
            "_off",
            F.coalesce(F.sum("_bn").over(Window.partitionBy(*keys).orderBy("_b").rowsBetween(earlier, -1)), F.lit(0)),
        )
        .drop("_bn")
    )
    within = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(earlier, -1)
    ranked = (
        bucketed.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
        .join(offsets, keys + ["_b"])
        .select(
            *[F.col(k).alias(f"_rk_{k}") for k in keys],
            v.alias("_rk_value"),
            (F.lit(1) + F.col("_off") + F.col("_before")).cast("int").alias(rank_col),
        )
    )
    condition = [F.col(k) == F.col(f"_rk_{k}") for k in keys] + [v.eqNullSafe(F.col("_rk_value"))]
    out = base.join(ranked, condition).drop(*[f"_rk_{k}" for k in keys], "_rk_value")
    if "_rank_group" in out.columns:
        out = out.drop("_rank_group")
    return out


def competition_ranks(
    df: DataFrame,
    key: Sequence[str],
    ranks: dict[str, str],
    descending: bool = True,
) -> DataFrame:
    """Competition ranks of several metrics of one table in a single ranking
    pass: the metrics are unpivoted to (key, metric, value), ranked within
    each metric by ``competition_rank``, and folded back to one row per
    ``key`` with a column per rank. ``ranks`` maps metric column to rank
    column; ``key`` must identify the rows of ``df``."""
    keys = list(key)
    df = materialized(df)
    long = df.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(metric).alias("_metric"), F.col(metric).cast("double").alias("_value"))
                    for metric in ranks
                ]
            )
        ).alias("_m"),
    ).select(*keys, "_m._metric", "_m._value")
    ranked = competition_rank(
        long, "_value", "_rank", partition_by=["_metric"], descending=descending, materialize_input=False
    )
    folded = ranked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_metric") == F.lit(metric), F.col("_rank"))).alias(col) for metric, col in ranks.items()]
    )
    return df.join(folded, keys)
