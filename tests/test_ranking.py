import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.operators.ranking import best_row_per_group, competition_rank, competition_ranks, leaders, top_one


def _expected(values, descending=True):
    s = pd.Series(values, dtype="float64")
    ranks = s.rank(method="min", ascending=not descending)
    nonnull = int(s.notna().sum())
    return [int(r) if pd.notna(r) else nonnull + 1 for r in ranks]


@pytest.mark.parametrize("descending", [True, False])
def test_competition_rank_with_heavy_ties_and_nulls(spark, descending):
    rng = random.Random(3)
    # A third of the rows share one value; some values are null.
    values = [7.0] * 300 + [rng.choice([None, None, float(rng.randint(0, 500))]) for _ in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v double")
    got = {r.k: r.r for r in competition_rank(df, "v", "r", descending=descending, buckets=8).collect()}
    want = _expected(values, descending)
    assert [got[i] for i in range(len(values))] == want


def test_competition_rank_within_partitions(spark):
    rows = [("a", 3), ("a", 3), ("a", 1), ("b", 5), ("b", None), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, v int").withColumn("id", F.monotonically_increasing_id())
    got = [(r.g, r.v, r.r) for r in competition_rank(df, "v", "r", partition_by=["g"]).collect()]
    assert sorted(got, key=repr) == sorted(
        [("a", 3, 1), ("a", 3, 1), ("a", 1, 3), ("b", 5, 1), ("b", None, 3), ("b", 2, 2)], key=repr
    )


def test_competition_ranks_several_metrics(spark):
    df = spark.createDataFrame([("x", 3, 1.5), ("y", 3, None), ("z", 1, 9.0)], "club string, n long, w double")
    got = {r.club: (r.n_rank, r.w_rank) for r in competition_ranks(df, ["club"], {"n": "n_rank", "w": "w_rank"}).collect()}
    assert got == {"x": (1, 2), "y": (1, 3), "z": (3, 1)}


def test_top_one_leaders_and_best_row(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 1), ("d", None)], "club string, n int")
    assert [tuple(r) for r in top_one(df, "n", "club").collect()] == [("a", 5)]
    assert sorted(tuple(r) for r in leaders(df, "n").collect()) == [("a", 5), ("b", 5)]
    rows = spark.createDataFrame([("A", 2, 70), ("A", 1, 70), ("A", 3, 60), ("B", 9, 50)], "club string, id int, o int")
    best = best_row_per_group(rows, ["club"], [-F.col("o"), F.col("id")], ["id", "o"])
    assert sorted(tuple(r) for r in best.collect()) == [("A", 1, 70), ("B", 9, 50)]
