"""Approximate and learned queries, checked against exact answers and
held-out quality bars on the sf0.01 tables."""

import math

from pyspark.sql import functions as F

from tests.players import make_players
from touchline.functions.money import money_euros
from touchline.learning import models
from touchline.operators.cleaning import cleaned_players
from touchline.plans import squads


def _cleaned(spark, sf001):
    return cleaned_players(spark.read.parquet(f"{sf001}/players.parquet"))


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.club: r.n for r in _cleaned(spark, sf001).groupBy("club").agg(F.count_distinct("player_id").alias("n")).collect()}
    approx = {r.club: r.approx_players for r in squads.approx_distinct_players_per_club(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for club, n in exact.items():
        assert abs(approx[club] - n) <= 0.05 * n, club


def test_approx_quantiles_within_rank_error(spark, sf001):
    wages = (
        _cleaned(spark, sf001).select("position", money_euros("wage").alias("w")).where(F.col("w").isNotNull())
        .groupBy("position").agg(F.sort_array(F.collect_list("w")).alias("ws")).collect()
    )
    approx = {r.position: r for r in squads.approx_wage_quantiles_by_position(spark, sf001).collect()}
    assert approx.keys() == {r.position for r in wages}
    for r in wages:
        ws, n = r.ws, len(r.ws)
        got = approx[r.position]
        assert got.n == n
        for q, value in ((0.5, got.p50), (0.9, got.p90)):
            ranks = [i + 1 for i, w in enumerate(ws) if w == value]
            assert ranks, (r.position, q)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_position_model_beats_majority_twice(spark, sf001):
    pred = models.position_from_skills(spark, sf001).cache()
    held = models.held_out(_cleaned(spark, sf001))
    assert pred.count() == held.count()
    train = models.training(_cleaned(spark, sf001))
    top = train.groupBy("position").count().orderBy(F.desc("count"), "position").first()[0]
    acc = pred.agg(F.avg((F.col("position") == F.col("predicted")).cast("double"))).first()[0]
    base = pred.agg(F.avg((F.col("position") == F.lit(top)).cast("double"))).first()[0]
    assert acc >= 2 * base


def test_missing_skills_are_means_and_are_counted(spark):
    rows = spark.createDataFrame([(1, 2, None), (2, 4, 6), (3, None, None)], "player_id int, a int, b int")
    got = models._with_features(rows, rows.where("player_id < 3"), ["a", "b"]).orderBy("player_id")
    assert [r.features.toArray().tolist() for r in got.collect()] == [[2, 6, 1], [4, 6, 0], [3, 6, 2]]


def test_position_model_turns_a_row_into_a_vector_once(spark, scratch):
    """Training reads the rows again and again, so each step on a vector costs much."""
    rows = [{"player_id": i, "name": f"p{i}", "overall": 70, "potential": 80, "club": "A", "position": "GK" if i % 2 else "ST",
             "gk_diving": 80 if i % 2 else 10} for i in range(1, 11)]
    make_players(spark, rows).write.parquet(f"{scratch}/players.parquet")
    plan = models.position_from_skills(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    # One makes the vector, one predicts from it, one names the predicted position.
    assert plan.count("UDF(") == 3


def test_value_model_r2(spark, sf001):
    pred = models.value_from_attributes(spark, sf001).cache()
    mean = pred.agg(F.avg("actual_log_value")).first()[0]
    sse, sst = pred.agg(
        F.sum((F.col("actual_log_value") - F.col("predicted_log_value")) ** 2),
        F.sum((F.col("actual_log_value") - F.lit(mean)) ** 2),
    ).first()
    assert 1 - sse / sst >= 0.5
    assert not any(math.isnan(r[0]) for r in pred.select("predicted_log_value").collect())


def test_role_clusters_cover_every_cleaned_row(spark, sf001):
    clusters = models.player_role_clusters(spark, sf001)
    assert clusters.count() == _cleaned(spark, sf001).count()
    gk = clusters.where(F.col("position") == "GK").groupBy("cluster").count().orderBy(F.desc("count")).first()
    share = gk["count"] / clusters.where(F.col("position") == "GK").count()
    assert share > 0.8  # goalkeepers share a skill profile


def test_roles_reach_the_rows_without_a_shuffle_by_cluster(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = models.player_role_clusters(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
