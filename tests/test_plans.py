"""Physical plans: filters and column pruning reach the Parquet scan, and no
job outside the lineup solver and the learning jobs evaluates Python."""

import re

import pytest

from touchline.operators.feed import apply_updates
from touchline.plans import feed, loads, reports, squads
from touchline.sources.tables import read_formation_slots, read_player_updates, read_players


def _formatted(df) -> str:
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _player_scans(plan: str) -> list[str]:
    return [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan) if "player_id" in s or "club" in s]


@pytest.mark.parametrize(
    "job, columns",
    [
        (loads.load_relational, 9),
        (reports.top_left_foot_club, 5),
        (reports.highest_wage_position, 3),
        (squads.club_financial_summary, 6),
    ],
)
def test_cleaned_queries_prune_columns_and_push_filters(spark, sf001, job, columns):
    plan = _formatted(job(spark, sf001))
    scans = _player_scans(plan)
    assert scans and all(len(s.split(",")) <= columns for s in scans), scans
    assert "IsNotNull(club)" in plan and "IsNotNull(position)" in plan


@pytest.mark.parametrize(
    "job",
    [
        lambda spark, data_dir: reports.reports_for(read_players(spark, data_dir), read_formation_slots(spark, data_dir)),
        lambda spark, data_dir: apply_updates(read_players(spark, data_dir), read_player_updates(spark, data_dir)),
        squads.club_rankings,
        feed.club_transfers,
        loads.load_wide_column,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    plan = _formatted(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("job", [squads.top_valued_players_per_club, squads.club_value_concentration])
def test_top_k_windows_are_cut_before_the_shuffle(spark, sf001, job):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    partial = [line for line in plan.split("\n") if "WindowGroupLimit" in line and line.rstrip().endswith("Partial")]
    assert partial, "the top-k limit should also run before the shuffle"
