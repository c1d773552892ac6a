import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.players import make_players, make_slots
from touchline.operators.cleaning import cleaned_players, lowercase_columns
from touchline.operators.reports import report_lines
from touchline.plans import reports
from touchline.plans.loads import relational_rows, wide_column_rows
from touchline.plans.reports import reports_for
from touchline.sources.sinks import write_catalog_table, write_wide_column
from touchline.sources.tables import read_players


def _players(spark):
    return make_players(spark, [
        {"player_id": 1, "name": "A", "overall": 70, "potential": 70, "club": "X", "position": "LM", "value": "€1M",
         "wage": "€10K", "joined": "Jul 1, 2004", "preferred_foot": "Left", "age": 20},
        {"player_id": 2, "name": "B", "overall": 60, "potential": 70, "club": None, "position": "ST"},
    ])


def test_reports_are_written_one_line_per_partition(spark, scratch):
    out = f"{scratch}/reports"
    reports_for(_players(spark), make_slots(spark), out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("report="))
    assert "report=top_left_foot_club" in folders and "report=value_vs_wage_leader" in folders
    for d in folders:
        text = "".join(open(os.path.join(out, d, f)).read() for f in os.listdir(os.path.join(out, d)) if f.startswith("part-"))
        assert text.endswith("\n") and text.count("\n") == 1
    back = spark.read.text(out)
    assert {r.report for r in back.collect()} == {d.split("=", 1)[1] for d in folders}
    reports_for(_players(spark), make_slots(spark), out)  # a rerun replaces the reports
    assert spark.read.text(out).count() == len(folders)


def test_players_are_read_once_before_the_questions(spark, scratch, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    read_before = []
    write = reports.write_reports
    monkeypatch.setattr(reports, "write_reports", lambda *args: read_before.append(read.value) or write(*args))
    rows = _players(spark).where("club is not null")
    reports_for(rows.withColumn("value", counted("value")), make_slots(spark), f"{scratch}/reports")
    assert read_before == [1] and read.value == 1


def test_skill_reports_share_one_read(spark, sf0001):
    lines = report_lines(cleaned_players(read_players(spark, sf0001)), make_slots(spark))
    plan = lines._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan parquet") == 5


@pytest.mark.parametrize("positions", [["GK"], ["ST"], ["GK", "ST"], ["CM"]])
def test_skill_reports_name_the_skills_of_their_own_position(spark, positions):
    # Everybody is best at outfield skills, which must not count for goalkeepers.
    skills = dict(gk_diving=70, gk_kicking=60, gk_reflexes=None, gk_handling=60, finishing=90, volleys=80, curve=80)
    rows = [dict(player_id=i, name="A", overall=50, potential=50, club="X", position=p, **skills) for i, p in enumerate(positions * 2)]
    found = {r.report: r.line for r in report_lines(make_players(spark, rows), make_slots(spark)).collect()}
    expected = {
        "GK": ("top_goalkeeper_attributes", "Top goalkeeper attributes: gk_diving,gk_handling,gk_kicking"),
        "ST": ("top_striker_attributes", "Top striker attributes: finishing,curve,volleys"),
    }
    assert {k: v for k, v in found.items() if k.endswith("attributes")} == dict(expected[p] for p in positions if p in expected)


def test_relational_load_fails_when_table_exists(spark):
    rows = relational_rows(_players(spark))
    assert rows.columns == ["overall", "position", "nationality", "name", "club", "wage", "value", "joined", "age"]
    spark.sql("DROP TABLE IF EXISTS relational_load_check")
    write_catalog_table(rows, "relational_load_check")
    with pytest.raises(AnalysisException):
        write_catalog_table(rows, "relational_load_check")
    assert spark.table("relational_load_check").count() == 1
    spark.sql("DROP TABLE relational_load_check")


def test_wide_column_rows_round_trip(spark, scratch):
    rows = wide_column_rows(_players(spark))
    write_wide_column(rows, scratch, "players", fmt="parquet")
    back = spark.read.parquet(f"{scratch}/players")
    assert back.columns == rows.columns and back.count() == 2


def test_lowercase_columns(spark):
    df = spark.createDataFrame([(1, 2)], "`Preferred Foot` int, `A.B` int")
    assert lowercase_columns(df).columns == ["preferred foot", "a.b"]
    with pytest.raises(ValueError):
        lowercase_columns(spark.createDataFrame([(1, 2)], "Club int, CLUB int"))


def test_csv_wide_column_load_writes_rows_and_quarantine(spark, sf0001, scratch):
    from touchline.plans.loads import load_wide_column_from_csv, load_wide_column_from_csv_to

    load_wide_column_from_csv_to(spark, sf0001, scratch, "players", f"{scratch}/bad", fmt="parquet")
    written = spark.read.parquet(f"{scratch}/players")
    assert written.count() == load_wide_column_from_csv(spark, sf0001).count()
    assert spark.read.parquet(f"{scratch}/bad").columns == ["line_number", "line", "reason", "file_name"]
