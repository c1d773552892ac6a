"""Large amounts, very long fields, unrated players, tables stored as folders,
files of different layouts, reruns and interrupted runs."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.players import SLOTS_442, make_players, make_slots
from touchline.functions.money import fixed_scale_value, fixed_scale_wage
from touchline.operators.cleaning import cleaned_players
from touchline.operators.csv_lines import classify_lines, named_cells
from touchline.operators.lineups import lineup_totals, strongest_formation_club
from touchline.operators.ranking import competition_rank
from touchline.plans import ingest, reports
from touchline.plans.exports import read_export, wide_column_load_from_export
from touchline.streaming import feed_streams, jobs


def test_amounts_of_twelve_digits_convert(spark):
    texts = spark.createDataFrame([("€12345678901",), ("€999999999999",), ("€9999999999999",)], "t string")
    rows = texts.select(fixed_scale_wage("t"), fixed_scale_value("t")).collect()
    assert [tuple(map(str, r)) for r in rows] == [
        ("12345678901000", "12345678901000000"),
        ("999999999999000", "999999999999000000"),
        ("None", "None"),
    ]


def test_ranks_have_no_limit_of_groups(spark, monkeypatch):
    monkeypatch.setattr("touchline.operators.ranking.SMALL_BOUNDARY_TABLE", 10)
    rows = spark.range(300).select((F.col("id") % 60).alias("g"), F.col("id").alias("v"))
    ranked = competition_rank(rows, "v", "rank", partition_by=["g"])
    assert {(r.g, r.v, r["rank"]) for r in ranked.collect()} == {(i % 60, i, 5 - i // 60) for i in range(300)}


def test_a_slot_without_a_rating_is_not_filled(spark):
    def squad(club, rating, first_id):
        return [dict(player_id=first_id + i, name="P", club=club, position=p[0], overall=rating) for i, (_, p) in enumerate(SLOTS_442)]

    players = squad("Full", 60, 1) + squad("Unrated", 90, 100)
    players[10]["overall"] = None  # the only right back
    cleaned, slots = cleaned_players(make_players(spark, players)), make_slots(spark)
    assert strongest_formation_club(cleaned, slots).first().club == "Full"
    assert {r.club: (r.slots_filled, r.complete) for r in lineup_totals(cleaned, slots).collect()} == {"Full": (10, True), "Unrated": (9, False)}


def test_players_are_reduced_before_they_meet_the_slots(spark, sf001):
    df = reports.strongest_formation_club(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join Inner, (position")
    assert "Aggregate [club" in plan[join:]


# Made-up export lines.
LINES = "file_name string, line_number long, line string"


def test_very_long_quoted_fields_are_read(spark):
    name = 'He said ""hi"", ' * 5000
    lines = [("a", 1, "ID,Name"), ("a", 2, f'7,"{name}"'), ("a", 3, f'8,"{name}')]
    rows = {r.line_number: r for r in classify_lines(spark.createDataFrame(lines, LINES)).collect()}
    assert rows[2].kind == "valid" and rows[2].name == name.replace('""', '"')
    assert rows[3].reason == "field_count"


def test_cells_keep_every_column_of_each_header(spark, scratch):
    lines = [("a", 1, ",ID,Flag Icon"), ("a", 2, "0,N/A,x"), ("a", 3, "1,2"), ("b", 1, "Flag Icon,ID"), ("b", 2, ",5")]
    found = {tuple(r) for r in named_cells(spark.createDataFrame(lines, LINES)).collect()}
    assert found == {("a", 2, "_c0", "0"), ("a", 2, "id", "N/A"), ("a", 2, "flag icon", "x"), ("b", 2, "id", "5")}
    clash = spark.createDataFrame([("a", 1, "ID,id"), ("a", 2, "1,2")], LINES)
    with pytest.raises(Exception, match="column names of one header"):
        named_cells(clash).collect()
    os.makedirs(f"{scratch}/in")
    for name, text in (("a.csv", "ID,Club,Flag Icon\n1,X,f\n"), ("b.csv", "Club,ID\nY,2\n")):
        with open(f"{scratch}/in/{name}", "w") as file:
            file.write(text)
    assert {(r.player_id, r.club) for r in read_export(spark, f"{scratch}/in").collect()} == {(1, "X"), (2, "Y")}
    wide_column_load_from_export(spark, f"{scratch}/in", scratch, "wide", fmt="parquet")
    assert spark.read.parquet(f"{scratch}/wide").where("column_name = 'flag icon' and value = 'f'").count() == 1


def test_change_feed_is_read_from_a_file_or_a_folder(spark, sf0001, scratch):
    updates = spark.read.parquet(f"{sf0001}/player_updates.parquet")
    updates.repartition(3).write.parquet(f"{scratch}/player_updates.parquet")
    ok, detail = same_rows(jobs.stream_player_updates_upsert(spark, scratch).collect(), jobs.stream_player_updates_upsert(spark, sf0001).collect())
    assert ok, detail


def test_wage_bills_start_again_after_an_interrupted_base_write(spark, scratch):
    players = make_players(spark, [dict(player_id=1, name="A", club="X", position="GK", overall=50, wage="€5K")])
    os.makedirs(f"{scratch}/out/base/cut-short/_temporary")
    stream = spark.readStream.schema(feed_streams.UPDATE_SCHEMA).parquet(f"{scratch}/feed*")
    spark.createDataFrame([], feed_streams.UPDATE_SCHEMA).write.parquet(f"{scratch}/feed1")
    feed_streams.start_club_wage_bill(players, stream, f"{scratch}/out", f"{scratch}/checkpoint")
    assert [tuple(r) for r in feed_streams.read_club_wage_bills(spark, f"{scratch}/out").collect()] == [("X", 1, 5000.0)]


def test_a_rerun_leaves_no_stale_report(spark, scratch):
    def run(foot):
        rows = [dict(player_id=1, name="A", club="Xanadu", position="LM", overall=50, wage="€5K", value="€1M", age=20, preferred_foot=foot)]
        return {r.report: r.line for r in reports.reports_for(make_players(spark, rows), make_slots(spark), f"{scratch}/out").collect()}

    assert "Xanadu" in run("Left")["top_left_foot_club"]
    again = run("Right")
    assert "top_left_foot_club" not in again and "LM" in again["highest_wage_position"]


def test_ingestion_returns_what_it_wrote(spark, sf0001, scratch):
    typed = ingest.ingest_player_csv(spark, sf0001, f"{scratch}/typed", f"{scratch}/bad")
    assert typed.count() == spark.read.parquet(f"{scratch}/typed").count() > 0
    ok, detail = same_rows(spark.read.parquet(f"{scratch}/bad").select("file_name", "line_number", "line", "reason").collect(), ingest.quarantine_bad_csv_lines(spark, sf0001).collect())
    assert ok, detail
