import os

import pytest

from tests.players import make_slots
from touchline.operators.csv_lines import classify_lines
from touchline.plans.exports import read_export, reports_from_export, wide_column_load_from_export
from touchline.plans.ingest import ingest_cells, ingest_lines
from touchline.sources.sinks import read_quarantine
from touchline.sources.tables import read_player_csv_lines


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_export_binds_columns_by_name(spark, scratch):
    # Invented export files: one with a byte-order mark and an unnamed index
    # column, one with columns in another order.
    os.makedirs(f"{scratch}/in")
    _write(f"{scratch}/in/a.csv", '﻿,ID,Name,Club,Position,Overall,Wage,Preferred Foot,Age\n0,1,"Al, B",X,LM,70,€10K,Left,20\n')
    _write(f"{scratch}/in/b.csv", "Position,ID,Overall,Club,Name,Wage,Age,Preferred Foot\nGK,2,60,Y,Bo,€5K,31,Right\n")
    rows = {}
    for path in (f"{scratch}/in/a.csv", f"{scratch}/in/b.csv"):
        for r in read_export(spark, path).collect():
            rows[r.player_id] = (r.name, r.club, r.position, r.overall, r.wage, r.preferred_foot, r.age)
    assert rows == {1: ("Al, B", "X", "LM", 70, "€10K", "Left", 20), 2: ("Bo", "Y", "GK", 60, "€5K", "Right", 31)}
    typed = read_export(spark, f"{scratch}/in/a.csv", infer_types=True).first()
    assert (typed.player_id, typed.age) == (1, 20)


def test_lines_left_out_of_a_load_are_kept(spark, scratch):
    # An invented export with a word for a number and a line that is too short.
    os.makedirs(f"{scratch}/in")
    _write(f"{scratch}/in/a.csv", "ID,Name,Age\n1,Al,20\n2,Bo,N/A\n3,Cy\n")
    assert [r.player_id for r in read_export(spark, f"{scratch}/in", quarantine_dir=f"{scratch}/bad").collect()] == [1]
    assert {r.line for r in read_quarantine(spark, f"{scratch}/bad").collect()} == {"2,Bo,N/A", "3,Cy"}
    wide_column_load_from_export(spark, f"{scratch}/in", scratch, "wide", fmt="parquet", quarantine_dir=f"{scratch}/short")
    assert [r.line for r in read_quarantine(spark, f"{scratch}/short").collect()] == ["3,Cy"]


def test_reports_from_csv_export(spark, scratch):
    os.makedirs(f"{scratch}/in")
    _write(f"{scratch}/in/a.csv", "ID,Name,Club,Position,Overall,Wage,Value,Preferred Foot,Age\n1,Al,X,LM,70,€10K,€1M,Left,20\n")
    make_slots(spark).write.parquet(f"{scratch}/slots")
    lines = reports_from_export(spark, f"{scratch}/in", f"{scratch}/slots", f"{scratch}/out")
    assert {r.report for r in lines.collect()} == {"top_left_foot_club", "value_vs_wage_leader", "highest_wage_position"}
    assert os.path.isdir(f"{scratch}/out/report=top_left_foot_club")


def test_export_lines_are_numbered_across_file_splits(spark, scratch):
    from touchline.sources.csv_files import read_export_lines

    os.makedirs(f"{scratch}/lines")
    # Invented export text: header, numbered rows, blank lines and CRLF endings.
    rows = ["﻿ID,Name"] + [f"{i},P{i}" + ("\r" if i % 7 == 0 else "") if i % 11 else "" for i in range(1, 3000)]
    _write(f"{scratch}/lines/big.csv", "\n".join(rows) + "\n")
    _write(f"{scratch}/lines/small.csv", "ID,Name\n1,A\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r.file_name, r.line_number): r.line for r in read_export_lines(spark, f"{scratch}/lines").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("big.csv", n + 1): line for n, line in enumerate(rows)}
    want[("big.csv", 1)] = "ID,Name"  # the text reader drops a leading byte-order mark
    want.update({("small.csv", 1): "ID,Name", ("small.csv", 2): "1,A"})
    assert got == want


LINES = "file_name string, line_number bigint, line string"


def test_a_corrected_file_leaves_no_old_bad_lines(spark, scratch):
    # Invented export lines.
    first = [("a.csv", 1, "ID,Name"), ("a.csv", 2, "x,Al"), ("b.csv", 1, "ID"), ("b.csv", 2, "y")]
    ingest_lines(spark.createDataFrame(first, LINES), quarantine_path=f"{scratch}/bad")
    assert {r.line for r in read_quarantine(spark, f"{scratch}/bad").collect()} == {"x,Al", "y"}
    again = [("a.csv", 1, "ID,Name"), ("a.csv", 2, "1,Al")]
    assert ingest_lines(spark.createDataFrame(again, LINES), quarantine_path=f"{scratch}/bad").count() == 1
    assert {r.line for r in read_quarantine(spark, f"{scratch}/bad").collect()} == {"y"}


def test_a_header_clash_leaves_no_files(spark, scratch):
    # Invented export lines; two names of one header differ by case only.
    lines = [("a.csv", 1, "ID,Name"), ("a.csv", 2, "1,Al,x"), ("b.csv", 1, "ID,id"), ("b.csv", 2, "1,2")]
    with pytest.raises(ValueError, match="b.csv"):
        ingest_cells(spark.createDataFrame(lines, LINES), lambda cells: cells.write.parquet(f"{scratch}/cells"), f"{scratch}/bad")
    assert os.listdir(scratch) == []


def test_lines_are_not_moved_to_find_their_header(spark, sf0001):
    classified = classify_lines(read_player_csv_lines(spark, sf0001))
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
