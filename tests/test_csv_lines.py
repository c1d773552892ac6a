import pandas as pd
import pytest

from tests.compare import same_rows
from tests.conftest import data_root
from tests.csv_oracle import read
from touchline.operators import csv_lines


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_number bigint, line string")


HEADER = "ID,Name,Age,Joined"


def test_hand_made_lines(spark):
    # Invented export lines covering quoting, blanks, repeats and bad values.
    rows = [
        ("a.csv", 1, "﻿,ID,Name,Age,Joined\r"),
        ("a.csv", 2, '0,7,"Smith, J.",24,"Jul 1, 2004"\r'),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, ",ID,Name,Age,Joined\r"),
        ("a.csv", 5, '1,8,"Say ""Hi""",,"Jan 2, 2010"\r'),
        ("a.csv", 6, '2,9,"Never closed,30,x\r'),
        ("a.csv", 7, "3,10,N,7O,x\r"),
        ("a.csv", 8, "4,N/A,N,20,x\r"),
        ("a.csv", 9, "5,11,N,20\r"),
        ("b.csv", 1, "Name,ID"),
        ("b.csv", 2, "Bo,12"),
        ("b.csv", 3, ""),
        ("b.csv", 4, "Name,ID"),
    ]
    classified = csv_lines.classify_lines(_lines(spark, rows))
    typed = {r.player_id: (r.name, r.age, r.joined) for r in csv_lines.typed_players(classified).collect()}
    assert typed == {7: ("Smith, J.", 24, "Jul 1, 2004"), 8: ('Say "Hi"', None, "Jan 2, 2010"), 12: ("Bo", None, None)}
    bad = sorted((r.file_name, r.line_number, r.reason) for r in csv_lines.quarantined_lines(classified).collect())
    assert bad == [("a.csv", 6, "field_count"), ("a.csv", 7, "bad_integer"), ("a.csv", 8, "bad_integer"),
                   ("a.csv", 9, "field_count")]
    summary = {r.file_name: tuple(r)[1:] for r in csv_lines.file_summary(_lines(spark, rows)).collect()}
    assert summary == {"a.csv": (True, True, 5, 2, 4, 1, 1), "b.csv": (False, False, 2, 1, 0, 1, 1)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parser_matches_plain_python(spark, folder):
    path = f"{data_root()}/{folder}/player_csv.parquet"
    pdf = pd.read_parquet(path)
    typed, bad, summary, drift = read(zip(pdf["file_name"], pdf["line_number"], pdf["line"]))
    lines = spark.read.parquet(path)
    classified = csv_lines.classify_lines(lines)
    ok, detail = same_rows(csv_lines.typed_players(classified).collect(), typed)
    assert ok, detail
    ok, detail = same_rows(csv_lines.quarantined_lines(classified).collect(), bad)
    assert ok, detail
    got_summary = {r.file_name: tuple(r)[1:] for r in csv_lines.file_summary(lines).collect()}
    assert got_summary == summary
    ok, detail = same_rows(csv_lines.schema_drift(lines).collect(), drift)
    assert ok, detail


def test_reordered_columns_bind_by_name(spark):
    rows = [("x.csv", 1, "Age,Name,ID"), ("x.csv", 2, "31,Al,5"), ("y.csv", 1, "ID,Age,Name"), ("y.csv", 2, "6,32,Bo")]
    typed = sorted((r.player_id, r.name, r.age) for r in csv_lines.typed_players(csv_lines.classify_lines(_lines(spark, rows))).collect())
    assert typed == [(5, "Al", 31), (6, "Bo", 32)]
