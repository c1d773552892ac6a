import os

from touchline.__main__ import main


def test_reports_from_the_command_line(spark, sf0001, scratch):
    out = f"{scratch}/reports"
    main(["reports", "--data", sf0001, "--out", out])
    folders = sorted(d for d in os.listdir(out) if d.startswith("report="))
    assert "report=strongest_formation_club" in folders
    assert spark.read.text(out).count() == len(folders)


def test_apply_updates_from_the_command_line(spark, sf0001, scratch):
    out = f"{scratch}/merged"
    main(["apply-updates", "--data", sf0001, "--out", out])
    merged = spark.read.parquet(out)
    players = spark.read.parquet(f"{sf0001}/players.parquet")
    assert merged.columns == players.columns
    assert merged.count() >= players.count()


def test_run_any_job_by_name(spark, sf0001, scratch):
    out = f"{scratch}/rankings"
    main(["run", "--job", "squads.club_rankings", "--data", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["club", "head_count"]
    assert written.count() == spark.read.parquet(f"{sf0001}/players.parquet").where("club is not null and position is not null").select("club").distinct().count()
