import os
import shutil

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import same_rows
from touchline.operators.feed import apply_updates, effective_updates
from touchline.plans.feed import club_wage_bills
from touchline.streaming import csv_stream
from touchline.streaming import feed_streams as fs


def _split_feed(spark, sf001, folder, parts=4):
    """Write the feed as several files in received_at order, oldest first."""
    u = spark.read.parquet(f"{sf001}/player_updates.parquet")
    ranked = u.withColumn("_part", F.ntile(parts).over(Window.orderBy("received_at", "update_id")))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/feed_{p:02d}")
    return u


def test_upsert_survives_a_restart(spark, sf001, scratch):
    u = _split_feed(spark, sf001, f"{scratch}/src")
    table, ckpt = f"{scratch}/table", f"{scratch}/ckpt"
    # First run sees two of the four files, the restart sees the rest.
    os.makedirs(f"{scratch}/live")
    for p in (1, 2):
        shutil.copytree(f"{scratch}/src/feed_{p:02d}", f"{scratch}/live/feed_{p:02d}")
    def live():
        return spark.readStream.schema(fs.UPDATE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{scratch}/live")
    fs.start_player_updates_upsert(live(), table, ckpt)
    for p in (3, 4):
        shutil.copytree(f"{scratch}/src/feed_{p:02d}", f"{scratch}/live/feed_{p:02d}")
    fs.start_player_updates_upsert(live(), table, ckpt)
    fs.start_player_updates_upsert(live(), table, ckpt)  # nothing new: no change
    got = fs.read_player_updates_table(spark, table)
    ok, detail = same_rows(got.collect(), effective_updates(u).collect())
    assert ok, detail


def test_club_wage_bill_stream_matches_batch(spark, sf001, scratch):
    u = _split_feed(spark, sf001, f"{scratch}/src")
    players = spark.read.parquet(f"{sf001}/players.parquet")
    os.makedirs(f"{scratch}/live")
    def live():
        return spark.readStream.schema(fs.UPDATE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{scratch}/live")
    for batch in ((1,), (2, 3), (4,)):
        for p in batch:
            shutil.copytree(f"{scratch}/src/feed_{p:02d}", f"{scratch}/live/feed_{p:02d}")
        fs.start_club_wage_bill(players, live(), f"{scratch}/out", f"{scratch}/ckpt")
    got = fs.read_club_wage_bills(spark, f"{scratch}/out")
    want = club_wage_bills(apply_updates(players, u))
    ok, detail = same_rows(got.collect(), want.collect())
    assert ok, detail


def test_csv_files_are_ingested_once(spark, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    # Invented export files.
    with open(f"{src}/a.csv", "w", newline="") as f:
        f.write("ID,Name,Age\n1,Al,20\nbad,Bo,21\n")
    def files():
        return csv_stream.read_export_file_stream(spark, src)
    csv_stream.start_csv_ingest(files(), f"{scratch}/t", f"{scratch}/q", f"{scratch}/c")
    with open(f"{src}/b.csv", "w", newline="") as f:
        f.write("Name,ID\r\nCy,2\r\n")
    csv_stream.start_csv_ingest(files(), f"{scratch}/t", f"{scratch}/q", f"{scratch}/c")
    rows = sorted((r.player_id, r.name) for r in csv_stream.read_ingested(spark, f"{scratch}/t").collect())
    assert rows == [(1, "Al"), (2, "Cy")]
    quarantine = spark.read.parquet(f"{scratch}/q").collect()
    assert [(r.file_name, r.line_number, r.reason) for r in quarantine] == [("a.csv", 3, "bad_integer")]


def test_lines_of_arriving_files_are_read_once(spark, scratch):
    os.makedirs(f"{scratch}/in")
    # Invented export files: a repeated row, a blank line, a bad number, and no rows at all.
    texts = {"a.csv": "ID,Name\n1,Al\n1,Al\n\nx,Bo\n", "b.csv": "Name,ID\r\nCy,2\r\n,3\r\n", "c.csv": "ID,Name\n"}
    for name, text in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as f:
            f.write(text)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    files = csv_stream.read_export_file_stream(spark, f"{scratch}/in").withColumn("line", counted("line"))
    csv_stream.start_csv_ingest(files, f"{scratch}/t", f"{scratch}/q", f"{scratch}/c")
    assert read.value == sum(text.count("\n") for text in texts.values())
    rows = [(r.player_id, r.name) for r in csv_stream.read_ingested(spark, f"{scratch}/t").collect()]
    assert sorted(rows, key=str) == [(1, "Al"), (1, "Al"), (2, "Cy"), (3, None)]
    assert [(r.file_name, r.line_number, r.line, r.reason) for r in spark.read.parquet(f"{scratch}/q").collect()] == [("a.csv", 5, "x,Bo", "bad_integer")]


def test_hourly_counts_emit_each_window_once_across_restarts(spark, sf001, scratch):
    u = _split_feed(spark, sf001, f"{scratch}/src")
    os.makedirs(f"{scratch}/live")

    def live():
        return spark.readStream.schema(fs.UPDATE_SCHEMA).option("recursiveFileLookup", True).parquet(f"{scratch}/live")

    for batch in ((1, 2), (3,), (4,)):
        for p in batch:
            shutil.copytree(f"{scratch}/src/feed_{p:02d}", f"{scratch}/live/feed_{p:02d}")
        fs.start_hourly_update_counts(live(), f"{scratch}/out", f"{scratch}/ckpt")
    emitted = spark.read.parquet(f"{scratch}/out")
    assert emitted.count() == emitted.select("window_start").distinct().count()
    got = fs.read_hourly_update_counts(spark, f"{scratch}/out", f"{scratch}/ckpt")
    want = (
        u.dropDuplicates(["update_id"])
        .groupBy(F.window("updated_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("updates"))
    )
    ok, detail = same_rows(got.collect(), want.collect())
    assert ok, detail


def test_compacted_upsert_table_has_one_row_per_player(spark, sf001, scratch):
    updates = fs.read_update_stream(spark, sf001, file_glob="player_updates.parquet")
    fs.start_player_updates_upsert(updates, f"{scratch}/table", f"{scratch}/ckpt")
    fs.compact_player_updates_table(spark, f"{scratch}/table", f"{scratch}/compact")
    compact = spark.read.parquet(f"{scratch}/compact")
    assert compact.count() == compact.select("player_id").distinct().count()
    ok, detail = same_rows(compact.collect(), fs.read_player_updates_table(spark, f"{scratch}/table").collect())
    assert ok, detail
