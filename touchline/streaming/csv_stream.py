"""Streaming ingestion of CSV export files as they land in a folder.

The file source takes each new file once, whole (a file never spans two
micro-batches): the list of files already taken lives in the checkpoint, so a
restart neither re-reads finished files nor misses new ones. Files are read
line by line in parallel splits; each micro-batch numbers the lines of its
files and runs the same line parser as the batch ingestion, appending typed
rows and quarantined lines under ``batch_id=<n>`` partitions (replaced on
replay).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.csv_lines import classify_lines, quarantined_lines, typed_players
from touchline.sources.csv_files import numbered_lines, with_line_positions


def read_export_file_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.csv", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The lines of newly arrived files, split on '\\n' only, tagged with
    their file and file split (see ``with_line_positions``); each micro-batch
    numbers them (``numbered_lines``)."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_line_positions(reader.load(source_dir))


def start_csv_ingest(
    files: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    def ingest(batch: DataFrame, batch_id: int) -> None:
        # Every use of a batch reads its files again. They are read once here, so the passes
        # that number the lines see the same file splits even while the cluster grows.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        lines = numbered_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        classified = classify_lines(lines).drop("header_fields", "fields", "well_formed").persist(StorageLevel.MEMORY_AND_DISK)
        batch.unpersist()  # finding the headers has numbered all lines
        for rows, path in ((typed_players(classified), table_dir), (quarantined_lines(classified), quarantine_dir)):
            (
                rows.withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )
        classified.unpersist()
        lines.unpersist()

    writer = files.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).drop("batch_id")
