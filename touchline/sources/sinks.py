"""Writers for reports, relational tables and wide-column tables.

All writers default to failing when the target already exists, except the
report writer, whose reruns replace earlier reports. Connection settings and
credentials always come from the caller.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ranking import materialized
from touchline.session import checkpoint_root, matching_paths

__all__ = [
    "CASSANDRA_FORMAT",
    "checkpoint_root",
    "read_quarantine",
    "read_reports",
    "write_catalog_table",
    "write_quarantine",
    "write_relational",
    "write_reports",
    "write_wide_column",
]

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def write_reports(reports: DataFrame, output_dir: str, names: Sequence[str] = ()) -> None:
    """Write (report, line) rows as text: one folder partition per report
    (``report=<name>/``) holding its newline-terminated line. Partitions are
    named after the questions, so they read back as strings. A rerun
    replaces the earlier reports: only the partitions being written are
    replaced (dynamic partition overwrite), nothing else in the folder.
    Questions of ``names`` without an answer get an empty line, so that no
    earlier answer outlives them."""
    if names:
        asked = reports.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("report"))
        reports = asked.join(reports, "report", "left").fillna("", ["line"])
    (
        reports.select("report", "line")
        .repartition("report")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report")
        .text(output_dir)
    )


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """(report, line) of the questions that had an answer."""
    return spark.read.text(output_dir).where(F.col("value") != "").select("report", F.col("value").alias("line"))


def write_relational(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` to a relational database table over JDBC.

    With the default mode an existing table is an error and nothing is
    written. ``properties`` carries the driver class, user and password
    supplied by the caller; none are stored here.
    """
    df.write.jdbc(url=url, table=table, mode=mode, properties=dict(properties or {}))


def write_quarantine(bad_lines: DataFrame, path: str, lines: DataFrame) -> None:
    """Write the quarantined ones of ``lines`` partitioned by export file; a rerun
    replaces the quarantine of the files it read again and keeps the others.

    Only a partition with rows replaces an older one. So a file that had bad lines before
    and has none now gets one row without a line number, which readers skip."""
    spark = bad_lines.sparkSession
    if matching_paths(spark, f"{path}/file_name=*"):
        before = materialized(spark.read.parquet(path).select("file_name").distinct())
        read = lines.select("file_name").distinct().join(before, "file_name", "left_semi")
        emptied = read.join(bad_lines.select("file_name").distinct(), "file_name", "left_anti")
        bad_lines = bad_lines.unionByName(emptied, allowMissingColumns=True)
    (
        bad_lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined lines; an empty quarantine has no rows."""
    schema = "line_number bigint, line string, reason string, file_name string"
    return spark.read.schema(schema).parquet(path).where("line_number is not null").select("file_name", "line_number", "line", "reason")


def write_catalog_table(df: DataFrame, table: str, mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write ``df`` as a table of the session catalog (same failure rule)."""
    df.write.mode(mode).format(fmt).saveAsTable(table)


def write_wide_column(
    df: DataFrame,
    keyspace: str,
    table: str,
    fmt: str = CASSANDRA_FORMAT,
    options: Mapping[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write every row to a wide-column table named by the caller.

    The default format is the Cassandra connector, which appends to an
    existing table (the table and its key are defined in the store). Any
    other Spark data source can be named with ``fmt``; then ``keyspace`` and
    ``table`` form the output path ``<keyspace>/<table>``.
    """
    writer = df.write.mode(mode).options(**dict(options or {}))
    if fmt == CASSANDRA_FORMAT:
        writer.format(fmt).options(keyspace=keyspace, table=table).save()
    else:
        writer.format(fmt).save(f"{keyspace.rstrip('/')}/{table}")


