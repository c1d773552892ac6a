"""Reading player exports from CSV files on a file system.

Two readers are offered:

* ``read_player_csv`` is Spark's CSV reader with a header row, for a folder of
  exports that share one layout; types are inferred by default, or every
  column is read as text and cast *by name* to the player types (a partial
  CSV schema would bind by position and mislabel reordered columns);
* ``read_export_lines`` reads the files line by line, in parallel splits, and
  numbers the lines of each file, giving (file_name, line_number, line) rows
  that the line parser turns into typed rows with each file's own header.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.schema import PLAYER_COLUMNS


def read_player_csv(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """Spark's CSV reader over ``path`` with a header row, UTF-8, empty fields
    as null; columns keep their export names. Types are inferred (one extra
    pass) or every column is text; ``cast_export_columns`` binds and types
    them by name."""
    reader = spark.read.option("header", True).option("encoding", "UTF-8")
    return reader.option("inferSchema", infer_types).csv(path)


def cast_export_columns(raw: DataFrame) -> DataFrame:
    """Bind export columns to player columns by name and cast them; columns
    the export lacks are null."""
    by_name = {}
    for c in raw.columns:
        by_name.setdefault(_snake(c), c)
    out = []
    for name, sql_type in PLAYER_COLUMNS:
        if name in by_name:
            out.append(F.col(f"`{by_name[name]}`").try_cast(sql_type).alias(name))
        else:
            out.append(F.lit(None).cast(sql_type).alias(name))
    return raw.select(*out)


def _snake(name: str) -> str:
    """Python twin of ``csv_lines.snake_case`` for names known on the driver."""
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", s)
    s = re.sub(r" +", "_", s.strip()).lower()
    return "player_id" if s == "id" else s


def read_export_lines(spark: SparkSession, path: str, path_glob: str = "*.csv") -> DataFrame:
    """(file_name, line_number, line) for every physical line of the CSV files
    under ``path``. Lines are split on '\\n' only, so a carriage return
    before the newline stays on the line; a byte-order mark at the start of
    a file is dropped by the reader. Large files are read in parallel splits
    (see ``numbered_lines``)."""
    raw = (
        spark.read.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", path_glob)
        .load(path)
    )
    return numbered_lines(with_line_positions(raw))


def with_line_positions(raw: DataFrame) -> DataFrame:
    """Tag the rows of a line-by-line text read with their file and the start
    of the file split that holds them."""
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def numbered_lines(positions: DataFrame) -> DataFrame:
    """1-based line numbers per file from (file_name, _block, line) rows as
    read from the text files (before any shuffle).

    A per-task increasing id records read order (a task reads each of its
    file splits from start to end). Lines are counted per file split, a
    prefix sum over the splits of a file (a few rows per file) gives each
    split its offset, and a window over one split orders its lines. No window
    spans a whole file.
    """
    tagged = positions.withColumn("_seq", F.monotonically_increasing_id())
    counts = tagged.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    in_split = Window.partitionBy("file_name", "_block").orderBy("_seq")
    return (
        tagged.withColumn("_k", F.row_number().over(in_split))
        .join(offsets, ["file_name", "_block"])
        .select("file_name", (F.col("_off") + F.col("_k")).cast("bigint").alias("line_number"), "line")
    )
