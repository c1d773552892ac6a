"""Keys for rows, where ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``row_key, row``: every row of ``docs`` as a struct with a key of its own.

    Keys depend on how rows are read, so they are stored with the rows once; a
    decision about a key is then always about the same row.
    """
    return docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("row")).checkpoint()
