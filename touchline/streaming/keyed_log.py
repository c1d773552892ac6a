"""What a stream remembers per key, as a table that micro-batches read and extend.

A batch stores the newest value of every key it saw in a folder of its own. A replay
stores the same values again, which changes nothing, and it reads only what earlier
batches stored, so it sees the same memory as the first attempt. Every few batches the newest values are gathered in a
snapshot, and reads start there. All of it is Spark work: no state function runs per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import matching_paths

SNAPSHOT_EVERY = 20


class KeyedLog:
    """Remembers, per ``key``, the greatest ``newest`` ever stored."""

    def __init__(self, spark: SparkSession, root: str, key: str, newest_type: str):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.schema = f"{key} bigint, newest {newest_type}"

    def _folders(self, kind: str) -> list[tuple[int, str]]:
        """Complete folders of ``snapshots`` or ``batches`` with their batch ids."""
        folders = [path.rpartition("/")[0] for path in matching_paths(self.spark, f"{self.root}/{kind}/*/_SUCCESS")]
        return [(int(folder.rpartition("/")[2].partition("-")[0]), folder) for folder in folders]

    def before(self, batch_id: float = float("inf")) -> DataFrame:
        """The memory of all batches before ``batch_id``, or of all: one row per key."""
        start, snapshot = max([s for s in self._folders("snapshots") if s[0] < batch_id], default=(-1, None))
        folders = [folder for n, folder in self._folders("batches") if start < n < batch_id] + [snapshot] * (start >= 0)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders).groupBy(self.key).agg(F.max("newest").alias("newest"))

    def store(self, batch_id: int, rows: DataFrame) -> None:
        """Remember ``rows`` (the key and ``newest``) as seen by ``batch_id``."""
        name = f"{batch_id}-{uuid.uuid4().hex}"
        rows.groupBy(self.key).agg(F.max("newest").alias("newest")).write.parquet(f"{self.root}/batches/{name}")
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            self.before(batch_id + 1).write.parquet(f"{self.root}/snapshots/{name}")
