"""Structured Streaming jobs over the player change feed.

The feed is read as a stream of Parquet files (in a real deployment, files
landing in a folder; Kafka works the same way through ``readStream``). Every
job keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off. Sinks written from ``foreachBatch`` put each micro-batch
into a ``batch_id=<n>`` partition, replaced on replay, which makes a replayed
batch harmless: nothing is applied twice and nothing is lost. The hourly
counts use Spark's Parquet file sink, which commits through its own log.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.money import money_euros_exact
from touchline.operators.feed import UPDATE_COLUMNS
from touchline.operators.history import moves_on_arrival, newest_state
from touchline.schema import UPDATE_FIELDS
from touchline.session import matching_paths
from touchline.streaming.keyed_log import KeyedLog

# An update as it is remembered: the greatest one is the latest.
NEWEST_FIELDS = ["updated_at", "update_id", *UPDATE_FIELDS]
NEWEST_UPDATE = "struct<updated_at:timestamp,update_id:bigint,club:string,position:string,overall:int,value:string,wage:string>"

UPDATE_SCHEMA = (
    "update_id bigint, player_id bigint, updated_at timestamp, received_at timestamp, "
    "club string, position string, overall int, value string, wage string"
)


def read_update_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed as a stream of the Parquet files in ``source_dir``
    whose names match ``file_glob``, oldest first."""
    reader = spark.readStream.schema(UPDATE_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def _run(query_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Upsert of each player's latest update ------------------------------------


def _updates_table(spark: SparkSession, table_dir: str) -> KeyedLog:
    return KeyedLog(spark, table_dir, "player_id", NEWEST_UPDATE)


def start_player_updates_upsert(
    updates: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``table_dir`` holding every player's latest update.

    A micro-batch adds the latest update of each player it names; every few batches the
    table is compacted to one row per player."""
    table = _updates_table(updates.sparkSession, table_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.store(batch_id, batch.select("player_id", F.struct(*NEWEST_FIELDS).alias("newest")))

    return _run(updates.writeStream.foreachBatch(upsert), checkpoint_dir, available_now)


def read_player_updates_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: one row per player_id with its effective update."""
    return _updates_table(spark, table_dir).before().select("player_id", "newest.*").select(*UPDATE_COLUMNS)


def compact_player_updates_table(spark: SparkSession, table_dir: str, output_dir: str) -> None:
    """Write the keyed table as one row per player_id to a new folder (it must not exist),
    e.g. for readers that want plain rows."""
    read_player_updates_table(spark, table_dir).write.mode("errorifexists").parquet(output_dir)


# De-duplication of redeliveries ---------------------------------------------

DELIVERY_COLUMNS = ["update_id", "player_id", "updated_at", *UPDATE_FIELDS, "received_at"]


def _start_on_first_deliveries(
    updates: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool, report: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    """Write what ``report`` makes of each update's earliest delivery, once.

    The ids passed on so far are kept under ``output_dir/seen``; a micro-batch is reduced
    to one row per update before it is compared with them."""
    root = output_dir.rstrip("/")
    seen = KeyedLog(updates.sparkSession, f"{root}/seen", "update_id", "boolean")
    write = _batch_writer(f"{root}/updates")

    def pass_on(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("update_id").agg(F.min_by(F.struct(*DELIVERY_COLUMNS), "received_at").alias("first")).select("first.*")
        write(report(first.join(seen.before(batch_id), "update_id", "left_anti")), batch_id)
        seen.store(batch_id, batch.select("update_id", F.lit(True).alias("newest")))

    return _run(updates.writeStream.foreachBatch(pass_on), checkpoint_dir, available_now)


def start_dedupe_updates(updates: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Pass each update on once: its earliest delivery."""
    return _start_on_first_deliveries(updates, output_dir, checkpoint_dir, available_now, lambda first: first)


def read_deduplicated_updates(spark: SparkSession, output_dir: str) -> DataFrame:
    """What ``start_dedupe_updates`` or ``start_late_update_alerts`` has written."""
    return spark.read.parquet(f"{output_dir.rstrip('/')}/updates").drop("batch_id")


def late_updates(first: DataFrame, lateness_seconds: int = 3600) -> DataFrame:
    """Updates whose first delivery came more than ``lateness_seconds`` after the change
    (a late redelivery of an update that first arrived on time is none)."""
    delay = F.unix_micros("received_at") - F.unix_micros("updated_at")
    return first.where(delay > F.lit(lateness_seconds * 1000000)).select(
        "update_id", "player_id", "updated_at", "received_at", F.floor(delay / F.lit(1000000)).cast("bigint").alias("delay_seconds")
    )


def start_late_update_alerts(
    updates: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True, lateness_seconds: int = 3600
) -> StreamingQuery:
    """Report each late update once, when it arrives."""
    return _start_on_first_deliveries(updates, output_dir, checkpoint_dir, available_now, lambda first: late_updates(first, lateness_seconds))


# Club moves as they arrive ----------------------------------------------------


def start_transfer_alerts(updates: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Report each club move in the micro-batch in which its update arrives.

    Moves go to ``output_dir/moves``. Each player's newest update so far is kept under
    ``output_dir/newest``, so that the next batch continues where this one ends."""
    root = output_dir.rstrip("/")
    newest = KeyedLog(updates.sparkSession, f"{root}/newest", "player_id", "struct<updated_at:timestamp,update_id:bigint,club:string>")
    write_moves = _batch_writer(f"{root}/moves")

    def report(batch: DataFrame, batch_id: int) -> None:
        write_moves(moves_on_arrival(batch, newest.before(batch_id)), batch_id)
        newest.store(batch_id, batch.select("player_id", newest_state().alias("newest")))

    return _run(updates.writeStream.foreachBatch(report), checkpoint_dir, available_now)


def read_transfer_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = "update_id bigint, player_id bigint, updated_at timestamp, from_club string, to_club string, batch_id bigint"
    return spark.read.schema(schema).parquet(f"{output_dir.rstrip('/')}/moves").drop("batch_id")


# Hourly counts with late data -----------------------------------------------


def hourly_update_counts_stream(updates: DataFrame, lateness: str = "10 days") -> DataFrame:
    """Distinct updates per UTC hour of updated_at. The watermark on
    updated_at accepts updates up to ``lateness`` late and bounds the state:
    redelivery keys and hour windows are dropped once no accepted update can
    reach them."""
    once = updates.withWatermark("updated_at", lateness).dropDuplicates(["update_id", "updated_at"])
    return once.groupBy(F.window("updated_at", "1 hour")).agg(F.count(F.lit(1)).alias("updates")).select(
        F.col("window.start").alias("window_start"), "updates"
    )


def start_hourly_update_counts(
    updates: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True, lateness: str = "10 days"
) -> StreamingQuery:
    """Append mode: each window's count is written once, when the watermark
    has passed the window's end and no accepted update can reach it. The
    Parquet file sink commits through its own log, so a restart from the
    checkpoint neither repeats nor drops a window."""
    stream = (
        hourly_update_counts_stream(updates, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output_dir)
    )
    return _run(stream, checkpoint_dir, available_now)


def _aggregation_operator(spark: SparkSession, checkpoint_dir: str) -> int:
    """Id of the query's aggregation state (its operator is named
    'stateStoreSave'; the de-duplication state is named 'dedupe')."""
    meta = spark.read.format("state-metadata").load(checkpoint_dir)
    rows = meta.where(F.col("operatorName") == F.lit("stateStoreSave")).select("operatorId").collect()
    if not rows:
        raise ValueError(f"no aggregation state under {checkpoint_dir}")
    return rows[0][0]


def read_hourly_update_counts(spark: SparkSession, output_dir: str, checkpoint_dir: str | None = None) -> DataFrame:
    """Counts of the windows already emitted, plus, given the checkpoint, the
    current counts of windows still open (read from the query's state
    store), which is the complete picture once the input has ended."""
    emitted = spark.read.parquet(output_dir).select("window_start", "updates")
    if checkpoint_dir is None:
        return emitted
    state = spark.read.format("statestore").option(
        "operatorId", _aggregation_operator(spark, checkpoint_dir)
    ).load(checkpoint_dir)
    pending = state.select(
        F.col("key.window.start").alias("window_start"), F.col("value.count").alias("updates")
    )
    return emitted.unionByName(pending.join(emitted.select("window_start"), "window_start", "left_anti"))


# Club wage bills kept current ----------------------------------------------


def player_base_contributions(players: DataFrame) -> DataFrame:
    """Per player: the number of its rows, and per club where it has rows
    with a club and a position, its share of the club's head count and wage
    bill before any update."""
    rows = players.groupBy("player_id").agg(F.count(F.lit(1)).alias("rows"))
    cleaned = players.where(F.col("club").isNotNull() & F.col("position").isNotNull())
    per_club = cleaned.groupBy("player_id", "club").agg(
        F.sum(money_euros_exact("wage")).alias("wage_sum"),
        F.count(money_euros_exact("wage")).alias("wage_rows"),
    )
    return rows.join(per_club, "player_id", "left")


def _club_deltas(transitions: DataFrame, base: DataFrame) -> DataFrame:
    """Per club, the change in head count, wage sum and wage rows caused by
    a micro-batch of player transitions (old effective state -> new)."""
    t = transitions.join(base.select("player_id", "rows").distinct(), "player_id", "left").withColumn(
        "rows", F.coalesce(F.col("rows"), F.lit(1))
    )

    def entry(prefix: str, sign: int) -> DataFrame:
        euros = money_euros_exact(f"{prefix}_wage")
        ok = F.col(f"{prefix}_club").isNotNull() & F.col(f"{prefix}_position").isNotNull()
        return t.where(ok).select(
            F.col(f"{prefix}_club").alias("club"),
            F.lit(sign).alias("d_players"),
            (F.lit(sign) * euros * F.col("rows")).cast("decimal(38,8)").alias("d_wage"),
            F.when(euros.isNotNull(), F.lit(sign) * F.col("rows")).otherwise(F.lit(0)).cast("bigint").alias("d_wage_rows"),
        )

    new = entry("new", 1)
    old = entry("old", -1)
    first_time = t.where(~F.col("had_update")).select("player_id")
    base_removed = base.where(F.col("club").isNotNull()).join(first_time, "player_id", "left_semi").select(
        "club",
        F.lit(-1).alias("d_players"),
        (-F.col("wage_sum")).cast("decimal(38,8)").alias("d_wage"),
        (-F.col("wage_rows")).cast("bigint").alias("d_wage_rows"),
    )
    return (
        new.unionByName(old)
        .unionByName(base_removed)
        .groupBy("club")
        .agg(
            F.sum("d_players").cast("bigint").alias("d_players"),
            F.sum("d_wage").cast("decimal(38,8)").alias("d_wage"),
            F.sum("d_wage_rows").cast("bigint").alias("d_wage_rows"),
        )
    )


def _base_contributions(spark: SparkSession, root: str) -> DataFrame:
    """The first complete base table under ``root``."""
    return spark.read.parquet(matching_paths(spark, f"{root}/base/*/_SUCCESS")[0].rpartition("/")[0])


def start_club_wage_bill(
    players: DataFrame,
    updates: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-club head counts and wage bills as the feed streams over
    the fixed player table.

    The player table is reduced once to per-player base contributions
    (written under ``output_dir/base``). Each player's latest update is kept under
    ``output_dir/newest``. A micro-batch compares its own with these, turns the changes
    into per-club deltas, and appends them under ``output_dir/deltas`` (replaced on
    replay). Current bills are the
    base totals plus all deltas (``read_club_wage_bills``).
    """
    root, spark = output_dir.rstrip("/"), players.sparkSession
    if not matching_paths(spark, f"{root}/base/*/_SUCCESS"):
        # Each attempt has its own folder, so one that was cut short does no harm.
        player_base_contributions(players).write.parquet(f"{root}/base/{uuid.uuid4().hex}")
    base = _base_contributions(spark, root)
    newest = KeyedLog(spark, f"{root}/newest", "player_id", NEWEST_UPDATE)
    write_deltas = _batch_writer(f"{root}/deltas")

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("player_id").agg(F.max(F.struct(*NEWEST_FIELDS)).alias("new"))
        changes = latest.join(newest.before(batch_id).withColumnRenamed("newest", "old"), "player_id", "left").where("old is null or new > old")
        states = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in ("club", "position", "wage")]
        # The changes are read three times; they should be found once.
        changes = changes.select("player_id", F.col("old").isNotNull().alias("had_update"), *states).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_deltas(_club_deltas(changes, base), batch_id)
            newest.store(batch_id, latest.withColumnRenamed("new", "newest"))
        finally:
            changes.unpersist()

    return _run(updates.writeStream.foreachBatch(apply), checkpoint_dir, available_now)


def read_club_wage_bills(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current per-club head count and wage bill (null when no wage converts)."""
    root = output_dir.rstrip("/")
    base = _base_contributions(spark, root).where(F.col("club").isNotNull()).select(
        "club",
        F.lit(1).cast("bigint").alias("d_players"),
        F.col("wage_sum").cast("decimal(38,8)").alias("d_wage"),
        F.col("wage_rows").cast("bigint").alias("d_wage_rows"),
    )
    parts = base
    if matching_paths(spark, f"{root}/deltas/batch_id=*"):
        parts = base.unionByName(spark.read.parquet(f"{root}/deltas").drop("batch_id"))
    totals = parts.groupBy("club").agg(
        F.sum("d_players").alias("players"),
        F.sum("d_wage").alias("_wage"),
        F.sum("d_wage_rows").alias("_wage_rows"),
    )
    return totals.where(F.col("players") > 0).select(
        "club",
        F.col("players").cast("bigint").alias("players"),
        F.when(F.col("_wage_rows") > 0, F.col("_wage").cast("double")).alias("wage_bill"),
    )
