"""Small player tables built inside tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.schema import PLAYER_COLUMN_NAMES, PLAYER_DDL


def make_players(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A players table with the full schema; columns not given are null."""
    full = [tuple(r.get(c) for c in PLAYER_COLUMN_NAMES) for r in rows]
    return spark.createDataFrame(full, PLAYER_DDL)


SLOTS_442 = [
    ("RB", ["RB"]),
    ("RCB", ["CB", "RCB"]),
    ("LCB", ["CB", "LCB"]),
    ("LB", ["LB"]),
    ("RM", ["RM", "RWM"]),
    ("LCM", ["LCM", "CM"]),
    ("RCM", ["RCM", "CM"]),
    ("LM", ["LM", "LWM"]),
    ("FW", ["RF", "CF", "LF"]),
    ("ST", ["ST"]),
]


def make_slots(spark: SparkSession, formations: dict | None = None) -> DataFrame:
    """A formation slot table; by default the 4-4-2 with its ten slots."""
    formations = formations or {"4-4-2": SLOTS_442}
    rows = [
        (f, slot, i + 1, pos)
        for f, slots in formations.items()
        for i, (slot, positions) in enumerate(slots)
        for pos in positions
    ]
    return spark.createDataFrame(rows, "formation string, slot string, slot_order int, position string")
