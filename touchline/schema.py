"""Column names of the player export and its derived tables."""

from __future__ import annotations

# The five goalkeeper skills, in export order.
GOALKEEPER_SKILLS = [
    "gk_diving",
    "gk_handling",
    "gk_kicking",
    "gk_positioning",
    "gk_reflexes",
]

# The 29 outfield skills, in export order.
OUTFIELD_SKILLS = [
    "crossing",
    "finishing",
    "heading_accuracy",
    "short_passing",
    "volleys",
    "dribbling",
    "curve",
    "fk_accuracy",
    "long_passing",
    "ball_control",
    "acceleration",
    "sprint_speed",
    "agility",
    "reactions",
    "balance",
    "shot_power",
    "jumping",
    "stamina",
    "strength",
    "long_shots",
    "aggression",
    "interceptions",
    "positioning",
    "vision",
    "penalties",
    "composure",
    "marking",
    "standing_tackle",
    "sliding_tackle",
]

SKILLS = GOALKEEPER_SKILLS + OUTFIELD_SKILLS

# Every column of the typed player table, in order, with its Spark SQL type.
PLAYER_COLUMNS: list[tuple[str, str]] = (
    [
        ("player_id", "bigint"),
        ("name", "string"),
        ("age", "int"),
        ("nationality", "string"),
        ("overall", "int"),
        ("potential", "int"),
        ("club", "string"),
        ("value", "string"),
        ("wage", "string"),
        ("preferred_foot", "string"),
        ("position", "string"),
        ("jersey_number", "int"),
        ("joined", "string"),
        ("loaned_from", "string"),
        ("contract_valid_until", "string"),
    ]
    + [(c, "int") for c in SKILLS]
    + [("release_clause", "string")]
)

PLAYER_COLUMN_NAMES = [c for c, _ in PLAYER_COLUMNS]
PLAYER_DDL = ", ".join(f"{c} {t}" for c, t in PLAYER_COLUMNS)
INTEGER_COLUMNS = [c for c, t in PLAYER_COLUMNS if t in ("int", "bigint")]

# Columns of the change feed that an update replaces in a player row.
UPDATE_FIELDS = ["club", "position", "overall", "value", "wage"]

# The nine columns of the relational load, in load order.
RELATIONAL_COLUMNS = [
    "overall",
    "position",
    "nationality",
    "name",
    "club",
    "wage",
    "value",
    "joined",
    "age",
]

MONEY_COLUMNS = ["value", "wage", "release_clause"]
