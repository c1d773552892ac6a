"""One clean reading of the dirty player export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.dates import parse_join_date
from touchline.functions.money import repaired_euros
from touchline.schema import MONEY_COLUMNS

EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(text: Column | str) -> Column:
    """Text without Unicode white space at both ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, EDGE_WHITE_SPACE, ""), F.lit(""))


def repaired_players(players: DataFrame) -> DataFrame:
    """Every player row with trimmed text, upper-case position, 'Left' or 'Right' as
    preferred foot, money in whole euros and the join date as a date. What can't be read
    becomes null. Rows that are then equal appear once; other rows of a repeated player
    id stay, since nothing tells which is right."""
    text = {name: trimmed(name) for name, kind in players.dtypes if kind == "string"}
    foot = F.initcap(F.lower(text["preferred_foot"]))
    repaired = text | {name: repaired_euros(name) for name in MONEY_COLUMNS}
    repaired["position"] = F.upper(text["position"])
    repaired["preferred_foot"] = F.when(foot.isin("Left", "Right"), foot)
    repaired["joined"] = parse_join_date(text["joined"])
    return players.withColumns(repaired).distinct()
