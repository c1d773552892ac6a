"""Row cleaning and column renaming shared by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cleaned_players(players: DataFrame, club: str = "club", position: str = "position") -> DataFrame:
    """Player rows whose club and position are both non-null.

    Nothing else is removed: repeated rows and repeated player ids stay, and
    strings are kept exactly as written (no trimming, no case folding).
    """
    return players.where(F.col(club).isNotNull() & F.col(position).isNotNull())


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name, keeping spaces and dots as they are.

    Columns are renamed by position, so names holding dots or spaces need no
    quoting. Two names that collide after lower-casing raise ``ValueError``
    before anything is written.
    """
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(
                f"columns {seen[low]!r} and {original!r} both become {low!r} when lower-cased"
            )
        seen[low] = original
    return df.toDF(*lowered)
