"""Join-date text such as 'Jul 1, 2004' parsed to a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month, space, one- or two-digit day, comma, space,
# four-digit year, and nothing else. Month names are case-sensitive.
JOINED_TEXT = (
    r"^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}$"
)
JOINED_FORMAT = "MMM d, yyyy"


def parse_join_date(text: Column | str) -> Column:
    """The date of a 'Mon d, yyyy' text; impossible dates and other text give null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(JOINED_TEXT), F.try_to_date(c, JOINED_FORMAT))
