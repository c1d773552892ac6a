"""Small tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, dropped_id string, found_id string, found_spans string"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


def odd_texts() -> list[str | None]:
    long = words(1, 30_000)
    return [None, "", " \t\n", "One", "two words", long, long + " more", words(2, 80), words(2, 80).upper(), words(2, 80) + " ", words(3, 200), "ÅÉ ß 한국어 🙂   x", "x" * 70_000]


def documents(spark, texts: list[str | None]):
    """Documents with these texts, and columns whose names the operators use too."""
    rows = [(i, text, "en" if i % 2 else None, None, None, "kept", "kept", "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
