"""Exact duplicates, found by comparing recipes of content-defined chunks.

White space is deleted from a text, and the rest is cut where its own bytes say
so, so equal texts are always cut alike. Each chunk gets a 64-bit identifier,
which is verified over the whole corpus: if two different chunks share one, the
documents that hold them are told apart by a second 64-bit value. Documents are
equal when their ordered lists of identifiers are equal. Only identifiers are
shuffled, never texts.

Defined results: a null text counts as empty, and all empty texts are equal.
A null id never wins over another id. Each row is judged by itself, so of rows
that share an id, or have none, only those with equal texts are copies. Columns
other than the id and the text are ignored by ``find_copies`` and kept by
``drop_copies``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.row_keys import keyed_rows
from touchline.llm.sides import small_side

WHITE_SPACE = b" \t\n\v\f\r"
AVERAGE_CHUNK_BITS = 11
SHORTEST_CHUNK = 512
LONGEST_CHUNK = 16384
# Odd constant of multiplicative hashing (2**64 divided by the golden ratio).
SPREAD = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 20

RECIPE_SCHEMA = "row_key long, doc_id long, n_chars long, text_sha256 string, recipe array<long>, checks array<long>"


def chunk_ends(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: after every 8 bytes whose hash is zero in
    its top bits, with a shortest and a longest length."""
    ends, last = [], 0
    for start in range(0, len(data) - 7, BLOCK):
        size = min(BLOCK, len(data) - 7 - start)
        window = np.ndarray((size,), dtype="<u8", buffer=data, offset=start, strides=(1,))
        marks = np.flatnonzero((window * SPREAD) >> np.uint64(64 - AVERAGE_CHUNK_BITS) == 0)
        for mark in (marks + (start + 8)).tolist():
            while mark - last > LONGEST_CHUNK:
                last += LONGEST_CHUNK
                ends.append(last)
            if mark - last >= SHORTEST_CHUNK:
                last = mark
                ends.append(last)
    while len(data) - last > LONGEST_CHUNK:
        last += LONGEST_CHUNK
        ends.append(last)
    if last < len(data):
        ends.append(len(data))
    return ends


def _recipes(batches: Iterator[pa.RecordBatch], id_bits: int) -> Iterator[pa.RecordBatch]:
    mask = (1 << id_bits) - 1
    for batch in batches:
        digests, recipes, checks = [], [], []
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            data = (text or b"").translate(None, WHITE_SPACE)
            digests.append(hashlib.sha256(data).hexdigest())
            recipe, check, start = [], [], 0
            for end in chunk_ends(data):
                digest = hashlib.sha256(data[start:end]).digest()
                recipe.append(int.from_bytes(digest[:8], "little", signed=True) & mask if id_bits < 64 else int.from_bytes(digest[:8], "little", signed=True))
                check.append(int.from_bytes(digest[8:16], "little", signed=True))
                start = end
            recipes.append(recipe)
            checks.append(check)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("row_key"),
                batch.column("doc_id"),
                batch.column("n_chars"),
                pa.array(digests, pa.string()),
                pa.array(recipes, pa.list_(pa.int64())),
                pa.array(checks, pa.list_(pa.int64())),
            ],
            ["row_key", "doc_id", "n_chars", "text_sha256", "recipe", "checks"],
        )


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bits: int = 64) -> DataFrame:
    """For every row of ``docs``, the row that stands for all equal texts.

    Of equal texts the one with the most code points before white space is
    deleted stays, then the smallest id, then any one row. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256``, one row per input row. ``id_bits``
    is the width of the chunk identifiers.
    """
    return _compared(docs, F.monotonically_increasing_id(), F.col(id_col), F.col(text_col), id_bits).drop("row_key")


def _compared(rows: DataFrame, row_key: Column, doc_id: Column, text: Column, id_bits: int = 64) -> DataFrame:
    """What ``find_copies`` returns, with the key of each row."""
    texts = rows.select(
        row_key.alias("row_key"),
        doc_id.cast("long").alias("doc_id"),
        F.coalesce(F.char_length(text), F.lit(0)).cast("long").alias("n_chars"),
        text.alias("text"),
    )
    recipes = texts.mapInArrow(lambda batches: _recipes(batches, id_bits), RECIPE_SCHEMA).checkpoint()

    chunks = recipes.select(F.explode(F.arrays_zip("recipe", "checks")).alias("chunk"))
    shared = (
        chunks.groupBy(F.col("chunk.recipe").alias("chunk_id"))
        .agg(F.min("chunk.checks").alias("low"), F.max("chunk.checks").alias("high"))
        .where("low <> high")
    )
    # Distinct chunks collide in 64 bits about once per six billion of them squared
    # over 2**65, so this list stays tiny for any corpus.
    ambiguous = [row.chunk_id for row in shared.select("chunk_id").collect()]
    recipes = recipes.select(
        "row_key",
        "doc_id",
        "n_chars",
        "text_sha256",
        "recipe",
        F.transform(
            F.filter(F.arrays_zip("recipe", "checks"), lambda c: c["recipe"].isin(ambiguous)),
            lambda c: c["checks"],
        ).alias("told_apart")
        if ambiguous
        else F.array().cast("array<long>").alias("told_apart"),
    )

    same = ["recipe", "told_apart"]
    groups = (
        recipes.groupBy(*same)
        .agg(
            F.count("*").alias("group_size"),
            F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), "row_key")).alias("longest"),
        )
        .where("group_size > 1")
        .select(*same, "group_size", (-F.col("longest.minus_id")).alias("keep_id"), F.col("longest.row_key").alias("keep_key"))
        .checkpoint()
    )
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return (
        recipes.join(groups, same, "left")
        .withColumn("keep_id", keep_id)
        .select(
            "row_key",
            "doc_id",
            "keep_id",
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("row_key") == F.coalesce("keep_key", "row_key")).alias("kept"),
            "text_sha256",
        )
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    rows = keyed_rows(docs)
    found = _compared(rows, F.col("row_key"), F.col("row")[id_col], F.col("row")[text_col])
    dropped = small_side(found.where("not kept").select("row_key").checkpoint())
    return rows.join(dropped, "row_key", "left_anti").select("row.*")
