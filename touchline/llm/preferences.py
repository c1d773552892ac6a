"""Preference examples from pairs of chosen and rejected conversations.

The turns that both conversations of a pair share from the start are rendered
once, as the prompt. What follows in each is a completion, together with the
spans to learn from: only the assistant's words count, the rest is masked.

The shared start is found by comparing single turns, so that even a pair with
very many turns is spread over tasks until its text is put together.

Defined results: turns are ordered by turn number, then by role and text, so
repeated numbers keep a fixed order. A null role counts as ``user``, a null
text as empty. Turns without a pair id are ignored. If one conversation is the
start of the other, its completion is empty; a pair with one side only has an
empty prompt. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.places import placed

TEMPLATE_OPEN = "<|{role}|>\n"
TEMPLATE_CLOSE = "\n<|end|>\n"
LEARNED_ROLE = "assistant"


def _numbered(turns: DataFrame, side: str) -> DataFrame:
    """Turns of one side with their place in the conversation, from 0."""
    turns = turns.where("pair_id is not null").select(
        "pair_id",
        "turn",
        F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return placed(turns, "pair_id", ["turn", "role", "text"]).select("pair_id", "place", F.struct("role", "text").alias(side))


def _opening(turn: Column) -> Column:
    before, after = TEMPLATE_OPEN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _rendered(turns: Column) -> Column:
    parts = F.transform(turns, lambda t: F.concat(_opening(t), t["text"], F.lit(TEMPLATE_CLOSE)))
    return F.array_join(parts, "")


def _learned_spans(turns: Column) -> Column:
    """Spans of the assistant's words in the rendered turns, end mark included."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.char_length(_opening(turn))
        end = begin + F.char_length(turn["text"]) + len(TEMPLATE_CLOSE)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per pair: ``pair_id, prompt_turns, prompt, chosen, chosen_spans,
    rejected, rejected_spans``.

    ``chosen`` and ``rejected`` hold turns (``pair_id, turn, role, text``).
    Spans are character ranges of a completion to learn from, end exclusive.
    """
    turns = _numbered(chosen, "chosen").join(_numbered(rejected, "rejected"), ["pair_id", "place"], "full")
    differs = F.when(~F.col("chosen").eqNullSafe(F.col("rejected")), F.col("place"))
    pairs = turns.groupBy("pair_id").agg(
        F.coalesce(F.min(differs), F.max("place") + 1).alias("prompt_turns"),
        F.array_sort(F.collect_list(F.struct("place", "chosen", "rejected"))).alias("turns"),
    )

    def side(name: str) -> Column:
        later = F.filter("turns", lambda t: (t["place"] >= F.col("prompt_turns")) & t[name].isNotNull())
        return F.transform(later, lambda t: t[name])

    shared = F.transform(F.filter("turns", lambda t: t["place"] < F.col("prompt_turns")), lambda t: t["chosen"])
    return pairs.select(
        "pair_id",
        "prompt_turns",
        _rendered(shared).alias("prompt"),
        _rendered(side("chosen")).alias("chosen"),
        _learned_spans(side("chosen")).alias("chosen_spans"),
        _rendered(side("rejected")).alias("rejected"),
        _learned_spans(side("rejected")).alias("rejected_spans"),
    )
