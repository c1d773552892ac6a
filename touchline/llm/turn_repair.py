"""Cheapest repair of conversations whose turns are missing, repeated or damaged.

A repaired conversation is empty, or it is an optional system turn followed by user
and assistant turns in alternation, ending with an assistant turn. Turns can be kept
(no cost), given to the user or the assistant instead (2) or deleted (3), and empty
user or assistant turns can be inserted (2). Blank turns and turns that repeat an
earlier one must go; a turn that breaks off costs 1 more if it stays. The ``audit`` of
a conversation lists its edits in order: K, R, D, I.

What a repair costs depends only on the sequence of roles and faults, one letter a
turn, and many conversations share theirs. So each sequence is solved once:

* Re-Pair: the pair of neighbouring letters that is most frequent among all
  sequences becomes a new letter, a rule, again and again.
* Every rule gets a matrix: the cheapest way through its turns from each state of the
  grammar to each other. It is the min-plus product of the matrices of its two parts.
  The edits are kept as a rope, which refers to the ropes of the parts.
* A sequence, written with the rules, is the product of a few such matrices.

Equal costs go to the audit that is first in ASCII order.

Turns are ordered and joined by place, so a very long conversation is spread over
tasks; only its letters, like its audit, come together in one row.

Defined results: a null role or text counts as one space. Turns are ordered by number,
nulls first, then by role and a digest of the text. Turns without a conversation id
form one conversation. Roles count by their first letter, case-sensitively. An empty
table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.places import placed
from touchline.llm.sides import small_side

RULES_A_ROUND = 32
# Rules are letters of Unicode's private area. What is still frequent after the last
# round is solved letter by letter.
ROUNDS = 12
FIRST_RULE = 0xE000

WHITE = r"\x20\x09-\x0D"
LEGAL = ("su", "ua", "au")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
FINAL = (0, 3)


class Rope:
    """Edits in order; joined to text only when two of equal cost are compared."""

    __slots__ = ("left", "right", "joined")

    def __init__(self, left: Rope | None = None, right: Rope | None = None, text: str | None = None):
        self.left, self.right, self.joined = left, right, text

    def text(self) -> str:
        if self.joined is None:
            self.joined = self.left.text() + self.right.text()
            self.left = self.right = None
        return self.joined


Matrix = dict[tuple[int, int], tuple[int, Rope]]


def _keep_cheaper(found: Matrix, way: tuple[int, int], cost: int, rope: Rope) -> None:
    known = found.get(way)
    if known is None or cost < known[0] or cost == known[0] and rope.text() < known[1].text():
        found[way] = cost, rope


def product(left: Matrix, right: Matrix) -> Matrix:
    """Cheapest ways through the turns of ``left``, then those of ``right``."""
    found: Matrix = {}
    for (start, middle), (cost, rope) in left.items():
        for end in STATES:
            if (middle, end) in right:
                more, rest = right[middle, end]
                _keep_cheaper(found, (start, end), cost + more, Rope(rope, rest))
    return found


def _insertions() -> Matrix:
    found: Matrix = {(s, s): (0, Rope(text="")) for s in STATES}
    for start in STATES:
        state, count = start, 0
        while (state := 3 if state == 2 else 2) != start and (start, state) not in found:
            count += 1
            found[start, state] = 2 * count, Rope(text="I" * count)
    return found


INSERTIONS = _insertions()


def _turn(letter: str) -> Matrix:
    """Insertions before a turn, then its own edit."""
    own: Matrix = {(s, s): (3, Rope(text="D")) for s in STATES}
    if letter.isalpha():
        broken_off = int(letter.isupper())
        for (state, role), after in NEXT.items():
            if role == letter.lower():
                _keep_cheaper(own, (state, after), broken_off, Rope(text="K"))
            if role != "s":
                _keep_cheaper(own, (state, after), 2 + broken_off, Rope(text="R"))
    return product(INSERTIONS, own)


# Letters of a turn: its role (o: any other), in capitals if it breaks off, or as a
# digit if it must go.
ROLES, MUST_GO = "suao", "0123"


def rule_matrices(rules: list[str]) -> dict[str, Matrix]:
    """The matrices of all letters and, bottom-up, of all rules."""
    found = {letter: _turn(letter) for letter in ROLES + ROLES.upper() + MUST_GO}
    for number, (left, right) in enumerate(rules):
        found[chr(FIRST_RULE + number)] = product(found[left], found[right])
    return found


def with_rules(letters: str, rules: list[str]) -> str:
    for number, pair in enumerate(rules):
        letters = letters.replace(pair, chr(FIRST_RULE + number))
    return letters


def cheapest_repair(letters: str, rules: list[str], matrices: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a sequence."""
    parts = [matrices[letter] for letter in with_rules(letters, rules)] + [INSERTIONS]
    while len(parts) > 1:
        pairs = [product(a, b) for a, b in zip(parts[::2], parts[1::2])]
        parts = pairs + parts[len(parts) - len(parts) % 2 :]
    cost, audit = min((cost, rope.text()) for (start, end), (cost, rope) in parts[0].items() if start == 0 and end in FINAL)
    return cost, audit


def applied(letters: str, audit: str) -> list[tuple[str, int | None, str | None]]:
    """Each edit with the place of its turn (none if inserted) and the new role
    (none if the turn keeps its own)."""
    edits, state, place = [], 0, 0
    for edit in audit:
        own = letters[place].lower() if edit == "K" else "a" if state == 2 else "u"
        role = None if edit in "KD" else "assistant" if own == "a" else "user"
        edits.append((edit, None if edit == "I" else place, role))
        place += edit != "I"
        state = state if edit == "D" else NEXT[state, own]
    return edits


def _count_pairs(rules: list[str]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs: Counter = Counter()
            for letters in batch.column("letters").to_pylist():
                short = with_rules(letters, rules)
                pairs.update(map("".join, zip(short, short[1:])))
            yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())], ["pair", "n"])

    return count


def frequent_pairs(sequences: DataFrame) -> list[str]:
    """Re-Pair rules for ``sequences(letters)``, each a pair of letters or earlier
    rules. A round picks the most frequent pairs that share no letter."""
    rules: list[str] = []
    for _ in range(ROUNDS):
        pairs = sequences.mapInArrow(_count_pairs(rules), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        best = pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(8 * RULES_A_ROUND).collect()
        taken: set[str] = set()
        for row in best:
            if not taken & set(row.pair):
                taken |= set(row.pair)
                rules.append(row.pair)
        if not best:
            break
    return rules


SOLVED = "letters string, illegal long, cost long, audit string, edits array<struct<edit:string,place:long,role:string>>"


def _solver(rules: list[str]):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = rule_matrices(rules)
        edit = pa.struct([("edit", pa.string()), ("place", pa.int64()), ("role", pa.string())])
        for batch in batches:
            rows = []
            for letters in batch.column("letters").to_pylist():
                cost, audit = cheapest_repair(letters, rules, matrices)
                roles = letters.lower().translate(str.maketrans(MUST_GO, ROLES))
                illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
                rows.append((letters, illegal, cost, audit, [dict(zip(("edit", "place", "role"), e)) for e in applied(letters, audit)]))
            types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.list_(edit)]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["letters", "illegal", "cost", "audit", "edits"])

    return solve


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (``conv_id, turn, role, text``).

    Returns one row per conversation (``conv_id, gaps, blank, duplicate, truncated,
    illegal, cost, audit``) and the repaired turns (``conv_id, step, edit, turn, role,
    text``). ``gaps`` counts turn numbers that are missing between the first and the
    last one, the next three turns with that fault, and ``illegal`` neighbours whose
    roles may not follow each other. Inserted turns have no number.
    """
    spoken = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    stored = turns.select("conv_id", "turn", *spoken).withColumn("turn_key", F.monotonically_increasing_id()).checkpoint()
    said = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    blank = ~F.col("text").rlike(f"[^{WHITE}]")
    ended = F.col("text").rlike(rf"[.!?][{WHITE}]*\z")
    initial = F.substring("role", 1, 1)
    short = stored.select("conv_id", "turn", "turn_key", initial.alias("role"), said.alias("said"), blank.alias("blank"), ended.alias("ended"))
    short = placed(short, "conv_id", ["turn", "role", "said"]).drop("size").checkpoint()

    repeated = short.groupBy(F.col("conv_id").alias("of"), F.col("said").alias("words")).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1").drop("n").checkpoint()
    short = short.join(small_side(repeated), F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("said") == F.col("words")), "left")
    role = F.when(F.col("role").isin("s", "u", "a"), F.col("role")).otherwise("o")
    fault = F.when(F.col("blank"), "blank").when(F.col("place") > F.col("first"), "duplicate").when(~F.col("ended"), "truncated")
    letter = F.when(fault.isin("blank", "duplicate"), F.translate(role, ROLES, MUST_GO)).when(fault == "truncated", F.upper(role)).otherwise(role)
    short = short.select("conv_id", "turn", "turn_key", "place", fault.alias("fault"), letter.alias("letter"))

    in_order = F.array_sort(F.collect_list(F.struct("place", "letter", "turn")))
    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    numbers = F.size(F.array_distinct(F.filter(F.transform("turns", lambda t: t["turn"]), lambda t: t.isNotNull())))
    conversations = (
        short.groupBy("conv_id")
        .agg(in_order.alias("turns"), (F.max("turn") - F.min("turn") + 1).alias("span"), *faults)
        .select(
            "conv_id",
            F.coalesce(F.col("span") - numbers, F.lit(0)).cast("long").alias("gaps"),
            *["blank", "duplicate", "truncated"],
            F.array_join(F.transform("turns", lambda t: t["letter"]), "").alias("letters"),
        )
        .checkpoint()
    )
    sequences = conversations.select("letters").distinct().checkpoint()
    solved = sequences.mapInArrow(_solver(frequent_pairs(sequences)), SOLVED)
    repairs = conversations.join(solved, "letters").checkpoint()

    edits = repairs.select("conv_id", F.posexplode("edits").alias("step", "e")).select("conv_id", "step", "e.*").where("edit <> 'D'")
    places = short.select(F.col("conv_id").alias("of"), F.col("place").alias("at"), "turn_key")
    old = edits.where("edit <> 'I'").join(places, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("place") == F.col("at")))
    old = old.select("turn_key", "step", "edit", F.col("role").alias("new_role")).join(stored, "turn_key")
    columns = ["conv_id", "step", "edit", "turn", "role", "text"]
    old = old.withColumn("role", F.coalesce("new_role", "role")).select(columns)
    new = edits.where("edit = 'I'").withColumn("turn", F.lit(None).cast("long")).withColumn("text", F.lit("")).select(columns)
    return repairs.drop("letters", "edits"), old.unionByName(new)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns arrive by conversation and step, so only one hash is open at a time."""
    current, digest = None, None
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digests(done)
    if digest is not None:
        yield _digests([(current, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    ids, digests = zip(*rows) if rows else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the SHA-256 of every repaired conversation, written as one
    ``role:text`` line per turn. A conversation is read in order by one task, which
    holds one batch of it at a time."""
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    return ordered.mapInArrow(_digest, "conv_id long, sha256 string")
