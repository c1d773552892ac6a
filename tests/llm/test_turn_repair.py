import hashlib
import heapq
import random

from touchline.llm import turn_repair as repair

TURNS = "conv_id long, turn long, role string, text string, place long, letters string"


def cheapest(letters: str) -> tuple[int, str]:
    """Shortest path over (turns read, state), ties to the smaller audit."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(heap)
        if at == len(letters) and state in repair.FINAL:
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        steps = [(2, "I", 0, role) for role in "ua"]
        if at < len(letters):
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, state))
            if letters[at].isalpha():
                more = int(letters[at].isupper())
                steps += [(more, "K", 1, letters[at].lower()), (2 + more, "R", 1, "u"), (2 + more, "R", 1, "a")]
        for price, edit, read, role in steps:
            if (state, role) in repair.NEXT:
                heapq.heappush(heap, (cost + price, audit + edit, at + read, repair.NEXT[state, role]))


def test_sequences_written_with_rules_cost_the_same():
    draw = random.Random(4)
    rules = ["ua", chr(0xE000) * 2, "sU", chr(0xE001) + "0", "aa"]
    matrices = repair.rule_matrices(rules)
    for _ in range(600):
        letters = "".join(draw.choices("uuaaasoUASO0123", k=draw.randint(0, 14)))
        assert repair.cheapest_repair(letters, rules, matrices) == cheapest(letters)
    assert repair.cheapest_repair("ua" * 50_000, rules, matrices) == (0, "K" * 100_000)


def made_up_turns(spark):
    """Made-up conversations with faults of every kind."""
    talks = {
        1: [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Yes.")],
        2: [(0, "user", "One."), (0, "user", "One."), (3, "user", "Two"), (4, "assistant", " ")],
        3: [(None, None, None), (7, "tool", "Out.\n"), (None, "assistant", "First!")],
        4: [(0, "", "")],
        None: [(0, "user", "Lost."), (1, "assistant", "Found.")],
    }
    rows = [(conv, *turn, 1, "x") for conv, turns in talks.items() for turn in turns]
    rows += [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", 1, "x") for i in range(600)]
    return spark.createDataFrame(rows, TURNS)


def test_made_up_conversations(spark):
    repairs, repaired = repair.repair_conversations(made_up_turns(spark))
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    # Gaps, blank, duplicate, truncated, illegal neighbours, cost, audit.
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, *cheapest("u1U2")),
        3: (0, 1, 0, 0, 2, *cheapest("3ao")),
        4: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        9: (0, 0, 0, 0, 0, 0, "K" * 600),
    }
    lines = {}
    for r in sorted(repaired.where("conv_id < 9").collect(), key=lambda r: (r.conv_id, r.step)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[1] == ["system:Be kind.", "user:Hello?", "assistant:Yes."]
    assert 4 not in lines
    digests = {r.conv_id: r.sha256 for r in repair.transcript_digests(repaired).collect()}
    for conv, said in lines.items():
        assert digests[conv] == hashlib.sha256("\n".join(said).encode()).hexdigest()


def test_an_empty_table(spark):
    repairs, repaired = repair.repair_conversations(made_up_turns(spark).limit(0))
    assert (repairs.count(), repair.transcript_digests(repaired).count()) == (0, 0)
