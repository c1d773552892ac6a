import itertools
import random
import re

from tests.players import SLOTS_442, make_players, make_slots
from touchline.operators import lineups
from touchline.operators.assignment import best_assignment_total
from touchline.operators.cleaning import cleaned_players


def _club_rows(club, spec, start_id):
    rows = []
    for i, item in enumerate(spec.split()):
        pos, overall = item.split(":")
        rows.append({"player_id": start_id + i, "name": f"{club}{i}", "overall": int(overall), "potential": 90,
                     "club": club, "position": pos})
    return rows


FULL = "RB:70 RCB:70 LCB:70 LB:70 RM:70 LCM:70 RCM:70 LM:70 CF:70 ST:70 ST:60 GK:99"
TWICE = "RB:68 CB:80 LB:68 RWM:68 CM:80 LWM:68 LF:68 ST:68"
SHORT = "RB:90 RCB:90 LCB:90 LB:90 RM:90 LCM:90 RCM:90 LM:90 RF:90 LS:90"


def test_independent_slots_let_one_player_fill_two(spark):
    rows = _club_rows("Full", FULL, 100) + _club_rows("Twice", TWICE, 200) + _club_rows("Short", SHORT, 300)
    cleaned = cleaned_players(make_players(spark, rows))
    slots = make_slots(spark)
    assert [tuple(r) for r in lineups.strongest_formation_club(cleaned, slots).collect()] == [("Twice", 728)]
    coverage = {r.club: (r.slots_filled, r.complete, r.total_overall, r.strength_rank)
                for r in lineups.club_slot_coverage(cleaned, slots).collect()}
    assert coverage == {"Twice": (10, True, 728, 1), "Full": (10, True, 700, 2), "Short": (9, False, 810, None)}
    assert [tuple(r) for r in lineups.strongest_formation_club_distinct(cleaned, slots).collect()] == [("Full", 700)]


def test_no_complete_club_gives_no_rows(spark):
    cleaned = cleaned_players(make_players(spark, _club_rows("Short", SHORT, 300)))
    slots = make_slots(spark)
    assert lineups.strongest_formation_club(cleaned, slots).count() == 0
    assert lineups.strongest_formation_club_distinct(cleaned, slots).count() == 0


def test_formation_lineup_ties_to_smallest_id(spark):
    rows = _club_rows("A", "ST:70 ST:70 ST:65", 10)
    cleaned = cleaned_players(make_players(spark, rows))
    got = [tuple(r) for r in lineups.formation_lineup(cleaned, make_slots(spark)).collect()]
    assert got == [("A", "ST", 10, 70)]


def _brute_force(slot_names, eligible, players):
    """Best total over every assignment of distinct players to all slots."""
    best = None
    ids = list(players)
    for chosen in itertools.permutations(ids, len(slot_names)):
        total = 0
        for slot, pid in zip(slot_names, chosen):
            scores = [o for pos, o in players[pid] if pos in eligible[slot]]
            if not scores:
                break
            total += max(scores)
        else:
            best = total if best is None else max(best, total)
    return best


def test_assignment_matches_brute_force():
    rng = random.Random(11)
    slot_names = ["A", "B", "C", "D"]
    eligible = {"A": {"x", "y"}, "B": {"y"}, "C": {"y", "z"}, "D": {"w", "z"}}
    for _ in range(200):
        players = {p: [(rng.choice("wxyz"), rng.randint(40, 99)) for _ in range(rng.randint(1, 2))]
                   for p in range(rng.randint(2, 7))}
        edges = [(s, p, o) for p, rows in players.items() for pos, o in rows for s in slot_names if pos in eligible[s]]
        assert best_assignment_total(slot_names, edges) == _brute_force(slot_names, eligible, players)


def test_candidate_pruning_keeps_the_optimum():
    from touchline.operators.assignment import prune_candidates

    rng = random.Random(23)
    slot_names = ["A", "B", "C", "D", "E"]
    eligible = {"A": {"x"}, "B": {"x", "y"}, "C": {"y"}, "D": {"z"}, "E": {"z", "w"}}
    for _ in range(300):
        players = {p: [(rng.choice("wxyz"), rng.randint(40, 99)) for _ in range(rng.randint(1, 3))]
                   for p in range(rng.randint(4, 9))}
        edges = [(s, p, o) for p, rows in players.items() for pos, o in rows for s in slot_names if pos in eligible[s]]
        pruned = prune_candidates(slot_names, edges)
        assert best_assignment_total(slot_names, pruned) == _brute_force(slot_names, eligible, players)


def test_distinct_lineups_match_brute_force_with_pruning(spark):
    """Clubs larger than the per-slot candidate cut, with repeated ids."""
    rng = random.Random(5)
    small = {"3-2": [("S1", ["CB"]), ("S2", ["CB", "RB"]), ("S3", ["RB", "ST"])],
             "2-2": [("T1", ["ST", "CF"]), ("T2", ["CF"])]}
    rows = []
    for c in range(6):
        for i in range(rng.randint(2, 9)):
            pid = c * 100 + rng.randint(0, 6)
            rows.append({"player_id": pid, "name": "p", "overall": rng.randint(40, 99), "potential": 90,
                         "club": f"C{c}", "position": rng.choice(["CB", "RB", "ST", "CF", "GK"])})
    cleaned = cleaned_players(make_players(spark, rows))
    got = {(r.formation, r.club): r.total_overall
           for r in lineups.distinct_player_lineups(cleaned, make_slots(spark, small)).collect()}
    want = {}
    for f, slots in small.items():
        names = [s for s, _ in slots]
        eligible = {s: set(p) for s, p in slots}
        for c in range(6):
            players = {}
            for r in rows:
                if r["club"] == f"C{c}":
                    players.setdefault(r["player_id"], []).append((r["position"], r["overall"]))
            best = _brute_force(names, eligible, players)
            if best is not None:
                want[(f, f"C{c}")] = best
    assert got == want


def test_players_are_not_shuffled_once_for_every_slot(spark):
    """Players times slots is many times the player table, and would fill a task's memory."""
    cleaned = cleaned_players(make_players(spark, _club_rows("Full", FULL, 100)))
    plan = lineups.distinct_player_lineups(cleaned, make_slots(spark))._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"hashpartitioning\(([^)]*)", plan)
    assert any("club" in keys for keys in shuffles)
    assert not [keys for keys in shuffles if "club" in keys and ("slot" in keys or "formation" in keys)]


def test_best_lineup_per_formation_ranks_within_formation(spark):
    rows = _club_rows("Full", FULL, 100) + _club_rows("Twice", TWICE, 200)
    cleaned = cleaned_players(make_players(spark, rows))
    slots = make_slots(spark, {"4-4-2": SLOTS_442, "1-1": [("G", ["GK"]), ("S", ["ST"])]})
    got = sorted(tuple(r) for r in lineups.best_lineup_per_formation(cleaned, slots).collect())
    assert got == [("1-1", "Full", 2, 169, 1), ("4-4-2", "Full", 10, 700, 2), ("4-4-2", "Twice", 10, 728, 1)]


def test_formation_plan_has_no_python_and_no_global_window(spark):
    rows = _club_rows("Full", FULL, 100)
    cleaned = cleaned_players(make_players(spark, rows))
    plan = lineups.strongest_formation_club(cleaned, make_slots(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "Window" not in plan


def test_formation_lineup_equals_per_slot_selections(spark, sf0001):
    from pyspark.sql import functions as F

    from touchline.operators.ranking import best_row_per_group

    cleaned = cleaned_players(spark.read.parquet(f"{sf0001}/players.parquet"))
    got = sorted(tuple(r) for r in lineups.formation_lineup(cleaned, make_slots(spark)).collect())
    want = []
    for slot, positions in SLOTS_442:
        eligible = cleaned.where(F.col("position").isin(positions))
        best = best_row_per_group(eligible, ["club"], [-F.col("overall"), F.col("player_id")], ["player_id", "overall"])
        want += [(r.club, slot, r.player_id, r.overall) for r in best.collect()]
    assert got == sorted(want)
