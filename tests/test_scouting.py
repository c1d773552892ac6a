import itertools
import random
import re
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.players import make_players, make_slots
from touchline.operators.budget_lineup import best_lineup_within_budget, best_within_budget
from touchline.operators.cleaning import cleaned_players
from touchline.operators.targets import affordable_signings, offers_by_slot
from touchline.schema import SKILLS


def true_distances(rows, k):
    far = np.sqrt(((rows[:, None] - rows[None]) ** 2).sum(2))
    np.fill_diagonal(far, np.inf)
    return np.sort(far, axis=1)[:, :k]


def check_neighbours(profiles, found, k, least_good):
    """Distances are exact, ranks ascend, and nearly all are close to the true ones."""
    by_player = {}
    for r in found:
        by_player.setdefault((r[0], r[1]), []).append(tuple(r)[2:])
    good = []
    for position, rows in itertools.groupby(sorted(profiles, key=lambda r: r.position), key=lambda r: r.position):
        rows = list(rows)
        vectors = {r.player_id: np.array([r[s] for s in SKILLS], float) for r in rows}
        true = true_distances(np.array(list(vectors.values())), k)
        for player, expected in zip(vectors, true):
            expected = expected[np.isfinite(expected)]
            own = sorted(by_player.pop((position, player), []))
            assert [rank for rank, *_ in own] == list(range(1, len(expected) + 1))
            assert len({other for _, other, _ in own} - {player}) == len(own)
            distances = [d for *_, d in own]
            assert distances == sorted(distances)
            assert np.allclose(distances, [np.linalg.norm(vectors[player] - vectors[o]) for _, o, _ in own])
            good += list(np.array(distances) <= 1.1 * expected + 1e-6)
    assert not by_player
    assert np.mean(good) >= least_good


def cheapest_of_the_best(slots, offers, budget):
    best = None
    for seats in itertools.product(*[[o for o in offers if o[0] == s] for s in slots]):
        price = sum(o[4] for o in seats)
        if len({o[2] for o in seats}) == len(slots) and price <= budget:
            best = min(best or (1, 0), (-sum(o[3] for o in seats), price))
    return best


def test_lineups_equal_all_combinations():
    draw = random.Random(1)
    eligible = {"A": ["a", "ab"], "B": ["b", "ab"], "C": ["c"], "D": ["c", "d"]}
    for _ in range(800):
        slots = sorted(draw.sample("ABCD", draw.randint(1, 4)))
        rows = [(draw.choice(["a", "b", "ab", "c", "d"]), draw.randint(1, 6), draw.randint(50, 56), draw.randint(0, 12)) for _ in range(draw.randint(1, 13))]
        offers = [(s, *row) for row in rows for s in slots if row[0] in eligible[s]]
        budget = draw.randint(0, 30)
        lineup = best_within_budget(slots, offers, budget)
        found = lineup and (-sum(o[2] for o in lineup), sum(o[3] for o in lineup))
        assert found == cheapest_of_the_best(slots, offers, budget)
        if lineup:
            assert sorted(o[0] for o in lineup) == slots and len({o[1] for o in lineup}) == len(slots)


def test_only_affordable_priced_players_are_seated(spark):
    def player(i, position, overall, value, club="A"):
        return {"player_id": i, "name": "P", "overall": overall, "potential": 90, "club": club, "position": position, "value": value}

    players = make_players(spark, [
        player(1, "ST", 90, "€2M"), player(2, "ST", 80, "€1.5M"), player(3, "ST", 99, None), player(4, "ST", 99, "€-1M"),
        player(5, "GK", 70, "€500K"), player(5, "GK", 70, "€400K"), player(2, "GK", 95, "€100K"),
    ])
    slots = make_slots(spark, {"2": [("F", ["ST"]), ("K", ["GK"])], "3": [("F", ["ST"]), ("M", ["CM"])]})
    rows = best_lineup_within_budget(players, slots, 1_900_000).collect()
    assert sorted(tuple(r) for r in rows) == [("2", "F", 2, 80, 1.5e6, 150, 1.9e6), ("2", "K", 5, 70, 4e5, 150, 1.9e6)]
    assert {r.player_id for r in best_lineup_within_budget(players, slots, 3_000_000).collect()} == {1, 2}
    assert best_lineup_within_budget(players, slots, 100).count() == 0


def signings_by_hand(rows, formations, share):
    rows = [(*r[:4], r[4] and r[4] * 1000) for r in rows if r[1] and r[2]]
    found = {}
    for (formation, slots), club in itertools.product(formations.items(), {r[1] for r in rows}):
        squad = [r for r in rows if r[1] == club]
        budget, members = share * sum(r[4] or 0 for r in squad), {r[0] for r in squad}
        for slot, positions in slots:
            current = max((r[3] for r in squad if r[2] in positions), default=None)
            targets = [(-r[3], r[4], r[0]) for r in rows if r[2] in positions and r[0] not in members and r[4] and r[4] <= budget and r[3] > (current or 0)]
            if targets:
                overall, price, player = min(targets)
                found[formation, club, slot] = (current, player, -overall, price)
    return found


@pytest.mark.parametrize("ids", [12, 40, 300])
def test_signings_equal_all_combinations(spark, ids):
    # Made-up players. With few ids, most are listed by several clubs, positions and ratings.
    draw = random.Random(ids)
    rows = [
        (draw.randint(1, ids), draw.choice(["A", "B", "C", "D", "E", None]), draw.choice(["ST", "CF", "GK", "CM", None]), draw.randint(60, 66), draw.choice([None, *range(1, 30)]))
        for _ in range(90)
    ]
    rows += rows[:20]
    names = ("player_id", "club", "position", "overall", "value")
    players = make_players(spark, [dict(zip(names, r), name="P", potential=90, value=r[4] and f"€{r[4]}K") for r in rows])
    formations = {"2": [("F", ["ST", "CF"]), ("K", ["GK"])], "3": [("F", ["ST"]), ("M", ["CM", "CF"]), ("L", ["LB"])]}
    signings = affordable_signings(cleaned_players(players), make_slots(spark, formations), Decimal("0.1")).collect()
    found = {(r.formation, r.club, r.slot): tuple(r)[3:] for r in signings}
    assert len(found) == len(signings)
    assert found and found == signings_by_hand(rows, formations, Decimal("0.1"))


def test_slots_keep_only_offers_that_somebody_may_choose(spark):
    schema = "position string, offer struct<overall: int, first: struct<price: int, player_id: int>, others: array<int>>"
    offers = [
        ("ST", (90, (50, 1), None)),
        ("CF", (90, (60, 2), None)),  # the same rating
        ("CF", (88, (50, 3), None)),  # beaten by player 1
        ("ST", (87, (20, 4), [7])),  # some club must pay more than 20 for this rating
        ("CF", (86, (30, 5), None)),
        ("ST", (85, (30, 6), None)),  # beaten by player 5, but not where only ST fits
        ("ST", (None, (99, 8), None)),
        ("GK", (50, (99, 9), None)),
    ]
    slots = make_slots(spark, {"1": [("F", ["ST", "CF"]), ("S", ["ST"])]})
    kept = {r.slot: (set(r.positions), {o.first.player_id for o in r.offers}) for r in offers_by_slot(spark.createDataFrame(offers, schema), slots).collect()}
    assert kept == {"F": ({"ST", "CF"}, {1, 2, 4, 5, 8}), "S": ({"ST"}, {1, 4, 6, 8})}
