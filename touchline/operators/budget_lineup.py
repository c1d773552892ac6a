"""The strongest lineup that a transfer budget can buy.

Spark leaves the few players that can matter: of equally rated players of a position,
only the cheapest, as many as the formation has slots, since any other one could be
swapped for one of these that is free. What is left, a few thousand rows however many
players there are, is solved exactly for each formation.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.money import money_euros_exact
from touchline.operators.lineups import formation_slots, slot_candidates, slot_counts

LINEUP = "formation string, slot string, player_id bigint, overall int, price double, total_overall bigint, total_price double"

# Prices are compared as whole numbers of a hundred-millionth of a euro.
SCALE = 8

Offer = tuple[str, int, int, int]  # slot, player, rating, price


def linked_slots(offers: list[tuple[str, str]]) -> list[list[str]]:
    """Slots in groups that no position (the second value) connects."""
    group = {}
    by_position = defaultdict(set)
    for slot, position in offers:
        group[slot] = {slot}
        by_position[position].add(slot)
    for slots in by_position.values():
        joined = set().union(*(group[s] for s in slots))
        for slot in joined:
            group[slot] = joined
    return sorted({tuple(sorted(g)) for g in group.values()})


def unbeaten(offers: list[Offer], slots: int) -> list[Offer]:
    """Offers of a slot without those that ``slots`` other players beat or equal in
    rating and price: one of these would always be free."""
    kept: list[Offer] = []
    for offer in sorted(offers, key=lambda o: (-o[2], o[3], o[1])):
        better = {o[1] for o in kept if o[3] <= offer[3]}
        if len(better) < slots and offer[1] not in better:
            kept.append(offer)
    return kept


class SlotGroup:
    """Cheapest ways to fill a few slots with different players, by total rating."""

    def __init__(self, slots: list[str], offers: list[Offer], least: int, budget: int):
        self.least, full = least, (1 << len(slots)) - 1
        bit = {slot: 1 << i for i, slot in enumerate(slots)}
        players = defaultdict(list)
        for slot, player, rating, price in offers:
            players[player].append((bit[slot], rating - least, price, (slot, player, rating, price)))
        span = len(slots) * max((o[2] - least for o in offers), default=0) + 1
        # Beyond 64 bits, Python's own numbers take over.
        kind = np.int64 if (budget + 1) * 30 < 2**63 else object
        self.unreachable = budget + 1
        cost = np.full((full + 1, span), self.unreachable, kind)
        cost[0, 0] = 0
        self.steps = []
        for options in players.values():
            before, chosen = cost.copy(), {}
            for place, rating, price, offer in options:
                for mask in range(full + 1):
                    if mask & place:
                        continue
                    taken = before[mask, : span - rating] + price
                    target = cost[mask | place, rating:]
                    better = np.flatnonzero(taken < target)
                    if len(better):
                        target[better] = taken[better]
                        chosen.setdefault(mask | place, np.full(span, None, object))[better + rating] = [(mask, offer)] * len(better)
            self.steps.append(chosen)
        self.cost, self.full = cost[full], full

    def lineup(self, rating: int) -> list[Offer]:
        """The players behind a total."""
        mask, picked = self.full, []
        for chosen in reversed(self.steps):
            if mask in chosen and chosen[mask][rating] is not None:
                mask, offer = chosen[mask][rating]
                picked.append(offer)
                rating -= offer[2] - self.least
        return picked


def _combined(groups: list[SlotGroup], budget: int) -> tuple[int, int, list[Offer]] | None:
    """The best total within budget, its price and players."""
    cost, splits = groups[0].cost, []
    for group in groups[1:]:
        total = np.full(len(cost) + len(group.cost) - 1, budget + 1, cost.dtype)
        split = np.zeros(len(total), int)
        for rating in np.flatnonzero(group.cost <= budget):
            target = total[rating : rating + len(cost)]
            better = cost + group.cost[rating] < target
            target[better] = (cost + group.cost[rating])[better]
            split[rating : rating + len(cost)][better] = rating
        cost = total
        splits.append(split)
    reachable = np.flatnonzero(cost <= budget)
    if not len(reachable):
        return None
    rating = best = int(reachable[-1])
    picked = []
    for group, split in zip(reversed(groups[1:]), reversed(splits)):
        picked += group.lineup(split[rating])
        rating -= split[rating]
    return best, int(cost[best]), picked + groups[0].lineup(rating)


def best_within_budget(slots: list[str], offers: list[tuple[str, str, int, int, int]], budget: int) -> list[Offer] | None:
    """The lineup with the highest total rating, then the lowest price, or None.

    ``offers`` are (slot, position, player, rating, price). Groups of slots are solved
    apart. If the best total then seats someone in two groups, that player is barred from one of
    them in turn, and the search goes on from the better result.
    """
    if not slots or {o[0] for o in offers} != set(slots):
        return None
    by_position = defaultdict(list)
    for slot, position, *rest in offers:
        by_position[slot, position].append((slot, *rest))
    groups = linked_slots([(slot, position) for slot, position in by_position])
    kept = defaultdict(list)
    for (slot, _), same in by_position.items():
        kept[next(g for g in groups if slot in g)] += unbeaten(same, len(slots))
    least = min(o[2] for same in kept.values() for o in same)
    solved: dict = {}

    def solve(barred: frozenset) -> tuple | None:
        parts = []
        for group in groups:
            out = frozenset(p for g, p in barred if g == group)
            if (group, out) not in solved:
                solved[group, out] = SlotGroup(list(group), [o for o in kept[group] if o[1] not in out], least, budget)
            parts.append(solved[group, out])
        return _combined(parts, budget)

    queue, seen, order = [], set(), 0

    def add(barred: frozenset) -> None:
        nonlocal order
        if barred not in seen and (found := solve(barred)):
            order += 1
            heapq.heappush(queue, (-found[0], found[1], order, found[2], barred))
        seen.add(barred)

    add(frozenset())
    while queue:
        *_, lineup, barred = heapq.heappop(queue)
        where = defaultdict(list)
        for slot, player, *_ in lineup:
            where[player].append(next(g for g in groups if slot in g))
        twice = next((p for p, at in where.items() if len(at) > 1), None)
        if twice is None:
            return lineup
        for group in where[twice][:2]:
            add(barred | {(group, twice)})
    return None


def _solver(budget: int):
    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        prices = [int(p.scaleb(SCALE)) for p in rows["price"]]
        offers = list(zip(rows["slot"], rows["position"], rows["player_id"].astype(int), rows["overall"].astype(int), prices))
        lineup = best_within_budget(sorted(rows["slots"].iloc[0]), offers, budget) or []
        total, price = sum(o[2] for o in lineup), sum(o[3] for o in lineup)
        formation = rows["formation"].iloc[0]
        seats = [(formation, s, p, r, float(Decimal(c).scaleb(-SCALE)), total, float(Decimal(price).scaleb(-SCALE))) for s, p, r, c in lineup]
        return pd.DataFrame(seats, columns=["formation", "slot", "player_id", "overall", "price", "total_overall", "total_price"])

    return solve


def best_lineup_within_budget(cleaned: DataFrame, slots: DataFrame, budget: Decimal | int) -> DataFrame:
    """Per formation, a different player in every slot with the highest summed rating
    that costs at most ``budget`` euros, then the lowest cost. A formation that can't be
    filled has no rows. The price is the value of a row; rows without one, or with
    a negative one, are not for sale."""
    price = money_euros_exact("value")
    offers = cleaned.select("position", "player_id", "overall", price.alias("price")).where(F.col("price").between(0, F.lit(Decimal(budget))))
    most = slot_counts(slots).agg(F.max("slots")).first()[0] or 0
    cheapest = Window.partitionBy("position", "overall").orderBy("price", "player_id")
    offers = (
        offers.groupBy("position", "overall", "player_id")
        .agg(F.min("price").alias("price"))
        .withColumn("place", F.row_number().over(cheapest))
        .where(F.col("place") <= F.lit(most))
        .drop("place")
    )
    all_slots = formation_slots(slots).groupBy("formation").agg(F.collect_set("slot").alias("slots"))
    rows = slot_candidates(offers, slots).join(all_slots, "formation")
    return rows.groupBy("formation").applyInPandas(_solver(int(Decimal(budget).scaleb(SCALE))), LINEUP)
