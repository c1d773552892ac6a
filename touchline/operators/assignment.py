"""Maximum-weight assignment of lineup slots to players for one club.

This is the per-group helper behind the distinct-player lineups. Spark does
the heavy work (best players per club and position, grouping); each call here
sees at most as many players per position as a formation has slots.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd


def prune_candidates(slots: list, edges: Iterable[tuple]) -> list[tuple]:
    """Keep, for each slot s, its best 1 + |O(s)| candidates, where O(s) are
    the other slots that share an eligible player with s.

    Exact: in an optimal assignment at most |O(s)| of those candidates sit in
    other slots (a player seated in t and eligible for s makes t a member of
    O(s)), so one of them is free for s and scores at least as much as any
    weaker player there. Ties keep the smaller player.
    """
    best: dict = {}
    for slot, player, score in edges:
        key = (slot, player)
        if score > best.get(key, float("-inf")):
            best[key] = score
    slots_of: dict = {}
    for slot, player in best:
        slots_of.setdefault(player, set()).add(slot)
    overlap: dict = {s: set() for s in slots}
    for eligible in slots_of.values():
        for slot in eligible:
            if slot in overlap:
                overlap[slot] |= eligible - {slot}
    per_slot: dict = {}
    for (slot, player), score in best.items():
        per_slot.setdefault(slot, []).append((-score, player))
    kept = []
    for slot, candidates in per_slot.items():
        keep = 1 + len(overlap.get(slot, ()))
        for neg_score, player in sorted(candidates)[:keep]:
            kept.append((slot, player, -neg_score))
    return kept


def best_assignment_total(slots: list, edges: Iterable[tuple]) -> int | None:
    """Highest total score seating a different player in every slot.

    ``edges`` holds (slot, player, score) triples. Returns None when no
    assignment fills every slot. Solved with the Hungarian method on the
    slots x players cost matrix (O(slots^2 * players)).
    """
    n = len(slots)
    slot_index = {s: i for i, s in enumerate(slots)}
    players: dict = {}
    score: dict = {}
    for slot, player, value in edges:
        if slot not in slot_index:
            continue
        j = players.setdefault(player, len(players))
        key = (slot_index[slot], j)
        if value > score.get(key, float("-inf")):
            score[key] = value
    m = len(players)
    if n == 0 or m < n:
        return None if n else 0
    # Ineligible pairs cost more than any full lineup can score.
    forbidden = 2 * sum(abs(s) for s in score.values()) + 1
    cost = [[-score[(i, j)] if (i, j) in score else forbidden for j in range(m)] for i in range(n)]
    inf = float("inf")
    u = [0] * (n + 1)
    v = [0] * (m + 1)
    p = [0] * (m + 1)
    way = [0] * (m + 1)
    for i in range(1, n + 1):
        p[0] = i
        j0 = 0
        minv = [inf] * (m + 1)
        used = [False] * (m + 1)
        while True:
            used[j0] = True
            i0 = p[j0]
            row = cost[i0 - 1]
            ui0 = u[i0]
            delta = inf
            j1 = 0
            for j in range(1, m + 1):
                if not used[j]:
                    cur = row[j - 1] - ui0 - v[j]
                    if cur < minv[j]:
                        minv[j] = cur
                        way[j] = j0
                    if minv[j] < delta:
                        delta = minv[j]
                        j1 = j
            for j in range(m + 1):
                if used[j]:
                    u[p[j]] += delta
                    v[j] -= delta
                else:
                    minv[j] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    total = 0
    for j in range(1, m + 1):
        i = p[j]
        if i:
            if (i - 1, j - 1) not in score:
                return None
            total += score[(i - 1, j - 1)]
    return total


def _lineup_total(slots: list, slot_positions: list, squad: Iterable[tuple]) -> int | None:
    """Best total of one club in one formation. ``slots`` and
    ``slot_positions`` pair each slot with a position that may fill it;
    ``squad`` holds (position, player, score) triples."""
    at: dict = {}
    for position, player, score in squad:
        at.setdefault(position, []).append((player, score))
    edges = (
        (slot, player, score)
        for slot, position in zip(slots, slot_positions)
        for player, score in at.get(position, ())
    )
    names = sorted(set(slots))
    return best_assignment_total(names, prune_candidates(names, edges))


def solve_club_lineups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: each row is a club and a formation, with the club's
    players and the formation's slots as lists, and gives at most one
    (formation, club, slots, total_overall) row."""
    for pdf in batches:
        solved = []
        columns = ("slot", "slot_position", "position", "player_id", "score")
        lists = zip(*(pdf[c] for c in columns))
        for formation, club, row in zip(pdf["formation"], pdf["club"], lists):
            slots, slot_positions, *squad = (values.tolist() for values in row)
            total = _lineup_total(slots, slot_positions, zip(*squad))
            if total is not None:
                solved.append((formation, club, len(set(slots)), int(total)))
        yield pd.DataFrame(solved, columns=["formation", "club", "slots", "total_overall"])
