"""Communities of a network: groups that are linked more among themselves than chance
explains, found by raising the modularity of the grouping (the Louvain method).

Every node starts alone. Half of them, drawn anew each time, join the neighbour of the
other half with which they gain most. Communities then become the nodes of a smaller
network, which is grouped in the same way. Once a network is small enough for one task, it
is finished there, node by node. At the end, single nodes may move once more to the
neighbouring community that gains most; Spark decides this for all nodes at once, and half
of them may move in each round, since neighbours that change places at the same time gain
nothing.

Tables of nodes are joined by sorting, never broadcast, so the driver holds none of them.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import materialized

# Links that one task may hold: tens of megabytes.
ONE_TASK_LINKS = 200_000
# Rounds of single moves at the end; the first ones gain nearly everything.
ROUNDS = 4
# Less than this is rounding.
LEAST_GAIN = 1e-6


def _half(node: str, number: int) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(number)), F.lit(2))


def _moved(links: DataFrame, labels: DataFrame, rounds: int) -> DataFrame:
    """``labels(node, community)`` after ``rounds`` of moves, or fewer if all rest.

    ``links(a, b, w)`` hold each link in both directions, and what a node holds within
    itself as a link from ``a`` to ``a``."""
    strength = materialized(links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k")))
    total = strength.agg(F.sum("k")).first()[0]
    outside, resting = links.where("a <> b"), 0
    for number in range(rounds):
        known = materialized(labels.join(strength.hint("merge"), "node"))
        sizes = known.groupBy("community").agg(F.sum("k").alias("size"))
        near = outside.join(known.select(F.col("node").alias("b"), "community").hint("merge"), "b").groupBy(F.col("a").alias("node"), "community").agg(F.sum("w").alias("w"))
        # Staying is a choice too, even without a link into the own community.
        choices = near.unionByName(known.select("node", "community", F.lit(0).cast("long").alias("w"))).groupBy("node", "community").agg(F.sum("w").alias("w"))
        choices = choices.join(sizes.hint("merge"), "community").join(known.select("node", F.col("community").alias("own"), "k").hint("merge"), "node")
        stays = F.col("community") == F.col("own")
        gain = F.col("w") - F.col("k") * (F.col("size") - F.when(stays, F.col("k")).otherwise(0)) / total
        best = choices.groupBy("node", "own").agg(F.max(F.struct(gain.alias("gain"), stays.alias("stays"), "community")).alias("best"))
        may_move = _half("node", number) == 0
        moved = best.select("node", F.when(may_move, F.col("best.community")).otherwise(F.col("own")).alias("community"), (may_move & ~F.col("best.stays")).alias("moved"))
        moved = materialized(moved)
        labels = moved.select("node", "community")
        resting = 0 if moved.where("moved").limit(1).count() else resting + 1
        if resting == 2:
            break
    return labels


def _paired(links: DataFrame, number: int) -> DataFrame:
    """``node, community``: half of the nodes join a neighbour of the other half, if they
    gain by it. ``number`` draws the halves."""
    strength = materialized(links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k")))
    total = strength.agg(F.sum("k")).first()[0]
    offers = links.where((_half("a", number) == 0) & (_half("b", number) == 1))
    for end in ("a", "b"):
        offers = offers.join(strength.select(F.col("node").alias(end), F.col("k").alias(f"{end}_k")).hint("merge"), end)
    offers = offers.withColumn("gain", F.col("w") - F.col("a_k") * F.col("b_k") / total).where("gain > 0")
    best = offers.groupBy(F.col("a").alias("node")).agg(F.max_by("b", F.struct("gain", "b")).alias("joins"))
    return materialized(strength.join(best.hint("merge"), "node", "left").select("node", F.coalesce("joins", "node").alias("community")))


def group_in_memory(links: list[tuple[str, str, int]], seed: int = 5) -> dict[str, str]:
    """The community of each node of a small network, moving one node at a time."""
    draw, whole = random.Random(seed), {}
    while True:
        near, strength = defaultdict(dict), defaultdict(int)
        for a, b, w in links:
            near[a][b] = w
            strength[a] += w
        total, label, size = sum(strength.values()), {n: n for n in near}, dict(strength)
        nodes, changed, moving = sorted(near), False, True
        whole = whole or {n: n for n in nodes}
        draw.shuffle(nodes)
        while moving:
            moving = False
            for node in nodes:
                own, shared = label[node], defaultdict(int)
                size[own] -= strength[node]
                for other, w in near[node].items():
                    if other != node:
                        shared[label[other]] += w
                gains = {c: w - strength[node] * size[c] / total for c, w in shared.items()}
                gains.setdefault(own, -strength[node] * size[own] / total)
                best = max(gains, key=lambda c: (gains[c], c == own, c))
                if gains[best] > gains[own] + 1e-9:
                    label[node], moving, changed = best, True, True
                size[label[node]] += strength[node]
        if not changed:
            return whole
        whole = {n: label[c] for n, c in whole.items()}
        joined: dict = defaultdict(int)
        for a, b, w in links:
            joined[label[a], label[b]] += w
        links = [(a, b, w) for (a, b), w in joined.items()]


def _finished(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(group_in_memory(list(zip(rows["a"], rows["b"], rows["w"]))).items(), columns=["node", "community"])


def _joined(links: DataFrame, labels: DataFrame) -> DataFrame:
    """The network of communities."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("node").alias(end), F.col("community").alias(f"{end}_of")).hint("merge"), end)
    return materialized(links.groupBy(F.col("a_of").alias("a"), F.col("b_of").alias("b")).agg(F.sum("w").alias("w")))


def _modularity(network: DataFrame) -> float:
    """Modularity of a network whose nodes are the communities."""
    within = F.when(F.col("a") == F.col("b"), F.col("w")).otherwise(0)
    nodes = network.groupBy("a").agg(F.sum("w").alias("k"), F.sum(within).alias("within"))
    k, k_squares, within = nodes.agg(F.sum("k"), F.sum(F.col("k").cast("double") ** 2), F.sum("within")).first()
    return within / k - k_squares / k**2


def _renamed(labels: DataFrame, step: DataFrame) -> DataFrame:
    """``labels`` after their communities joined others in ``step``."""
    joined = step.select(F.col("node").alias("of"), F.col("community").alias("to")).hint("merge")
    return materialized(labels.join(joined, F.col("community") == F.col("of")).select("node", F.col("to").alias("community")))


def communities(links: DataFrame) -> DataFrame:
    """``node, community`` for every node of ``links(a, b, w)``, which name each pair of
    nodes once. A community is named after its smallest node."""
    both = materialized(links.select("a", "b", "w").union(links.select("b", "a", "w")).groupBy("a", "b").agg(F.sum("w").alias("w")))
    labels = both.select(F.col("a").alias("node"), F.col("a").alias("community")).distinct()
    if not both.limit(1).count():
        return labels
    network, reached, number, failed = both, _modularity(both), 0, 0
    while failed < 3:
        if network.limit(ONE_TASK_LINKS + 1).count() <= ONE_TASK_LINKS and network is not both:
            last = network.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(_finished, "node string, community string")
            labels = _renamed(labels, last)
            break
        step, number = _paired(network, number), number + 1
        smaller = _joined(network, step)
        # Nodes that join at once can undo each other's gain; such a step doesn't count.
        if (now := _modularity(smaller)) <= reached + LEAST_GAIN:
            failed += 1
            continue
        labels = _renamed(labels, step)
        network, reached, failed = smaller, now, 0
    moved = _moved(both, labels, ROUNDS)
    if _modularity(_joined(both, moved)) > _modularity(_joined(both, labels)) + LEAST_GAIN:
        labels = moved
    names = labels.groupBy("community").agg(F.min("node").alias("name"))
    return labels.join(names, "community").select("node", F.col("name").alias("community"))


def trading_communities(transfers: DataFrame) -> DataFrame:
    """Communities of clubs that trade players mostly among themselves: ``club, community,
    trades, inside_trades``. Transfers from or to no club don't count."""
    trades = transfers.where("from_club is not null and to_club is not null")
    pairs = trades.groupBy(F.least("from_club", "to_club").alias("a"), F.greatest("from_club", "to_club").alias("b")).agg(F.count("*").alias("w"))
    pairs = materialized(pairs)
    found = materialized(communities(pairs))
    ends = [found.select(F.col("node").alias(end), F.col("community").alias(f"{end}_of")) for end in ("a", "b")]
    inside = pairs.join(ends[0], "a").join(ends[1], "b").withColumn("inside", F.when(F.col("a_of") == F.col("b_of"), F.col("w")).otherwise(0))
    clubs = inside.select(F.col("a").alias("club"), F.col("a_of").alias("community"), "w", "inside").union(inside.select("b", "b_of", "w", "inside"))
    return clubs.groupBy("club", "community").agg(F.sum("w").alias("trades"), F.sum("inside").alias("inside_trades"))
