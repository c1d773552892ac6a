import itertools
import random
from collections import defaultdict

from touchline.operators import communities as com
from touchline.plans.feed import club_trading_communities, club_transfers


def modularity(links, group):
    total = sum(w for *_, w in links)
    inside, trades = defaultdict(int), defaultdict(int)
    for a, b, w in links:
        trades[group[a]] += w
        trades[group[b]] += w
        inside[group[a]] += w * (group[a] == group[b])
    return sum(inside[c] / total - (trades[c] / 2 / total) ** 2 for c in trades)


def groupings(nodes):
    if not nodes:
        yield {}
        return
    for rest in groupings(nodes[1:]):
        for c in [*set(rest.values()), nodes[0]]:
            yield {**rest, nodes[0]: c}


def test_small_networks_are_grouped_as_well_as_possible(spark):
    draw = random.Random(2)
    links = [(a, b, draw.randint(1, 3)) for a, b in itertools.combinations("abcdefgh", 2) if draw.random() < (0.9 if (a < "e") == (b < "e") else 0.15)]
    found = {r.node: r.community for r in com.communities(spark.createDataFrame(links, "a string, b string, w long")).collect()}
    nodes = sorted({n for a, b, _ in links for n in (a, b)})
    assert sorted(found) == nodes and all(found[c] == c == min(n for n in nodes if found[n] == c) for c in found.values())
    assert modularity(links, found) >= max(modularity(links, g) for g in groupings(nodes)) - 0.05


def test_clubs_and_their_trades(spark, sf0001):
    rows = club_trading_communities(spark, sf0001).collect()
    transfers = [r for r in club_transfers(spark, sf0001).collect() if r.from_club and r.to_club]
    group = {r.club: r.community for r in rows}
    for r in rows:
        own = [t for t in transfers if r.club in (t.from_club, t.to_club)]
        assert (r.trades, r.inside_trades) == (len(own), sum(group[t.from_club] == group[t.to_club] for t in own))
    assert len(group) == len(rows) == len({c for t in transfers for c in (t.from_club, t.to_club)})
    assert com.trading_communities(club_transfers(spark, sf0001).limit(0)).count() == 0


def test_networks_beyond_one_task_take_few_tables(spark, monkeypatch):
    draw, links = random.Random(3), defaultdict(int)
    for _ in range(900):
        a = draw.randrange(240)
        b = a // 20 * 20 + draw.randrange(20) if draw.random() < 0.85 else draw.randrange(240)
        if a != b:
            links[f"{min(a, b):03}", f"{max(a, b):03}"] += 1
    links, stored = [(*pair, w) for pair, w in links.items()], []
    monkeypatch.setattr(com, "ONE_TASK_LINKS", 600)
    monkeypatch.setattr(com, "materialized", lambda df, store=com.materialized: stored.append(df) or store(df))
    found = {r.node: r.community for r in com.communities(spark.createDataFrame(links, "a string, b string, w long")).collect()}
    best = com.group_in_memory([link for a, b, w in links for link in ((a, b, w), (b, a, w))])
    assert modularity(links, found) >= modularity(links, best) - 0.05
    assert len(stored) < 50
