import datetime as dt
import itertools
import random

import pytest

from touchline.operators.history import moves_on_arrival, state_history
from touchline.streaming import feed_streams as fs
from touchline.streaming import keyed_log


def made_up_feed():
    """A made-up feed in which one player has most updates; some come late or twice."""
    draw = random.Random(3)
    rows = []
    for i in range(500):
        at = dt.datetime(2026, 7, 1) + dt.timedelta(minutes=draw.randint(0, 900))
        came = at + dt.timedelta(minutes=draw.choice([0, 1, 5, 300]))
        rows.append((i, 1 if i % 3 else draw.randint(2, 9), at, came, draw.choice(["A", "B", None]), "ST", draw.choice([60, 61]), None, "€1K"))
    again = [(*r[:3], r[3] + dt.timedelta(days=1), *r[4:]) for r in draw.sample(rows, 60)]
    return rows + again


def expected_moves(rows):
    moves, newest = set(), {}
    for update, player, at, _, club, *_ in sorted(rows, key=lambda r: (r[3], r[2], r[0])):
        last = newest.get(player)
        if last and (at, update) <= last[:2]:
            continue
        if last and last[2] != club:
            moves.add((update, player, at, last[2], club))
        newest[player] = (at, update, club)
    return moves


@pytest.mark.parametrize("partitions", [1, 7])
def test_history_has_no_gaps_and_merges_equal_states(spark, partitions):
    rows = made_up_feed()
    found = {}
    for r in state_history(spark.createDataFrame(rows, fs.UPDATE_SCHEMA), partitions).collect():
        found.setdefault(r.player_id, []).append(tuple(r)[1:])
    for player, updates in itertools.groupby(sorted({(r[1], r[2], r[0], *r[4:]) for r in rows}, key=lambda r: r[:3]), key=lambda r: r[0]):
        by_time = {r[1]: r[3:] for r in updates}
        versions = []
        for at, state in by_time.items():
            if not versions or versions[-1][1] != state:
                versions.append((at, state))
        ends = [at for at, _ in versions[1:]] + [None]
        assert sorted(found[player]) == [(i + 1, at, end, *state) for i, ((at, state), end) in enumerate(zip(versions, ends))]


@pytest.mark.parametrize("partitions", [1, 7])
def test_late_updates_and_redeliveries_move_nobody(spark, partitions):
    rows = made_up_feed()
    found = moves_on_arrival(spark.createDataFrame(rows, fs.UPDATE_SCHEMA), partitions=partitions)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected_moves(rows)))


def test_alerts_continue_after_a_restart(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_log, "SNAPSHOT_EVERY", 2)
    rows = sorted(made_up_feed(), key=lambda r: (r[3], r[2], r[0]))
    for i in range(5):
        part = rows[i * 112 : (i + 1) * 112]
        spark.createDataFrame(part, fs.UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        updates = fs.read_update_stream(spark, f"{scratch}/feed")
        fs.start_transfer_alerts(updates, f"{scratch}/out", f"{scratch}/checkpoint")
        if i == 2:
            # A batch that is run again must see the memory as it was, and change nothing.
            log = keyed_log.KeyedLog(spark, f"{scratch}/out/newest", "player_id", "struct<updated_at:timestamp,update_id:bigint,club:string>")
            before = sorted(map(repr, log.before(2).collect()))
            log.store(2, log.before(3))
            assert sorted(map(repr, log.before(2).collect())) == before
    assert len(rows) <= 5 * 112
    found = fs.read_transfer_alerts(spark, f"{scratch}/out").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected_moves(rows)))
