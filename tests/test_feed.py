import datetime as dt

import pytest

from pyspark.sql import functions as F

from tests.compare import same_rows
from tests.players import make_players
from touchline.operators import feed
from touchline.schema import PLAYER_COLUMN_NAMES

UPDATE_DDL = ("update_id bigint, player_id bigint, updated_at timestamp, received_at timestamp, club string, "
              "position string, overall int, value string, wage string")


def _t(h):
    return dt.datetime(2026, 7, 1) + dt.timedelta(hours=h)


def _updates(spark):
    rows = [
        (1, 10, _t(1), _t(2), "A", "ST", 70, "€1M", "€10K"),
        (1, 10, _t(1), _t(5), "A", "ST", 70, "€1M", "€10K"),  # redelivery
        (2, 10, _t(3), _t(4), "B", "ST", 71, "€2M", "€20K"),
        (3, 10, _t(2), _t(300), "C", "CM", 72, "€3M", "€30K"),  # late and older
        (4, 11, _t(3), _t(3), None, None, 60, None, None),
        (5, 11, _t(3), _t(3), "D", "GK", 61, "€1K", "€1K"),  # same time, larger id wins
        (6, 99, _t(1), _t(1), "E", "LB", 50, "€5K", "€1K"),  # new player
    ]
    return spark.createDataFrame(rows, UPDATE_DDL)


def _players(spark):
    return make_players(spark, [
        {"player_id": 10, "name": "Ten", "overall": 60, "potential": 70, "club": "Z", "position": "ST", "age": 20},
        {"player_id": 10, "name": "Ten", "overall": 60, "potential": 70, "club": "Z", "position": "ST", "age": 20},
        {"player_id": 11, "name": "Eleven", "overall": 55, "potential": 60, "club": "Y", "position": "CB"},
        {"player_id": 12, "name": "Twelve", "overall": 65, "potential": 66, "club": "Y", "position": "CB"},
    ])


def test_effective_update_ignores_arrival_order(spark):
    got = {r.player_id: (r.update_id, r.club) for r in feed.effective_updates(_updates(spark)).collect()}
    assert got == {10: (2, "B"), 11: (5, "D"), 99: (6, "E")}


def test_apply_updates_replaces_fields_and_adds_new_players(spark):
    merged = feed.apply_updates(_players(spark), _updates(spark))
    rows = sorted((r.player_id, r.name, r.club, r.position, r.overall, r.age) for r in merged.collect())
    assert rows == [
        (10, "Ten", "B", "ST", 71, 20),
        (10, "Ten", "B", "ST", 71, 20),
        (11, "Eleven", "D", "GK", 61, None),
        (12, "Twelve", "Y", "CB", 65, None),
        (99, None, "E", "LB", 50, None),
    ]
    assert merged.columns == PLAYER_COLUMN_NAMES


def test_apply_is_idempotent_and_order_free(spark):
    players, updates = _players(spark), _updates(spark)
    once = feed.apply_updates(players, updates)
    twice = feed.apply_updates(once, updates)
    shuffled = feed.apply_updates(players, updates.orderBy(F.rand(1)).repartition(3))
    ok, detail = same_rows(once.collect(), twice.collect())
    assert ok, detail
    ok, detail = same_rows(once.collect(), shuffled.collect())
    assert ok, detail


def test_transfers_and_deliveries(spark):
    u = _updates(spark)
    transfers = sorted((r.update_id, r.from_club, r.to_club) for r in feed.club_transfers(u).collect())
    # Player 10 in time order: A (t1), C (t2), B (t3); player 11: None (id 4), D (id 5).
    assert transfers == [(2, "C", "B"), (3, "A", "C"), (5, None, "D")]
    deliveries = {r.update_id: (r.deliveries, r.first_received) for r in feed.deduplicated_deliveries(u).collect()}
    assert deliveries[1] == (2, _t(2))


def test_late_update_report(spark):
    rows = {r.day: (r.updates, r.late_updates, r.max_delay_seconds) for r in feed.late_update_report(_updates(spark)).collect()}
    # Only update 3 arrives more than an hour after its change; 1 and 2 take exactly one hour.
    assert rows == {dt.date(2026, 7, 1): (6, 1, 298 * 3600)}


@pytest.mark.parametrize("partitions", [1, 5, 16])
def test_transfers_of_a_very_active_player_match_brute_force(spark, partitions):
    import random

    rng = random.Random(9)
    rows = []
    for i in range(400):
        player = 1 if i % 3 else rng.randint(2, 5)  # one player holds most updates
        at = dt.datetime(2026, 7, 1) + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 20))
        rows.append((1000 + i, player, at, at, rng.choice(["A", "B", None]), "ST", 60, None, None))
    rows += [rows[5], rows[17]]  # redeliveries
    u = spark.createDataFrame(rows, UPDATE_DDL)
    got = sorted(tuple(r) for r in feed.club_transfers(u, partitions=partitions).collect())
    want = []
    by_player = {}
    for r in sorted(set(rows), key=lambda r: (r[1], r[2], r[0])):
        by_player.setdefault(r[1], []).append(r)
    for seq in by_player.values():
        for prev, cur in zip(seq, seq[1:]):
            if prev[4] != cur[4]:
                want.append((cur[0], cur[1], cur[2], prev[4], cur[4]))
    assert got == sorted(want)
