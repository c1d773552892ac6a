from pyspark.sql import functions as F

from tests.players import make_players
from touchline.operators import questions
from touchline.operators.cleaning import cleaned_players


def _left_rows():
    # (id, club, position, foot, age)
    data = [
        (1, "A", "CM", "Left", 29),
        (1, "A", "CM", "Left", 29),
        (2, "A", "LM", "Left", 30),
        (3, "A", "CM", "left", 20),
        (4, "A", "LW", "Left", 20),
        (5, "A", "CM", "Left", None),
        (6, "B", "CAM", "Left", 22),
        (7, "B", "CDM", "Left", 23),
        (8, "C", "RM", "Left", 24),
        (9, "C", "LM", "Left", 25),
        (10, None, "CM", "Left", 20),
    ]
    return [
        {"player_id": i, "name": f"P{i}", "overall": 60, "potential": 60, "club": c, "position": p,
         "preferred_foot": f, "age": a}
        for i, c, p, f, a in data
    ]


def test_left_foot_leaders_and_top(spark):
    cleaned = cleaned_players(make_players(spark, _left_rows()))
    counts = {r.club: r.player_count for r in questions.left_foot_midfielder_counts(cleaned).collect()}
    assert counts == {"A": 1, "B": 2, "C": 2}
    assert sorted(tuple(r) for r in questions.left_foot_midfielder_leaders(cleaned).collect()) == [("B", 2), ("C", 2)]
    assert [tuple(r) for r in questions.top_left_foot_club(cleaned).collect()] == [("B", 2)]


def test_repeated_rows_do_not_change_top_club(spark):
    rows = _left_rows()
    cleaned = cleaned_players(make_players(spark, rows + rows))
    assert [tuple(r) for r in questions.top_left_foot_club(cleaned).collect()] == [("B", 2)]


def _money_rows():
    data = [("A", "ST", "€100M", "€300K"), ("A", "GK", "€50.5M", "€200K"), ("B", "ST", "€600K", "€2K"), ("B", "GK", "€0", None)]
    return [
        {"player_id": i, "name": f"P{i}", "overall": 60, "potential": 60, "club": c, "position": p, "value": v, "wage": w}
        for i, (c, p, v, w) in enumerate(data)
    ]


def test_value_vs_wage_leader(spark):
    cleaned = cleaned_players(make_players(spark, _money_rows()))
    assert [tuple(r) for r in questions.value_vs_wage_leader(cleaned).collect()] == [("B", 600.0, "A", 500.0, False)]
    aware = questions.value_vs_wage_leader(cleaned, unit_aware=True).first()
    assert (aware.value_club, aware.wage_club, aware.same_club) == ("A", "A", True)
    assert aware.total_value == 150500000.0 and aware.total_wage == 500000.0


def test_highest_wage_position_skips_null_wages(spark):
    cleaned = cleaned_players(make_players(spark, _money_rows()))
    assert [tuple(r) for r in questions.highest_wage_position(cleaned).collect()] == [("GK", 200.0)]


def test_tied_skill_means_keep_distinct_names(spark):
    gk = {"player_id": 1, "name": "K", "overall": 70, "potential": 70, "club": "A", "position": "GK",
          "gk_diving": 80, "gk_handling": 70, "gk_kicking": 60, "gk_positioning": 70, "gk_reflexes": 90}
    st = {"player_id": 2, "name": "S", "overall": 70, "potential": 70, "club": "A", "position": "ST"}
    from touchline.schema import OUTFIELD_SKILLS

    st.update({s: 50 for s in OUTFIELD_SKILLS})
    st.update({"finishing": 90, "sprint_speed": 85, "shot_power": 85, "jumping": 80, "strength": 75})
    cleaned = cleaned_players(make_players(spark, [gk, st]))
    keepers = [r.attribute for r in questions.top_goalkeeper_attributes(cleaned).orderBy("rank").collect()]
    assert keepers == ["gk_reflexes", "gk_diving", "gk_handling", "gk_positioning"]
    strikers = [r.attribute for r in questions.top_striker_attributes(cleaned).orderBy("rank").collect()]
    assert strikers == ["finishing", "shot_power", "sprint_speed", "jumping", "strength"]


def test_empty_input_gives_no_rows(spark):
    cleaned = cleaned_players(make_players(spark, []))
    for df in [
        questions.top_left_foot_club(cleaned),
        questions.left_foot_midfielder_leaders(cleaned),
        questions.value_vs_wage_leader(cleaned),
        questions.highest_wage_position(cleaned),
        questions.top_goalkeeper_attributes(cleaned),
        questions.top_striker_attributes(cleaned),
    ]:
        assert df.count() == 0


def test_all_null_skill_is_left_out(spark):
    rows = [{"player_id": i, "name": "K", "overall": 70, "potential": 70, "club": "A", "position": "GK",
             "gk_diving": 50 + i, "gk_handling": 40} for i in range(3)]
    cleaned = cleaned_players(make_players(spark, rows))
    names = [r.attribute for r in questions.top_goalkeeper_attributes(cleaned).collect()]
    assert names == ["gk_diving", "gk_handling"]


def test_answers_do_not_depend_on_partitioning(spark):
    rows = _left_rows() + _money_rows()
    one = cleaned_players(make_players(spark, rows)).coalesce(1)
    many = cleaned_players(make_players(spark, rows)).repartition(7, F.rand(3))
    for q in (questions.top_left_foot_club, questions.value_vs_wage_leader, questions.highest_wage_position):
        assert q(one).collect() == q(many).collect()
