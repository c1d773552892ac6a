import numpy as np
from pyspark.sql import functions as F

from touchline.llm.kd_search import quantized, top_inner_products, usable
from touchline.llm.preferences import format_preferences


def test_search_equals_all_products_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr("touchline.llm.kd_search.SHARD_ROWS", 150)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(600, 6)).round(1)
    vectors[100:140] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (950, [None] * 6), (1000, [float("nan")] * 6), (1050, []), (None, [0.0] * 6), (1100, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").where(usable("embedding"))
    table = table.select("vec_id", quantized("embedding").alias("vector"))
    found = top_inner_products(table, F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = []
    for query in range(0, 600, 50):
        scores = sorted((-int(s), i) for i, s in enumerate(whole @ whole[query]) if i != query)
        expected += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


TURNS = "pair_id long, turn long, role string, text string"


def test_shared_turns_are_rendered_once(spark):
    # Made-up chat turns.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Bye"), (2, 0, None, None), (None, 0, "user", "lost")]
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Go away"), (3, 0, "assistant", "Only")]
    found = format_preferences(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS))
    rows = {r.pair_id: r for r in found.collect()}
    assert set(rows) == {1, 2, 3}
    assert (rows[1].prompt_turns, rows[1].prompt) == (1, "<|user|>\nHi\n<|end|>\n")
    assert rows[1].chosen == "<|assistant|>\nHello\n<|end|>\n<|user|>\nBye\n<|end|>\n"
    assert [rows[1].chosen[a:b] for a, b in rows[1].chosen_spans] == ["Hello\n<|end|>\n"]
    assert [rows[1].rejected[a:b] for a, b in rows[1].rejected_spans] == ["Go away\n<|end|>\n"]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == ("", "<|user|>\n\n<|end|>\n", "")
    assert rows[3].chosen == ""


def test_equal_conversations_have_empty_completions(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Yes")], TURNS)
    [row] = format_preferences(turns, turns).collect()
    assert (row.prompt_turns, row.chosen, row.rejected) == (3, "", "")
    assert format_preferences(turns.limit(0), turns.limit(0)).count() == 0
