import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.rows import documents, words
from touchline.llm import queries, toxicity
from touchline.llm.html_text import extract_main_text
from touchline.llm.languages import identify_languages
from touchline.llm.pieces import encode_pieces
from touchline.llm.toxicity import drop_toxic, labelled_sample, learn_toxicity

# Invented words stand for insults.
INSULTS = ("zorgwit", "plunkhead", "vexlump")


def labelled(spark, count=600):
    texts, labels = [], []
    for i in range(count):
        toxic, text = i % 4 == 0, words(i, 60).split()
        if toxic:
            for _ in range(3):
                text.insert(random.Random(i).randint(0, 50), INSULTS[(i + len(text)) % 3])
        texts.append(" ".join(text))
        labels.append((i, int(toxic)))
    return texts, spark.createDataFrame(labels, "key long, toxic int")


def test_insults_are_recognised_in_disguise(spark):
    texts, labels = labelled(spark)
    docs = documents(spark, texts)
    model = learn_toxicity(labelled_sample(docs, labels, F.lit(True), "doc_id", "text", 4000))
    clean = words(9999, 60)
    assert model.score(clean) < 0.5 < model.score(f"{clean} zorgwit and plunkhead and vexlump")
    assert model.score(f"{clean} ZORG-WIT, p l u n k h e a d! vex.lumps") > 0.5
    assert model.score(None) == model.score("") < 0.5
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    wrong = [r.doc_id for r in kept.collect() if r.doc_id % 4 == 0]
    assert len(wrong) <= 5 and 445 <= kept.count() - len(wrong) <= 450


def test_labels_of_one_class_or_none(spark):
    docs = documents(spark, ["a b c", None])
    for labels, low, high in (([(0, 1)], 0.9, 1), ([(0, 0)], 0, 0.1), ([], 0, 0.1), ([(0, None)], 0, 0.1)):
        table = spark.createDataFrame(labels, "key long, toxic int")
        score = learn_toxicity(labelled_sample(docs, table, F.lit(True), "doc_id", "text", 10)).score("a")
        assert low <= score <= high


def test_held_out_toxicity_and_languages(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001).join(queries.table(spark, sf001, "labels"), "doc_id").where("held_out")
    clean = scores.where("toxic = 0").agg(F.avg("predicted").alias("wrong")).first()
    toxic = scores.where("toxic = 1").agg(F.avg("score")).first()[0]
    assert clean.wrong <= 0.03
    assert toxic > 5 * scores.where("toxic = 0").agg(F.avg("score")).first()[0]
    languages = queries.document_languages(spark, sf001).join(queries.table(spark, sf001, "documents"), "doc_id")
    right = languages.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_toxic_texts_are_recalled_on_the_large_table(spark, sf001):
    large = sf001.replace("sf0.01", "sf0.1")
    scores = queries.toxicity_scores(spark, large).join(queries.table(spark, large, "labels"), "doc_id").where("held_out")
    found = {r.toxic: r.share for r in scores.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] >= 0.85 and found[0] <= 0.01


def test_no_insult_hides_across_a_cut(spark):
    texts, labels = labelled(spark)
    weights = learn_toxicity(labelled_sample(documents(spark, texts), labels, F.lit(True), "doc_id", "text", 4000)).weights
    in_long_words = [toxicity.word_scores("q" * before + INSULTS[1] + "q" * 60, weights).max() for before in range(80)]
    assert min(in_long_words) > toxicity.word_scores("q" * 100, weights).max() + 0.3 * max(in_long_words)
    alone = toxicity.text_features(INSULTS[0], weights)[5]
    for shift in range(-9, 3):
        filler = "z " * (toxicity.BLOCK // 2)
        text = filler[: toxicity.BLOCK + shift].rstrip() + " " + INSULTS[0] + " zz" * 300
        assert toxicity.text_features(text, weights)[5] >= 0.99 * alone


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark, ["some words here", None]).selectExpr("*", "1 as score", "'x' as lang_pred", "array(1) as ids", "'y' as html", "doc_id as page_id", "'u' as url")
    model = toxicity.ToxicityModel(None, np.array([-1.0]))
    tokens = queries.tokenizer_file(queries.PIECE_TOKENIZER)
    for rows in (docs, docs.limit(0)):
        assert toxicity.score_toxicity(rows, model).count() == identify_languages(rows, F.lit(True)).count() == rows.count()
        assert encode_pieces(rows, tokens).count() == extract_main_text(rows).count() == rows.count()


def test_languages_of_odd_texts(spark):
    docs = documents(spark, [None, "", "12 %", "abc def"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()} == {"und"}
    docs = documents(spark, [None, "", "12 %", "abc def", "b", "abc"])
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, F.lit(True)).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "en", 4: "en", 5: "en"}
