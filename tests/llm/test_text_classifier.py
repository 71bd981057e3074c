"""The text classifier on texts that it has not seen."""

import random

import numpy as np
import pytest

from ridecount.llm import text_classifier


def test_held_out_texts_are_told_apart(spark):
    draw = random.Random(2)

    def text(good):
        words = ["".join(draw.choice("etaoinshr") for _ in range(draw.randrange(2, 8))) for _ in range(draw.randrange(20, 90))]
        return " ".join(words) if good else draw.choice([" ".join(w + "$$$" for w in words), " ".join([words[0]] * 60)])

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(500)]
    schema = "doc_id long, text string, label int"
    known = spark.createDataFrame([*rows[:400], (900, None, 1), (901, "no label", None), (None, "no id", 1)], schema)
    model = text_classifier.train_classifier(known.drop("label"), known.select("doc_id", "label").unionByName(known.limit(9).select("doc_id", "label")))
    odd = [(901, None, 1), (902, "", 1), (903, " \n", 1), (904, "word " * 400_000, 0), (905, "é", 1), (905, "é", 1)]
    docs = spark.createDataFrame(rows[400:] + odd, schema).selectExpr("*", "'x' AS score")
    scored = model.score(docs).collect()
    assert len(scored) == 106 and all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.5) == (r.label == 1) for r in scored if r.doc_id < 900]
    assert sum(right) >= 0.97 * len(right)
    by_id = {r.doc_id: r.score for r in scored}
    assert by_id[901] == by_id[902] and by_id[904] < 0.5
    assert model.score(docs.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_other_texts():
    weights = np.random.default_rng(1).normal(size=text_classifier.BUCKETS)
    model = text_classifier.TextClassifier(weights)
    texts = ["one two two", "", " é", "three\nfour ", "x"]
    assert model.scores(texts).tolist() == pytest.approx([model.scores([t])[0] for t in texts], abs=1e-12)


def test_one_class_gives_even_scores(spark):
    known = spark.createDataFrame([(1, "a", 1)], "doc_id long, text string, label int")
    model = text_classifier.train_classifier(known, known)
    assert model.scores(["a", ""]).tolist() == [0.5, 0.5]
