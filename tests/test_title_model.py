"""The title classifier against naive Bayes worked out title by title. All titles are made up."""

import math
import random
from collections import Counter, defaultdict

from fitweave.operators.classifier import load_title_model, predict_titles, train_title_model
from fitweave.session import new_work_path


def by_hand(rows, title):
    """Scores of every label, the way the textbook has it."""
    terms, docs = defaultdict(Counter), Counter()
    for text, label in rows:
        if text is not None:
            docs[label] += 1
            terms[label].update(text.split())
    vocabulary = set().union(*terms.values())
    return {label: math.log((n + 1) / (sum(docs.values()) + len(docs)))
            + sum(math.log((terms[label][t] + 1) / (terms[label].total() + len(vocabulary)))
                  for t in title.split() if t in vocabulary) for label, n in docs.items()}


def test_predictions_have_the_greatest_score(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    rows = [(" ".join(rng.choices(words[10 * label:10 * label + 25], k=rng.randint(0, 6))), label * 7)
            for label in (0, 0, 0, 1, 2, 3) for _ in range(30)] + [(None, 99), ("", 5), ("w1 w1 w1", 5)]
    train_title_model(spark.createDataFrame(rows, "title string, label int"), path := new_work_path(spark, "titles"))
    titles = [r[0] for r in rows] + ["unknown", "w3 unknown w59", " w3\tW3 w3 ", "w1 " * 40]
    got = predict_titles(load_title_model(spark, path), spark.createDataFrame(list(enumerate(titles)), "id int, title string"))
    found = {r.id: r.prediction for r in got.collect()}
    assert sorted(found) == [i for i, t in enumerate(titles) if t is not None]
    for i, label in found.items():
        scores = by_hand(rows, titles[i])
        assert math.isclose(scores[label], max(scores.values()), abs_tol=1e-9)
        assert label != 99


def test_a_model_without_titles_predicts_nothing(spark):
    train_title_model(spark.createDataFrame([(None, 1)], "title string, label int"), path := new_work_path(spark, "titles"))
    assert predict_titles(load_title_model(spark, path), spark.createDataFrame([("a",)], "title string")).count() == 0
