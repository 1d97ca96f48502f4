"""Small document tables with odd rows. All texts are made up for the tests."""

import random

import pytest
from pyspark.sql import Row

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, word string, n long"


def sentence(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Documents with copies, near copies, nulls, blanks, one very long text and a repeated row."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdefghijklmnoprstuvwz") for _ in range(rng.randint(2, 9)))
                  for _ in range(900)]
    texts = [sentence(rng, rng.randint(1, 120), vocabulary) for _ in range(60)]
    base = sentence(rng, 200, vocabulary).split()
    texts += [" ".join(base)] * 3
    for at in (10, 100, 190):  # near copies that differ in one word
        texts.append(" ".join(base[:at] + ["changed"] + base[at + 1:]))
    texts += [None, "", "  \n ", "... 123 !!!", "É è ß", "one", sentence(rng, 9_000, vocabulary),
              "tab\tand\r\nother space  twice", texts[0].upper()]
    found = [Row(i, t, "en" if i % 9 else None, f"s{i % 3}", len(t or ""), 0.5, "clash", 1)
             for i, t in enumerate(texts)]
    return found + [found[5]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
