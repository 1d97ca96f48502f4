"""Phrases against counts of every n-gram. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fitweave.llm import phrases

UPPER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "text string, lang string, n long, score double, words string"


def every_ngram(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for i in range(len(words)) for k in range(1, 6)
                                if i + k <= len(words))
    found = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if b >= frequent[q[i:i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s)
                  for i, (s, a, p, left, right) in enumerate(sorted(rows)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["a", "B", "ab", "É", "é", "ß", "x-y", "\x1c", " ", "z" * 300, *"cdefgh"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "?!", " ; "]
    found = ["".join(rng.choice(words[:3] * 3 + words) + rng.choice(ends) for _ in range(rng.randint(0, 80)))
             for _ in range(150)]
    found += ["one two three four five six"] * 20 + [None, "", " ", "...", "a b " * 3_000]
    return [(t, rng.choice(["en", "de", None, "und", ""])) for t in found]


@pytest.mark.parametrize("block", [phrases.BLOCK_CHARS, 7])
def test_phrases_equal_counts_of_every_ngram(spark, texts, monkeypatch, block):
    """Also with texts cut into blocks of a few characters."""
    monkeypatch.setattr(phrases, "BLOCK_CHARS", block)
    docs = spark.createDataFrame([(*r, 1, 0.5, "clash") for r in texts], SCHEMA).repartition(4)
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=5, top=60).collect())
    assert got == every_ngram(texts, 5, 60) and len(got) > 100


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    """1000 * a * n and l * r pass 2**63 here; counts stand in for a huge corpus."""
    a, left, right, n = 3_000_000_001, 3_000_000_019, 4_000_000_007, 9_000_000_000_000
    counts = spark.createDataFrame([("en", [], n), ("en", ["x"], left), ("en", ["y"], right), ("en", ["x", "y"], a)],
                                   "lang string, words array<string>, f long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: counts)
    assert phrases.collocations(counts).first().score == 1000 * a * n // (left * right)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
