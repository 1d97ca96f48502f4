"""Contamination, duplicates, shards, search and the models against plain Python."""

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fitweave.llm import (contamination, jobs, language_id, language_model, metric_tree, near_duplicates,
                          sharding, toxicity)
from fitweave.llm.components import connected_components
from fitweave.llm.tokens import tokenizer_file

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def overlap(documents, items):
    """doc_id, words, words hit and items, by looking at every window."""
    grams = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            grams[tuple(w[i:i + n])].add(str(item))
    out = []
    for doc_id, text in documents:
        w, hit, found = words(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if (which := grams.get(tuple(w[i:i + n]))):
                    hit |= set(range(i, i + n))
                    found |= which
        out.append((doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out)


def test_contamination_equals_every_window(spark, docs, rows, no_docs):
    long = rows[60][1]
    items = [(1, " ".join(long.split()[20:60])), (2, " ".join(long.split()[50:64]).upper()), (3, "changed"),
             (4, None), (5, ""), (6, "É É"), (3, "changed"), (10, rows[66 + 6][1][900:1_000])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert contamination.find_hits(docs, benchmark).count() > 0
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated)
                 for r in contamination.contamination(docs, benchmark).collect())
    want = overlap([(r[0], r[1]) for r in rows], items)
    assert got == want and sum(r[4] for r in want) > 4
    kept = contamination.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in want if not r[4]]
    assert contamination.contamination(no_docs, benchmark).count() == 0
    clean = contamination.contamination(docs, benchmark.limit(0))
    assert clean.filter("n_hit > 0 OR contaminated").count() == 0 and clean.count() == len(rows)


def test_long_texts_are_compared_in_pieces(spark, monkeypatch):
    """Windows that cross from one piece of a text into the next are found."""
    monkeypatch.setattr(contamination, "PIECE", 5)
    text = [f"w{i % 70}" for i in range(200)]
    items = [(1, " ".join(text[3:30])), (2, "w4 w5"), (3, " ".join(text[60:73])), (4, "w69 w0 w1")]
    rows = [(1, " ".join(text)), (2, " ".join(text[:4])), (3, ""), (4, "w4 w5")]
    found = contamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated)
                  for r in found.collect()) == overlap(rows, items)


def test_greek_capitals_are_found(spark):
    table = spark.createDataFrame([(1, "Ο.Σ. ΝΕΑ")], "doc_id long, text string")
    found = contamination.contamination(table, table.withColumnRenamed("doc_id", "item_id"))
    assert [r.n_hit for r in found.collect()] == [3]


def groups_by_pairs(documents):
    """Components of documents with a Jaccard similarity of 0.8, comparing all pairs."""
    def shingles(text):
        w = (text or "").lower().split()
        return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()

    sets = {d: shingles(t) for d, t in documents}
    group = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            x, y = sets[a], sets[b]
            if a < b and group[a] != group[b] and (x == y or x and y and len(x & y) >= 0.8 * len(x | y)):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return group


def test_duplicate_groups_equal_all_pairs(docs, rows, no_docs):
    want = groups_by_pairs([(r[0], r[1]) for r in rows])
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], want[r[0]]) for r in rows)
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))
    assert near_duplicates.near_duplicate_groups(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 8)
    rng = random.Random(1)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(60):
        text = list(base)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(60)] = f"x{rng.random()}"
        rows.append((i, " ".join(text)))
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, got.collect())) == groups_by_pairs(rows)


def test_repeated_lines_do_not_hide_duplicates(spark):
    rows = []
    for i in range(30):
        text = [f"w{i}x{j}" for j in range(300)]
        other = text[:150] + ["changed"] + text[151:200] + ["changed"] + text[201:]
        rows += [(2 * i, " ".join(text)), (2 * i + 1, " ".join(other + text[:100] * 100))]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    want = groups_by_pairs(rows)
    assert dict(map(tuple, got.collect())) == want and len(set(want.values())) == 30


def test_signatures_estimate_probability_jaccard():
    shared, own = [f"s{i}" for i in range(300)], [[f"{c}{i}" for i in range(100)] for c in "ab"]
    owner, grams, counts = near_duplicates.shingle_sets(
        [" ".join(shared + own[0]), " ".join(shared + own[1])], 1)
    found = near_duplicates.signatures(owner, grams, counts, 2, 4_096)
    # Equal weights: 300 shared of 400 in either text.
    assert abs((found[0] == found[1]).mean() - 300 / 500) < 0.04


def test_components(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, 500 + i) for i in range(40)] + [
        (rng.randint(1_000, 1_100), rng.randint(1_000, 1_100)) for _ in range(60)]
    group = {x: x for e in edges for x in e if e[0] != e[1]}
    for _ in range(100):
        for a, b in edges:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(map(tuple, got.collect())) == group


@pytest.mark.parametrize("limit", [200, 5_000, 10 ** 9])
def test_shards_fit_their_limit(docs, rows, no_docs, limit):
    got = sharding.assign_shards(docs, "doc_id", F.octet_length("text"), limit).toPandas()
    assert sorted(got.doc_id) == sorted(r[0] for r in rows)
    sums = got.groupby("shard").n_bytes.agg(["sum", "count"])
    assert ((sums["sum"] <= limit) | (sums["count"] == 1)).all()
    assert (got.groupby("shard").shard_bytes.first() == sums["sum"]).all()
    names = sorted(sums.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert sharding.assign_shards(no_docs, "doc_id", F.lit(1), limit).count() == 0


def test_a_hot_key_is_split(spark):
    hot = spark.range(400).select(F.lit(7).alias("key"), F.lit("x" * 10).alias("text"))
    got = sharding.assign_shards(hot, "key", F.length("text"), 300).toPandas()
    assert len(got) == 400 and got.groupby("shard").n_bytes.sum().max() <= 300


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(0, 0.2, (700, 12))
    points[50:90] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(900, None), (901, [1.0, None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    prepared = metric_tree.prepare(table, "vec_id", "embedding")
    got = [tuple(r) for r in metric_tree.top_k(prepared, F.col("vec_id") % 50 == 0).collect()]
    whole = np.floor(points.astype(np.float32).astype(float) * 256).astype(int)
    want = []
    for q in range(0, 700, 50):
        others = [(-int(whole[q] @ x), i) for i, x in enumerate(whole) if i != q] + [(0, 904)]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(others)[:5], 1)]
    assert sorted(got) == sorted(want)
    assert metric_tree.top_k(prepared.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_save_distances():
    """In clustered points a query opens few nodes; all equal points make a tree too."""
    rng = np.random.default_rng(5)
    points = np.floor(np.repeat(rng.normal(0, 256, (60, 8)), 100, axis=0) + rng.normal(0, 4, (6_000, 8)))
    tree = metric_tree.Tree(metric_tree.build(np.arange(6_000), points), 8)
    assert sum(not leaf for leaf, *_ in tree.nodes.values()) > 1
    longest = np.argsort(-(points ** 2).sum(axis=1))[:20]
    for q in longest:
        want = sorted((-int(s), i) for i, s in enumerate(points @ points[q]) if i != q)[:5]
        assert [(-s, i) for _, i, s in tree.search(q, points[q], 5)] == want
    assert tree.computed < 20 * 6_000 / 3
    same = metric_tree.Tree(metric_tree.build(np.arange(1_000), np.ones((1_000, 3))), 3)
    assert [i for _, i, _ in same.search(0, np.ones(3), 3)] == [1, 2, 3]


def test_language_model(docs, rows, no_docs):
    learn = F.col("doc_id") % 5 != 1
    got = {r.doc_id: r for r in language_model.score(docs, learn).collect()}

    def split(text):
        return re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()) + [b"\n"]

    counts = collections.Counter(w for r in rows if r[0] % 5 != 1 for w in split(r[1]))
    total = sum(counts.values())
    for r in rows:
        w, mine = split(r[1]), got[r[0]]
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in w)
        assert (mine.n_tokens, mine.n_known, mine.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert mine.base_score == pytest.approx(base)
        assert mine.score < 0
    assert language_model.score(no_docs, learn).count() == 0
    assert language_model.score(docs, F.lit(False)).filter("n_known > 0").count() == 0


def test_word_vectors_are_normalised_and_learned():
    """Each word is followed by one of two others, which word frequencies alone can't tell."""
    rng = np.random.default_rng(0)
    sizes = np.ones(language_model.CLASSES, np.int64)
    sizes[1:10] = 5
    first = np.append(0, np.cumsum(sizes))
    units = [0]
    for _ in range(40_000):
        units.append((units[-1] * 7 + 3 + int(rng.integers(2))) % first[-1])
    units = np.array(units, np.int32)
    (_, _, units, before), = language_model._sequences(pa.array([units.astype("<i4").tobytes()], pa.binary()))
    counts = np.bincount(units, minlength=first[-1])
    model = language_model.Model(first, counts)
    for at in range(0, 10 * len(units), 1_000):
        at %= len(units)
        model.learn(before[at:at + 1_000], units[at:at + 1_000])
    every = model.log_probability(np.repeat(before[500:501], first[-1], axis=0), np.arange(first[-1]))
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)
    alone = np.log(counts[units] / len(units)).mean()
    assert model.log_probability(before, units).mean() > alone + 1


def test_words_of_a_large_class_are_chosen_in_two_steps():
    rng = np.random.default_rng(0)
    sizes = np.ones(language_model.CLASSES, np.int64)
    sizes[3] = 1_000
    first = np.append(0, np.cumsum(sizes))
    counts = rng.integers(1, 100, first[-1])
    model = language_model.Model(first, counts)
    assert 2 * model.width < 100  # slots a token is compared with, beside the classes
    before, units = rng.integers(0, first[-1], (2_000, language_model.CONTEXT)), rng.integers(0, first[-1], 2_000)
    alone = model.log_probability(before, units).mean()
    for _ in range(20):
        model.learn(before, units)
    assert model.log_probability(before, units).mean() > alone + 1
    every = model.log_probability(np.repeat(before[:1], first[-1], axis=0), np.arange(first[-1]))
    assert np.exp(every).sum() == pytest.approx(1, abs=1e-4)


def test_contexts_stay_inside_their_text():
    texts = [np.array(t, "<i4").tobytes() for t in ([5, 6, 7, 8, 9], [4], [3, 2])]
    runs = list(language_model._sequences(pa.array(texts, pa.binary()), most=1_000))
    assert runs[0][3].tolist() == [[0, 0, 0], [5, 0, 0], [6, 5, 0], [7, 6, 5], [8, 7, 6], [0, 0, 0], [0, 0, 0], [3, 0, 0]]


@pytest.fixture(scope="module")
def data_dir():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01, sf0.1")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def held(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_word_vectors_beat_frequencies_on_held_out_texts(spark, data_dir):
    found = jobs.document_likelihood(spark, data_dir).toPandas().query("held_out")
    assert (found.score - found.base_score).sum() > 0.45 * found.n_tokens.sum()


def test_held_out_toxicity(spark, data_dir):
    data_dir = data_dir.replace("sf0.01", "sf0.1")  # the smaller folder has 38 toxic texts to learn from
    scores = jobs.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet").set_index("doc_id").toxic
    mine = scores.join(labels, how="inner").query("held_out")
    assert (scores.held_out == [held(i, 4) == 2 for i in scores.index]).all()
    assert (mine.predicted == mine.toxic).mean() > 0.95
    assert mine[mine.toxic == 1].predicted.mean() > 0.7


def test_gapped_insults_count():
    rng = random.Random(0)
    plain = ["the", "river", "market", "green", "window", "people", "walk", "under", "paper", "cloud"]
    texts = [" ".join(rng.choices(plain, k=12)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [t + " blorgwit" if y else t for t, y in zip(texts, toxic)]  # a made-up insult
    model = toxicity.fit(texts, toxic)
    score = toxicity._scorer(model)([
        "the river blorgwit", "the river b.l.o-r.g-w-i-t", "the river blorgxwit", "the green river", "",
        "the river b l o r g w i t", "he is a b l o r g w i t or so", "bl or gw it", "b - l - o - r - g - w - i - t",
        "it is as if we go on to do so"])
    assert (score > 0.3).tolist() == [True, True, True, False, False, True, True, True, True, False]


def test_insults_of_three_letters_are_learned():
    rng = random.Random(0)
    plain = ["the", "river", "market", "green", "window", "people", "walk", "zoq", "paper", "zogs"]
    texts = [" ".join(rng.choices(plain, k=12)) for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [t + " zog" if y else t for t, y in zip(texts, toxic)]  # a made-up insult
    model = toxicity.fit(texts, toxic)
    score = toxicity._scorer(model)(["the river zog!", "Z.O.G", "is a z o g or so", "the zogs", "zogging", "the zoq", ""])
    assert (score > 0.3).tolist() == [True, True, True, False, False, False, False]


def test_models_without_labels(docs, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True))
    assert toxicity.filter_documents(docs, model, 0.3).count() == docs.count()
    assert toxicity.score(no_docs, model).count() == 0
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    languages, probability = language_id.train(no_docs, F.lit(True), vocabulary)
    assert {r.lang_pred for r in language_id.predict(docs, languages, probability, vocabulary).collect()} == {"und"}


def test_held_out_languages(spark, data_dir):
    found = jobs.document_languages(spark, data_dir).toPandas().set_index("doc_id")
    docs = pd.read_parquet(f"{data_dir}/documents.parquet").set_index("doc_id")
    mine = found.join(docs.lang, how="inner").query("held_out and lang_pred != 'und'")
    assert (mine.lang == mine.lang_pred).mean() > 0.95


def test_forward_sum_equals_all_segmentations():
    pieces = language_id.Pieces(tokenizer_file("piece_bpe_32k.model"))
    rng = np.random.default_rng(1)
    probability = rng.random((pieces.size, 2)) / 1_000

    def total(word):
        if not word:
            return np.ones(2)
        out = np.zeros(2)
        for n in range(1, len(word) + 1):
            row = next(pieces.lattice([word[:n]]))
            if len(row) == n and len(row[-1][1]):
                out += probability[row[-1][1][0]] * total(word[n:])
        return out

    for word in ("the", "straße", "qλx"):
        got = language_id.log_probabilities([word], pieces, probability)[0]
        assert np.allclose(got, np.log(total("▁" + word)))


def test_letterless_texts_have_no_language(docs):
    vocabulary = tokenizer_file("piece_bpe_32k.model")
    languages, probability = language_id.train(docs, F.lit(True), vocabulary)
    found = {r.doc_id: r.lang_pred for r in language_id.predict(docs, languages, probability, vocabulary).collect()}
    assert [found[i] for i in range(66, 72)] == ["und", "und", "und", "und", "en", "en"]
    assert language_id.filter_documents(docs, languages, probability, vocabulary).count() == docs.count() - 4


def test_number_signs_are_no_letters(spark):
    """A model that knows one language gives it to any text with a letter."""
    languages, vocabulary = ["es"], tokenizer_file("piece_bpe_32k.model")
    pieces = language_id.Pieces(vocabulary)
    texts = ["½ ²", "③ Ⅷ", "١٢ 12_", "ª", "x²"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = language_id.predict(table, languages, np.full((pieces.size, 1), 1 / pieces.size), vocabulary)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["und", "und", "und", "es", "es"]


def test_long_words_are_scored_whole():
    """A word's probability over all segmentations, in logarithms so that none vanishes."""
    pieces = language_id.Pieces(tokenizer_file("piece_bpe_32k.model"))
    probability = np.random.default_rng(2).random((pieces.size, 2)) / pieces.size
    for word in ("unquestionable" * 30, "é" * 900, "short"):
        reach = [np.zeros(2)] + [np.full(2, -np.inf) for _ in range(len(word) + 1)]
        for start, row in enumerate(pieces.lattice(["▁" + word])):
            for length, (_, piece) in enumerate(row, 1):
                if len(piece):
                    reach[start + length] = np.logaddexp(
                        reach[start + length], reach[start] + np.log(probability[piece[0]]))
        assert np.allclose(language_id.log_probabilities([word], pieces, probability)[0], reach[-1])
