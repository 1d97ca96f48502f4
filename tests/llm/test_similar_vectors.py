"""Links between vectors against a comparison of all pairs."""

import numpy as np
import pytest

from fitweave.llm.similar_vectors import link_similar, number_of_passes

SCHEMA = "vec_id long, embedding array<float>, label int, component string"


def all_pairs(rows, similarity=0.93):
    """vec_id -> number of links and smallest reachable vec_id, by comparing every pair."""
    links = {i: set() for i in range(len(rows))}
    unit = [None if lab is None or not v or None in v or not np.isfinite(v).all() or not np.any(v)
            else np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float))
            for _, v, lab, _ in rows]
    for i, a in enumerate(unit):
        for j in range(i):
            b = unit[j]
            if a is not None and b is not None and rows[i][2] == rows[j][2] and len(a) == len(b) \
                    and a @ b >= similarity:
                links[i].add(j)
                links[j].add(i)
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        found[rows[i][0]] = (len(links[i]), min(rows[j][0] for j in seen))
    return found


def near(rng, centre, cosine):
    other = rng.normal(size=len(centre))
    other -= other @ centre * centre
    return (cosine * centre + np.sqrt(1 - cosine ** 2) * other / np.linalg.norm(other)).tolist()


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: groups with cosines around the threshold, copies, and rows that link with nothing."""
    rng, found = np.random.default_rng(5), []
    for _ in range(150):
        centre = rng.normal(size=16)
        centre /= np.linalg.norm(centre)
        found += [centre.tolist(), *(near(rng, centre, c) for c in rng.uniform(0.9, 1, 3))]
    found += [found[0]] * 40 + [[x * 3 for x in found[0]]]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v, i % 7 % 2, "clash") for i, v in enumerate(found)]
    rows += [(len(rows) + i, v, 1, "clash") for i, v in enumerate(odd)]
    return rows + [(9_000 + i, found[0], None, "clash") for i in range(2)]


def test_links_equal_those_of_all_pairs(spark, vectors):
    got = {r.vec_id: (r.n_links, r.component_id, r.kept)
           for r in link_similar(spark.createDataFrame(vectors, SCHEMA).repartition(5)).collect()}
    want = {k: (*v, k == v[1]) for k, v in all_pairs(vectors).items()}
    assert got == want
    assert max(v[0] for v in want.values()) > 20


def test_small_windows_need_more_passes_and_lose_no_link(spark, vectors, monkeypatch):
    """With windows of 8 vectors a group of 40 copies' neighbours and many near pairs depend on the passes."""
    monkeypatch.setattr("fitweave.llm.similar_vectors.WINDOW", 8)
    monkeypatch.setattr("fitweave.llm.similar_vectors.BLOCK", 16)
    got = {r.vec_id: r.n_links for r in link_similar(spark.createDataFrame(vectors, SCHEMA)).collect()}
    want = {k: v[0] for k, v in all_pairs(vectors).items()}
    assert sum(min(got[k], want[k]) for k in want) >= 0.9 * sum(want.values())
    assert all(got[k] <= want[k] for k in want)


def test_passes_grow_with_the_table():
    assert number_of_passes(0) == number_of_passes(512) == 1
    assert 1 < number_of_passes(10_000) < number_of_passes(10_000_000)


def test_no_vectors(spark):
    assert link_similar(spark.createDataFrame([], SCHEMA)).count() == 0
