"""Score texts for toxicity with a subsequence string kernel.

Two words are alike if they share letter subsequences; each letter skipped
lowers the weight, so an insult with letters put between its own still resembles
it. Neighbouring words of one or two letters are also compared joined together,
as an insult may be spaced out. Landmarks are words and word stems that set toxic training texts apart. A
text's feature for a landmark is its most similar word's kernel value. The
Nystroem map turns those into coordinates of the kernel's space, where a linear
support vector machine separates the classes; a logistic curve fitted to its
margins gives the score.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import WordMemo, per_worker, sampled, slices, text_slices

ORDER, DECAY = 3, 0.7     # length of the subsequences; weight of each skipped letter
LANDMARKS = 64
COVER = 3                 # landmarks that a toxic training text should hold
STEMS = range(4, 8)       # lengths of word starts that may be landmarks
WHOLE = 3                 # words of this length may be landmarks, but only as whole words
LEAST = 0.65              # kernel values up to here count as no likeness
LEAST_WHOLE = 0.9         # the same for whole words: one letter more makes another word
SHORT = 2                 # words of up to this many letters may be parts of a spaced-out word
LONGEST = 24              # longer words are looked at in overlapping parts of this length
START, END = "^", "$"     # stand around each word, so that its start and end count too
NOT_ALNUM = re.compile(r"[\W_]+")
EDGES = ".,;:!?\"'()[]{}<>|*_-"


class Model(NamedTuple):
    landmarks: list[str]
    weights: np.ndarray   # SVM weights, folded with the Nystroem map
    slope: float
    offset: float


def _codes(words: list[str]) -> np.ndarray:
    width = max(map(len, words))
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _marked(landmarks: list[str]) -> np.ndarray:
    """Letter codes of landmarks; only whole words have an end."""
    return _codes([START + z + END * (len(z) == WHOLE) for z in landmarks])


def _steps(n: int) -> np.ndarray:
    """Weight of going from letter a to a later letter b: DECAY for each one between."""
    gap = np.arange(n)[:, None] - np.arange(n)[None] - 1
    return np.where(gap >= 0, DECAY ** np.maximum(gap, 0), 0).astype(np.float32)


def kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Gap-weighted count of common subsequences for each pair of rows of letter codes."""
    same = ((left[:, :, None] == right[:, None, :]) & (left[:, :, None] > 0)).astype(np.float32)
    ends, down, across = same, _steps(left.shape[1]), _steps(right.shape[1]).T
    for _ in range(ORDER - 1):
        ends = same * (down @ ends @ across)
    return ends.sum(axis=(1, 2))


def _letter_sets(codes: np.ndarray) -> np.ndarray:
    bits = np.uint64(1) << (codes % 61).astype(np.uint64)
    return np.bitwise_or.reduce(np.where(codes > 0, bits, np.uint64(0)), axis=1)


class Likeness:
    """Likeness, from 0 to 1, of words to the landmarks: the share of a landmark's own kernel value."""

    def __init__(self, landmarks: list[str]):
        self.codes = _marked(landmarks)
        self.least = np.array([LEAST_WHOLE if len(z) == WHOLE else LEAST for z in landmarks], np.float32)
        self.own = kernel(self.codes, self.codes)
        self.letters = _letter_sets(self.codes)
        self.needed = np.ceil(0.75 * np.bitwise_count(self.letters))

    def __call__(self, words: list[str]) -> np.ndarray:
        out = np.zeros((len(words), len(self.own)), np.float32)
        owner, parts = [], []
        for i, word in enumerate(words):
            word = START + NOT_ALNUM.sub("", word) + END  # also takes out marks put between letters
            if len(word) > ORDER + 1:
                for at in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2):
                    owner.append(i)
                    parts.append(word[at:at + LONGEST])
        for lo in range(0, len(parts), 20_000):
            codes = _codes(parts[lo:lo + 20_000])
            # Without most of a landmark's letters a word can't share enough subsequences.
            common = np.bitwise_count(_letter_sets(codes)[:, None] & self.letters[None])
            x, z = np.nonzero(common >= self.needed)
            for at in range(0, len(x), 20_000):
                a, b = x[at:at + 20_000], z[at:at + 20_000]
                share = np.minimum(kernel(codes[a], self.codes[b]) / self.own[b], 1)
                # A longer word may repeat a whole word's letters, so its own value counts there as well.
                whole = np.flatnonzero((self.least[b] > LEAST) & (share > LEAST_WHOLE))
                if len(whole):
                    mine, theirs = codes[a[whole]], self.codes[b[whole]]
                    share[whole] = kernel(mine, theirs) / np.sqrt(kernel(mine, mine) * self.own[b[whole]])
                share = np.maximum(share - self.least[b], 0) / (1 - self.least[b])
                np.maximum.at(out, (np.array(owner)[lo + a], b), share)
        return out


def joined(words: list[str]) -> set[str]:
    """What neighbouring short words spell together, from each of them on, up to ``LONGEST`` letters.

    Single letters in a row may also spell a word of ``WHOLE`` letters.
    """
    parts = [p for w in words if (p := NOT_ALNUM.sub("", w))]
    found = {"".join(parts[i:i + LONGEST])[:LONGEST] for i in range(len(parts) - 1)}
    runs = ("".join(parts[i:i + WHOLE]) for i in range(len(parts) - WHOLE + 1))
    return found.union(w for w in runs if len(w) == WHOLE)


class Features:
    """The greatest likeness of any of a text's words, or short words joined, to each landmark."""

    def __init__(self, landmarks: list[str]):
        likeness = Likeness(landmarks)
        self._width = len(landmarks)
        self._alike = WordMemo(lambda words: np.stack([
            likeness(words).any(axis=1),
            np.array([len(NOT_ALNUM.sub("", w)) <= SHORT for w in words], bool)], 1), limit=1_000_000)
        self._values = WordMemo(likeness, limit=100_000)

    def __call__(self, texts: list[str]) -> np.ndarray:
        words = [t.lower().split() for t in texts]
        out = np.zeros((len(texts), self._width), np.float32)
        flat = [x for w in words for x in w]
        if flat:
            owner = np.repeat(np.arange(len(texts)), [len(w) for w in words])
            alike, short = self._alike.rows(flat).T
            spelled = self._spelled(flat, owner, short)
            if spelled:
                rows = self._values.rows([w for _, w in spelled])
                np.maximum.at(out, [i for i, _ in spelled], rows)
            found = np.flatnonzero(alike)
            if len(found):
                owner = owner[found]
                rows = self._values.rows([flat[i] for i in found])
                starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                out[owner[starts]] = np.maximum(out[owner[starts]], np.maximum.reduceat(rows, starts))
        return out

    def _spelled(self, flat: list[str], owner: np.ndarray, short: np.ndarray) -> list[tuple[int, str]]:
        """Text number and joined letters of runs of short words that resemble a landmark."""
        follows = np.append(False, short[1:] & short[:-1] & (owner[1:] == owner[:-1]))
        edges = np.flatnonzero(np.diff(np.append(follows, False).astype(np.int8)))
        spelled = [(int(owner[a]), w) for a, b in edges.reshape(-1, 2) for w in joined(flat[a:b + 1])]
        alike = self._alike.rows([w for _, w in spelled])[:, 0] if spelled else []
        return [x for x, y in zip(spelled, alike) if y]


def _terms(text: str) -> set[str]:
    words = {w.strip(EDGES) for w in text.lower().split()}
    return {w for w in words if len(w) >= WHOLE}.union(
        w[:n] for w in words for n in STEMS if len(w) > n)


def _same_stem(a: str, b: str) -> bool:
    """Whether one term is the other or a longer form of it; whole words have no other forms."""
    return a == b or min(len(a), len(b)) > WHOLE and (a.startswith(b) or b.startswith(a))


def choose_landmarks(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Terms of toxic texts that few others hold, until each text has ``COVER`` of them."""
    bad = [_terms(t) for t in dict.fromkeys(t for t, y in zip(texts, toxic) if y)]
    seen = Counter(term for terms in bad for term in terms)
    least = max(2, len(bad) // 60)
    seen = {t: n for t, n in seen.items() if n >= least}
    elsewhere = Counter(t for text, y in zip(texts, toxic) if not y for t in _terms(text) & seen.keys())
    clean, chosen = max(1, len(texts) - len(bad)), []
    # Keep terms at least twenty times as common in toxic texts.
    telling = {t for t, n in seen.items() if n / len(bad) > 20 * (elsewhere[t] + 0.5) / clean}
    left, held = [terms & telling for terms in bad], [0] * len(bad)
    while len(chosen) < LANDMARKS:
        gain = Counter(t for terms in left for t in terms)
        if not gain:
            break
        best = max(gain, key=lambda t: (gain[t] - 3 * elsewhere[t] * len(bad) / clean, len(t), t))
        if gain[best] < least:
            break
        chosen.append(best)
        for i, terms in enumerate(left):
            if best in terms:
                held[i] += 1
                # A longer or shorter form of a chosen term adds nothing.
                left[i] = {t for t in terms if not _same_stem(t, best)}
                if held[i] >= COVER:
                    left[i] = set()
    return chosen


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 1.0) -> np.ndarray:
    """Weights and a constant of the squared-hinge SVM, by Newton steps on the margin's violators."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    for _ in range(30):
        on = y * (x @ w) < 1
        new = np.linalg.solve(ridge + cost * x[on].T @ x[on], cost * x[on].T @ y[on])
        if np.allclose(new, w, atol=1e-8):
            break
        w = (w + new) / 2 if _ > 10 else new
    return w


def _curve(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best."""
    x, ab = np.column_stack([margin, np.ones(len(margin))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ ab, -30, 30)))
        grad = x.T @ (toxic - p) - 1e-2 * ab
        ab += np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), grad).clip(-5, 5)
    return float(ab[0]), float(ab[1])


def fit(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit a model on texts and their 0/1 labels."""
    landmarks = choose_landmarks(texts, toxic) if 0 < toxic.sum() < len(texts) else []
    if not landmarks:  # nothing tells the classes apart: the score is the share of toxic texts
        rate = (toxic.sum() + 0.01) / (len(texts) + 1)
        return Model([], np.zeros(1), 0.0, math.log(rate / (1 - rate)))
    features = Features(landmarks)
    x = np.concatenate([features(part) for _, part in slices(texts)]).astype(float)
    codes = _marked(landmarks)
    a, b = np.divmod(np.arange(len(codes) ** 2), len(codes))
    gram = kernel(codes[a], codes[b]).reshape(len(codes), -1)
    gram /= np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    value, vector = np.linalg.eigh(gram)
    nystroem = vector / np.sqrt(np.maximum(value, 1e-2)) @ vector.T
    w = _svm(x @ nystroem, np.where(toxic, 1.0, -1.0))
    weights = np.append(nystroem @ w[:-1], w[-1])
    return Model(landmarks, weights, *_curve(x @ weights[:-1] + weights[-1], toxic))


def train(docs: DataFrame, labels: DataFrame, train_on: Column, max_docs: int = 8_000) -> Model:
    """Learn from labelled ``docs`` where ``train_on`` holds; null labels and texts are left out.

    About ``max_docs`` documents are used at most, chosen by a hash of their id.
    """
    marked = labels.filter(train_on & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = min(1.0, max_docs / max(1, marked.count()))
    rows = (docs.select("doc_id", "text").filter(F.col("text").isNotNull() & sampled(F.col("doc_id"), share))
            .join(marked.filter(sampled(F.col("doc_id"), share)), "doc_id")
            .select("doc_id", "text", "toxic").toArrow().sort_by("doc_id"))
    return fit(rows["text"].to_pylist(), rows["toxic"].to_numpy() == 1)


def _scorer(model: Model):
    """A function of texts that returns their scores, made once per worker."""
    version = uuid.uuid4().hex

    def scores(texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), 0))
        if model.landmarks:
            x = per_worker("toxicity", version, lambda: Features(model.landmarks))(texts)
        margin = x @ model.weights[:-1] + model.weights[-1]
        return 1 / (1 + np.exp(-np.clip(model.slope * margin + model.offset, -30, 30)))

    return scores


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1, higher: toxic likelier) for every row of ``docs(doc_id, text)``.

    Null and empty texts get the score of a text without any likeness to an insult.
    """
    scores = _scorer(model)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(scores(texts))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def filter_documents(docs: DataFrame, model: Model, toxic_from: float) -> DataFrame:
    """``docs`` without those that score ``toxic_from`` or more; all columns are kept.

    Only the texts pass through Python.
    """
    scores = _scorer(model)

    @F.arrow_udf("boolean")
    def clean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [scores(texts) < toxic_from for _, texts in text_slices(column)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.bool_())

    return docs.filter(clean("text"))
