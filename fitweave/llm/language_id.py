"""Identify a text's language by summing over all segmentations into subword pieces.

Each language has a probability for every piece of a fixed public vocabulary. A
word's probability is the sum over all ways to cut it into pieces, which a forward
pass computes; a text's is the product over its words. The piece probabilities are
learned by expectation maximisation over the same segmentations.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitweave.llm.common import WordMemo, per_worker, sampled, text_slices

# Patterns take number signs such as ½ or Ⅷ for letters. Few texts hold any.
SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isalnum() and not (c.isalpha() or c.isdecimal()))
SIGN = re.compile(f"[{SIGNS}]+")
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"  # marks a word's start in the vocabulary
LONGEST_LEARNED = 24  # longer words, which are rare, are scored but not learned from
RESCALE = 16          # letters after which products are brought back to 1, so that none reaches zero
SMOOTHING = 0.05
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """The runs of letters in lower-case text."""
    found = LETTERS.findall(text.lower())
    return found if all(map(str.isalpha, found)) else SIGN.sub(" ", " ".join(found)).split()


def _key(codes: np.ndarray, key: np.ndarray | int) -> np.ndarray:
    return (key + codes.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(0x5BD1E995)


class Pieces:
    """The vocabulary's lower-case pieces, looked up by hash for many words at once."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        texts = {model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        texts = sorted(t for t in texts if t == t.lower())
        self.longest = max(map(len, texts))
        self.unknown, self.size = len(texts), len(texts) + 1  # the last number is any other character
        # Every beginning of a piece is looked up too, so that a search can stop early.
        numbers = dict.fromkeys((t[:n] for t in texts for n in range(1, len(t))), -1)
        numbers.update(zip(texts, range(len(texts))))
        keys, codes = np.zeros(len(numbers), np.uint64), np.array(list(numbers))
        codes = codes.view(np.uint32).reshape(len(numbers), -1)
        for column in codes.T:
            keys = np.where(column > 0, _key(column, keys), keys)
        order = np.argsort(keys)
        self._keys, self._numbers = keys[order], np.array(list(numbers.values()))[order]

    def lattice(self, words: list[str]) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
        """For words of one length and each start: which words have a piece of each length, and its number."""
        codes = np.array(words, f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)
        for start in range(codes.shape[1]):
            which, key, row = np.arange(len(words)), np.zeros(len(words), np.uint64), []
            for end in range(start, min(start + self.longest, codes.shape[1])):
                key = _key(codes[which, end], key)
                at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                known = self._keys[at] == key
                number = np.where(known, self._numbers[at], -1)
                if end == start:
                    row.append((which, np.where(number < 0, self.unknown, number)))
                else:
                    row.append((which[number >= 0], number[number >= 0]))
                which, key = which[known], key[known]
                if not len(which):
                    break
            yield row


def _by_length(words: list[str]):
    """Words of equal length, marked at their start, with their numbers."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    for numbers in groups.values():
        for at in range(0, len(numbers), 20_000):
            part = numbers[at:at + 20_000]
            yield np.array(part), [START + words[i] for i in part]


def _forward(lattice: list[list[np.ndarray]], probability: np.ndarray) -> list[np.ndarray]:
    n = len(lattice[0][0][0])
    reach = [np.zeros((n, probability.shape[1])) for _ in range(len(lattice) + 1)]
    reach[0] += 1
    for start, row in enumerate(lattice):
        for length, (which, piece) in enumerate(row, 1):
            reach[start + length][which] += reach[start][which] * probability[piece]
    return reach


def log_probabilities(words: list[str], pieces: Pieces, probability: np.ndarray) -> np.ndarray:
    """Each word's log-probability in each language, over all segmentations."""
    out = np.zeros((len(words), probability.shape[1]))
    for owner, parts in _by_length(words):
        shape = len(parts), probability.shape[1]
        reach, ahead = np.ones(shape), deque(np.zeros(shape) for _ in range(pieces.longest))
        for start, row in enumerate(pieces.lattice(parts)):
            if start % RESCALE == RESCALE - 1:
                out[owner] += np.log(reach)
                for later in ahead:
                    later /= reach
                reach = np.ones(shape)
            for later, (which, piece) in zip(ahead, row):
                later[which] += reach[which] * probability[piece]
            reach = ahead.popleft()
            ahead.append(np.zeros(shape))
        out[owner] += np.log(reach)
    return out


def learn_pieces(words: list[str], counts: np.ndarray, pieces: Pieces, rounds: int = 3) -> np.ndarray:
    """Piece probabilities (piece, language) from ``counts`` (word, language) by EM."""
    short = np.array([len(w) <= LONGEST_LEARNED for w in words], bool)
    words, counts = [w for w, s in zip(words, short) if s], counts[short]
    probability = np.full((pieces.size, counts.shape[1]), 1 / pieces.size)
    groups = [(owner, list(pieces.lattice(parts))) for owner, parts in _by_length(words)]
    for _ in range(rounds):
        seen = np.full(probability.shape, SMOOTHING)
        for owner, lattice in groups:
            ahead = _forward(lattice, probability)
            back = [np.zeros_like(ahead[0]) for _ in ahead]
            back[-1] += counts[owner] / ahead[-1]
            for start in range(len(lattice) - 1, -1, -1):
                for length, (which, piece) in enumerate(lattice[start], 1):
                    step = probability[piece] * back[start + length][which]
                    back[start][which] += step
                    for g in range(counts.shape[1]):
                        seen[:, g] += np.bincount(piece, ahead[start][which, g] * step[:, g], pieces.size)
        probability = seen / seen.sum(axis=0)
    return probability


def train(docs: DataFrame, train_on: Column, vocabulary: str,
          docs_per_language: int = 1_500) -> tuple[list[str], np.ndarray]:
    """Learn from ``docs(doc_id, text, lang)`` where ``train_on`` holds.

    At most about ``docs_per_language`` documents of each language are used,
    chosen by a hash of their id.
    """
    labelled = docs.filter(train_on & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.empty((0, 0))
    share = F.lit(False)
    for language, n in sizes.items():
        share |= (F.col("lang") == language) & sampled(F.col("doc_id"), min(1, docs_per_language / n))

    def count(batches):
        for batch in batches:
            totals: dict[tuple[str, str], int] = {}
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                for word in words_of(text):
                    totals[language, word] = totals.get((language, word), 0) + 1
            if totals:
                langs, words = zip(*totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(langs), pa.array(words), pa.array(totals.values(), pa.int64())],
                    ["lang", "word", "n"])

    found = (labelled.filter(share).select("lang", "text").mapInArrow(count, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow())
    words, at = np.unique(np.array(found["word"].to_pylist(), object), return_inverse=True)
    counts = np.zeros((len(words), len(languages)))
    counts[at, np.searchsorted(languages, found["lang"].to_pylist())] = found["n"].to_numpy()
    return languages, learn_pieces(words.tolist(), counts, Pieces(vocabulary))


def _identifier(spark: SparkSession, languages: list[str], probability: np.ndarray, vocabulary: str):
    """A function of texts that returns each one's language number (-1: none) and its posterior."""
    shared = spark.sparkContext.broadcast(probability)
    version = uuid.uuid4().hex

    def make() -> WordMemo:
        pieces = Pieces(vocabulary)
        return WordMemo(lambda words: log_probabilities(words, pieces, shared.value))

    def identify(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words = [words_of(t) for t in texts]
        sizes = np.array([len(w) for w in words])
        some = np.flatnonzero(sizes)
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if len(some) and languages:
            rows = per_worker("language", version, make).rows([x for w in words for x in w])
            total = np.add.reduceat(rows, (np.cumsum(sizes) - sizes)[some])
            share = np.exp(total - total.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best[some], score[some] = share.argmax(axis=1), share.max(axis=1)
        return best, score

    return identify


def predict(docs: DataFrame, languages: list[str], probability: np.ndarray, vocabulary: str) -> DataFrame:
    """doc_id, lang_pred and score (the language's posterior) for every row of ``docs(doc_id, text)``.

    A text that is null or has no letter, and any text if no language was learned,
    gives ``und`` with score 0. Ties go to the alphabetically first language.
    """
    identify = _identifier(docs.sparkSession, languages, probability, vocabulary)

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id")
            for first, texts in text_slices(batch.column("text")):
                best, score = identify(texts)
                names = [languages[i] if i >= 0 else UNKNOWN for i in best]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(texts)), pa.array(names), pa.array(score)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def filter_documents(docs: DataFrame, languages: list[str], probability: np.ndarray, vocabulary: str) -> DataFrame:
    """``docs`` whose language can be told, with all columns; null and letterless texts go."""
    identify = _identifier(docs.sparkSession, languages, probability, vocabulary)

    @F.arrow_udf("boolean")
    def known(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [identify(texts)[0] >= 0 for _, texts in text_slices(column)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.bool_())

    return docs.filter(known("text"))
