"""Score texts with a log-bilinear neural language model.

Every frequent word has an input and an output vector of its own. The context
vector of a token is the sum of the input vectors of the words before it, each
scaled by weights of its position; a word's score is the product of its output
vector with the context, plus a bias. Words fall into classes by their ending (the
most common endings have a class each, the others share some). The model first predicts the class
and then, in one or two steps, the word among the frequent words of the class, so batched
matrix products over few rows give normalised log-probabilities. The rare words of a class share
a pair of vectors and divide its probability by their corpus frequency.

The vocabulary is every word seen often enough, so it grows with the corpus. Training
covers all texts in rounds: each task runs noise-contrastive estimation in numpy over its
texts, with the expected noise in place of drawn samples, and the tasks' vectors are
averaged by how often each task saw their word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitweave.llm.common import slices, store

CLASSES = 96
SHARED = 16               # of these, classes for the less common endings
SIZE = 32                 # length of a vector
CONTEXT = 3               # words before a token that predict it
NOISE = 20                # noise tokens for each token of data
OFTEN = 20                # a word seen this often has vectors of its own,
OWN_WORDS = 1 << 15       # for as many as tasks can hold; the next ones share their class's
STEP = 2_048              # tokens of a training step
RATE = 0.1
PARTS = 4                 # rounds that cover the corpus once, each another part of it
ENOUGH = 4_000_000        # tokens to learn from; a smaller corpus is read up to 8 times
TASK_TOKENS = 4_000_000   # tokens of a round for one task, once every core has a task
FREQUENT = 200_000        # words whose counts every task gets; others are joined
BLOCK = 8                 # tokens compared with a node at once
TINY = 1e-30              # keeps the logarithm of an empty slot finite
END = b"\n"               # the token after a text's last word, which no word can equal


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and an end token."""
    found = text.encode().lower().split()
    found.append(END)
    return found


def ending(word: bytes) -> bytes:
    return word.rstrip(b".,;:!?")[-2:] if word != END else END


def class_of(end: bytes, common: dict[bytes, int]) -> int:
    """Class 0 is the end token's, then come the common endings, then the shared classes."""
    if end == END:
        return 0
    return common.get(end) or CLASSES - 1 - zlib.crc32(end[-1:]) % SHARED


class Places(dict):
    """Places of the frequent words; any other word has the place of its class, after theirs."""

    def __init__(self, frequent: list[bytes], common: dict[bytes, int]):
        super().__init__(zip(frequent, range(len(frequent))))
        self.common, self.size = common, len(frequent)

    def __reduce__(self) -> tuple:
        return Places, (list(self), self.common)

    def __missing__(self, word: bytes) -> int:
        return self.size + class_of(ending(word), self.common)


def count_words(docs: DataFrame) -> DataFrame:
    """word, ending and n for every distinct token of ``docs(text)``, as a stored table."""
    flush = 1_000_000

    def run(batches):
        words = Counter()

        def emit():
            found = list(words)
            return pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array([ending(w) for w in found], pa.binary()),
                 pa.array(list(words.values()), pa.int64())], ["word", "ending", "n"])

        for batch in batches:
            for _, texts in slices(batch.column("text").to_pylist()):
                words.update(chain.from_iterable(map(tokens, texts)))
                if len(words) > flush:
                    yield emit()
                    words.clear()
        if words:
            yield emit()

    return store(docs.select("text").mapInArrow(run, "word binary, ending binary, n long")
                 .groupBy("word", "ending").agg(F.sum("n").alias("n")), "words")


class Model:
    """Vectors of the units: per class, the unit of its rare words and then its own words.

    A class chooses among its units in one or two steps: its node has ``width`` slots for its most
    frequent units and for further nodes, which hold ``width`` of the others each. So a
    token is compared with some slots of one or two nodes and not with its whole class.

    ``table`` holds a row for each input vector, slot (with its bias), class vector and context
    position; the last column sums squared gradients. ``first`` has each class's first
    unit, and then the number of units.
    """

    def __init__(self, first: np.ndarray, counts: np.ndarray, table: np.ndarray | None = None):
        self.first, self.counts, units = first, counts, first[-1]
        self.class_of = np.repeat(np.arange(CLASSES), np.diff(first))
        self.width = width = max(32, int(np.ceil(np.sqrt(np.diff(first).max()))))
        self.slot, inner = np.zeros(units, np.int64), []  # inner: the slots that stand for further nodes
        for c in range(CLASSES):
            own = first[c] + np.argsort(-counts[first[c]:first[c + 1]], kind="stable")
            more = max(0, -(-(len(own) - width) // (width - 1)))
            near, far = own[:width - more], own[width - more:]
            self.slot[near] = c * width + np.arange(len(near))
            self.slot[far] = (CLASSES + len(inner)) * width + np.arange(len(far))
            inner.extend((c + 1) * width - more + np.arange(more))
        self.inner = np.array(inner, np.int64)
        weights, in_class = self.by_row(counts + 0.5)
        weights = weights.reshape(-1, width)
        self.share = (weights / weights.sum(axis=1, keepdims=True)).astype(np.float32)
        self.class_share = (in_class / in_class.sum()).astype(np.float32)
        if table is None:
            table = np.random.default_rng(1).normal(0, 0.1, (units + weights.size + CLASSES + CONTEXT, SIZE + 2))
            table[units:-CLASSES - CONTEXT, SIZE] = np.log(self.share.ravel() + TINY)
            table[-CLASSES - CONTEXT:-CONTEXT, SIZE] = np.log(self.class_share)
            table[-CONTEXT:] = 1
            table[:, -1] = 0
        self.table = table.astype(np.float32)
        self.inputs, slots, self.classes, self.scales = np.split(
            self.table, np.cumsum([units, weights.size, CLASSES]))
        self.nodes = slots.reshape(-1, width, SIZE + 2)

    def by_row(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of the units as counts of the slots and of the classes."""
        slots = np.zeros((CLASSES + len(self.inner)) * self.width, counts.dtype)
        slots[self.slot] = counts
        slots[self.inner] = slots.reshape(-1, self.width)[CLASSES:].sum(axis=1)
        return slots, slots.reshape(-1, self.width)[:CLASSES].sum(axis=1)

    def _context(self, before: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """The words' vectors, and the contexts made of them with a last one of zeros that fills up blocks."""
        words = [self.inputs[b] for b in before.T]
        out = np.zeros((len(before) + 1, SIZE + 2), np.float32)
        for word, scale in zip(words, self.scales):
            out[:-1] += word * scale
        out[:-1, SIZE:] = 1, 0
        return words, out

    def _choices(self, units: np.ndarray) -> Choices:
        slot = self.slot[units]
        far = np.flatnonzero(slot >= CLASSES * self.width)
        chosen = np.concatenate([slot, slot[far]])
        chosen[far] = self.inner[slot[far] // self.width - CLASSES]
        return Choices(np.concatenate([np.arange(len(units)), far]), chosen // self.width, chosen % self.width)

    def log_probability(self, before: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Natural-log probability of each unit after those ``before`` it."""
        (_, context), made = self._context(before), self._choices(units)
        out = _log_share(context[:-1] @ self.classes.T, np.arange(len(units)), self.class_of[units])
        scores = context[made.tokens] @ self.nodes[made.nodes[made.node_of]].transpose(0, 2, 1)
        inside = _log_share(scores.reshape(-1, self.width), made.row, made.chosen)
        return out + np.bincount(made.token, inside, len(out))

    def learn(self, before: np.ndarray, units: np.ndarray) -> None:
        """One step of noise-contrastive estimation."""
        (words, context), made = self._context(before), self._choices(units)
        error, back = _errors(context[None, :-1], self.classes[None], self.class_share[None],
                              np.zeros(1, np.int64), np.arange(len(units)), self.class_of[units])
        _descend(self.classes, error[0].T @ context[:-1])

        mine, nodes = context[made.tokens], self.nodes[made.nodes]
        error, found = _errors(mine, nodes, self.share[made.nodes], made.node_of, made.row, made.chosen)
        back += found[:len(back)]
        back[made.token[len(back):]] += found[len(back):]
        _descend(nodes, made.per_node(error.transpose(0, 2, 1) @ mine))
        self.nodes[made.nodes] = nodes

        back[:, SIZE:] = 0
        seen, place = np.unique(before.T.ravel(), return_inverse=True)
        grads = np.zeros((len(seen), SIZE + 2), np.float32)
        for i, part in enumerate(np.array(back.T[:SIZE], np.float64, order="C")):
            grads[:, i] = np.bincount(place, np.outer(self.scales[:, i], part).ravel())
        touched = self.inputs[seen]
        _descend(touched, grads)
        self.inputs[seen] = touched
        _descend(self.scales, np.stack([np.einsum("ti,ti->i", w, back) for w in words]))


class Choices:
    """Choices of tokens at nodes, in blocks that belong to one node each.

    Of choice i, ``token`` is the token, ``row`` its place in the blocks and ``chosen`` the
    slot. Of the blocks, ``tokens`` has the tokens (-1: none) and ``node_of`` the place in
    ``nodes``. Blocks of one size let a single matrix product serve all nodes. The
    first blocks of all nodes come first, then the second ones of the fullest nodes, and so on.
    """

    def __init__(self, token: np.ndarray, node: np.ndarray, chosen: np.ndarray):
        self.token, self.chosen = token, chosen
        order = np.argsort(node.astype(np.uint16), kind="stable")
        nodes, start, n = np.unique(node[order], return_index=True, return_counts=True)
        fullest = np.argsort(-n, kind="stable")
        self.nodes, rank = nodes[fullest], np.argsort(fullest)
        self.having = np.cumsum(np.bincount(-(-n // BLOCK))[::-1])[-2::-1]  # nodes with a first block, a second one...
        begin = np.cumsum(self.having) - self.having
        self.node_of = np.arange(self.having.sum()) - np.repeat(begin, self.having)
        place = np.arange(len(token)) - np.repeat(start, n)
        self.row = np.empty(len(token), np.int64)
        self.row[order] = (begin[place // BLOCK] + np.repeat(rank, n)) * BLOCK + place % BLOCK
        self.tokens = np.full((len(self.node_of), BLOCK), -1)
        self.tokens.ravel()[self.row] = token

    def per_node(self, values: np.ndarray) -> np.ndarray:
        """Sum the blocks' values for each node, in place."""
        at = self.having[0]
        for n in self.having[1:]:
            values[:n] += values[at:at + n]
            at += n
        return values[:self.having[0]]


def _log_share(scores: np.ndarray, row: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural-log probability of the chosen column in the given rows."""
    scores -= scores.max(axis=1, keepdims=True)
    mine = scores[row, chosen]
    return mine - np.log(np.exp(scores, out=scores).sum(axis=1))[row]


def _errors(context: np.ndarray, vectors: np.ndarray, share: np.ndarray, node_of: np.ndarray,
            row: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the blocks' scores and of each choice's context.

    A score's gradient is how likely its slot is to be data, less what the data chose.
    """
    # Log-odds that a token comes from the noise and not from the data.
    noise, against = NOISE * share, -vectors
    against[..., SIZE] += np.log(noise + TINY)
    against = against[node_of]
    error = context @ against.transpose(0, 2, 1)
    with np.errstate(over="ignore"):
        np.exp(error, out=error)
    error += 1
    np.divide(noise[node_of][:, None], error, out=error)
    at = row // error.shape[1], row % error.shape[1], chosen
    error[at] += error[at] / noise[node_of[at[0]], chosen] - 1
    return error, -(error @ against).reshape(-1, SIZE + 2)[row]


def _descend(vectors: np.ndarray, grads: np.ndarray) -> None:
    """Move each vector against its gradient, by less the more it has moved before."""
    moved = np.einsum("...i,...i->...", grads, grads) / (SIZE + 1)
    grads *= (-RATE / np.sqrt(vectors[..., -1] + moved + 1e-6))[..., None]
    grads[..., -1] = moved
    vectors += grads


def _sequences(column: pa.Array, most: int = 500_000) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of whole texts: the first one's place, sizes, units, and the units before each one."""
    texts = [np.frombuffer(x.as_buffer(), "<i4") for x in column]
    run = np.cumsum([len(t) for t in texts]) // most
    for r in np.unique(run):
        at = np.flatnonzero(run == r)
        sizes = np.array([len(texts[i]) for i in at])
        units = np.concatenate([texts[i] for i in at])
        place = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        before = np.zeros((len(units), CONTEXT), np.int32)  # unit 0, the end token, stands before a text
        for i in range(CONTEXT):
            before[i + 1:, i] = units[:max(len(units) - i - 1, 0)]
            before[place <= i, i] = 0
        yield at[0], sizes, units, before


def train(texts: DataFrame, model: Model) -> Model:
    """Learn from ``texts(row_id, units)``, all of them equally often."""
    total = int(model.counts.sum())
    rounds = PARTS * int(np.clip(-(-ENOUGH // max(total, 1)), 1, 8)) if total else 0
    rows_of_part = 4_096
    # Every task sends all vectors, so it gets texts enough to be worth it, but no core stays idle.
    cores = texts.sparkSession.sparkContext.defaultParallelism
    tasks = cores * max(1, -(-total // (PARTS * TASK_TOKENS * cores)))

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        out = sum(np.frombuffer(x.as_buffer(), np.float32).astype(np.float64) for x in rows["sums"])
        return pa.table({"part": [key[0].as_py()],
                         "sums": pa.array([out.astype(np.float32).tobytes()], pa.binary())})

    schema = "part long, sums binary"
    for step in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model.table)

        def run(batches):
            mine = Model(model_first, model_counts, shared.value)
            seen = np.zeros(model_first[-1], np.int64)
            for batch in batches:
                for _, _, units, before in _sequences(batch.column("units")):
                    seen += np.bincount(units, minlength=len(seen))
                    for at in range(0, len(units), STEP):
                        mine.learn(before[at:at + STEP], units[at:at + STEP])
            if seen.any():
                weight = np.concatenate([seen, *mine.by_row(seen), np.full(CONTEXT, seen.sum())]) + 1e-3
                sums = np.column_stack([mine.table * weight[:, None], weight]).astype(np.float32)
                parts = [sums[i:i + rows_of_part].tobytes() for i in range(0, len(sums), rows_of_part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())], ["part", "sums"])

        model_first, model_counts = model.first, model.counts
        # Sum in two steps, so that no task gets a part from every task of a large corpus.
        found = store(texts.filter(F.pmod(F.xxhash64("row_id"), F.lit(PARTS)) == step % PARTS)
                      .select("units").coalesce(tasks).mapInArrow(run, schema)
                      .withColumn("some", F.shiftright(F.spark_partition_id(), 4))
                      .groupBy("part", "some").applyInArrow(add, schema)
                      .groupBy("part").applyInArrow(add, schema), "vectors").collect()
        if found:
            sums = np.frombuffer(b"".join(r["sums"] for r in sorted(found)), np.float32).reshape(-1, SIZE + 3)
            model = Model(model.first, model.counts, sums[:, :-1] / sums[:, -1:])
        shared.unpersist()
    return model


def score(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)``, learning from those where ``learn_from`` holds.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under word frequencies alone) and score (under
    the model). A null text is an empty one, which is its end token. Repeated
    rows are scored each; without training tokens all words are unknown.
    """
    words = count_words(docs.filter(learn_from))
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # At most 2^16 endings of two bytes.
    endings = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    endings = sorted(((-r["n"], bytes(r["ending"]), r["words"]) for r in endings))
    common = {e: i for i, e in enumerate([e for _, e, _ in endings if e != END][:CLASSES - SHARED - 1], 1)}
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    own = [w for w, n in frequent.items() if n >= OFTEN and w != END][:OWN_WORDS]
    own.sort(key=lambda w: class_of(ending(w), common))
    own_class = np.array([class_of(ending(w), common) for w in own], np.int64)
    first = np.searchsorted(own_class, np.arange(CLASSES + 1)) + np.arange(CLASSES + 1)
    unit = dict(zip(own, (np.arange(len(own)) + own_class + 1).tolist()))
    # The rare words of a class: their tokens, their number and one place for unknown words.
    rare_tokens, rare_words = np.zeros(CLASSES, np.int64), np.ones(CLASSES, np.int64)
    for n, end, many in endings:
        rare_tokens[class_of(end, common)] -= n
        rare_words[class_of(end, common)] += many
    counts = np.zeros(first[-1], np.int64)
    for word, c in zip(own, own_class):
        counts[unit[word]] = frequent[word]
        rare_tokens[c] -= frequent[word]
        rare_words[c] -= 1
    counts[first[:-1]] = rare_tokens
    mass = np.log10(rare_tokens + 0.5 * rare_words)
    base = np.log10(total + 0.5 * (distinct + 1))
    # Unit of each place, and the log10 shares of its word in all and in its unit. A rare word's count is added later.
    places = Places(list(frequent), common)
    class_at = np.array([class_of(ending(w), common) for w in frequent] + list(range(CLASSES)))
    share = np.append(np.log10(np.array(list(frequent.values()), np.int64) + 0.5), np.zeros(CLASSES))
    unit_at = np.array([unit.get(w, -1) for w in frequent] + [-1] * CLASSES)
    inside_at = np.where(unit_at < 0, share - mass[class_at], 0)
    unit_at = np.where(unit_at < 0, first[class_at], unit_at).astype("<i4")
    driver = docs.sparkSession.sparkContext
    shared = driver.broadcast((places, unit_at, share - base, inside_at))

    def encode(batches):
        places, unit_at, alone_at, inside_at = shared.value
        for batch in batches:
            kept = [batch.column(c) for c in ("doc_id", "row_id", "learn")]
            for at, texts in slices(batch.column("text").to_pylist()):
                split = [tokens(t) for t in texts]
                sizes = np.array([len(w) for w in split])
                flat = list(chain.from_iterable(split))
                place = np.fromiter(map(places.__getitem__, flat), np.int64, len(flat))
                starts = np.cumsum(sizes) - sizes
                known, alone, inside = (np.add.reduceat(x, starts) for x in (
                    (place < places.size).astype(np.int64), alone_at[place], inside_at[place]))
                units = unit_at[place]
                coded = [units[a:a + n].tobytes() for a, n in zip(starts, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*(k.slice(at, len(texts)) for k in kept), pa.nulls(len(texts), pa.binary()),
                     pa.array(coded, pa.binary()), pa.array(sizes), pa.array(known),
                     pa.array(alone), pa.array(inside)], names)
                # Rare words wait for their counts.
                rest = np.flatnonzero(place >= places.size)
                if len(rest):
                    owner = pa.array(np.repeat(np.arange(len(texts)), sizes)[rest] + at)
                    yield pa.RecordBatch.from_arrays(
                        [*(k.take(owner) for k in kept), pa.array([flat[i] for i in rest], pa.binary()),
                         *(pa.nulls(len(rest), t) for t in (
                             pa.binary(), pa.int64(), pa.int64(), pa.float64(), pa.float64()))], names)

    names = ["doc_id", "row_id", "learn", "word", "units", "n_tokens", "n_known", "base_score", "score"]
    rows = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row_id"),
                       F.coalesce(learn_from, F.lit(False)).alias("learn"), "text")
    sums = "n_tokens long, n_known long, base_score double, score double"
    coded = store(rows.mapInArrow(
        encode, f"doc_id long, row_id long, learn boolean, word binary, units binary, {sums}"), "coded-texts")
    whole = coded.filter("word is null")
    model = train(whole.filter("learn").select("row_id", "units"), Model(first, counts))
    learned = driver.broadcast(model.table)

    def run(batches):
        mine = Model(first, counts, learned.value)
        for batch in batches:
            found = []
            for _, sizes, units, before in _sequences(batch.column("units")):
                each = np.concatenate([mine.log_probability(before[at:at + 8 * STEP], units[at:at + 8 * STEP])
                                       for at in range(0, len(units), 8 * STEP)])
                found.append(np.add.reduceat(each, np.cumsum(sizes) - sizes))
            if found:
                inside = batch.column("score").to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept[:-1]),
                     pa.array(inside + np.concatenate(found) / np.log(10))], kept)

    kept = ["doc_id", "row_id", *names[5:]]
    scored = whole.select(*kept, "units").mapInArrow(run, f"doc_id long, row_id long, {sums}")
    own_share = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rare = (coded.filter("word is not null").select("doc_id", "row_id", "word")
            .join(words.select("word", "n"), "word", "left")
            .select("doc_id", "row_id", F.lit(0).cast("long").alias("n_tokens"),
                    F.col("n").isNotNull().cast("long").alias("n_known"),
                    own_share.alias("base_score"), own_share.alias("score")))
    return (scored.unionByName(rare)
            .groupBy("row_id", "doc_id").agg(*[F.sum(c).alias(c) for c in kept[2:]])
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    "base_score", "score"))
