"""Scoring texts by a hashed maximum-entropy language model, and by plain word frequencies.

Words are told apart by 64-bit hashes and counted over the whole corpus. Each word belongs to a class, by its last
two letters, and the most frequent words of a class have places of their own in it. The model gives the
probability of a word as that of its class, times that of its place in the class, times its share of all
words that have no place. The first two are softmaxes over the two words before: each of them, and the pair, adds
a row of weights, found by its hash.

Training is distributed: each task makes gradient steps over its own texts, Spark averages what the tasks
changed, and the next round starts from there, with other texts. Every training text is used once. Only the
most frequent words are sent to the tasks; the counts of all others come by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.spans import Buffer, buffers, mix
from patronage.llm.tables import read_table, stored

#: Classes, places in each class, and rows of weights for either softmax. CLASSES is a power of two.
CLASSES, PLACES, ROWS = 32, 32, 1 << 15
#: At most so many words are sent to every task.
FREQUENT = 1 << 17
ROUNDS = 2
#: A task trains on about so many words, or on fewer while there are idle cores.
TASK_WORDS = 10_000_000
STEP_WORDS, STEP, STEP_START = 4096, 0.3, 1.0
#: Outcomes drawn for each word in training, from lists of so many.
DRAWN, NOISE = 3, 1 << 12
SLICES = 16

_END, _START = np.uint64(0x5EED0FE27D000000), np.uint64(0x57A27)
_CLASS = np.uint64(CLASSES - 1)


def tokens(texts: Buffer) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text, each as a hash whose lowest bits are its class, and an end; also each text's bounds."""
    starts, ends, cuts = texts.words()
    hashes = texts.hasher()(starts, ends)
    # A-Z as small letters; a word of one letter has no letter before.
    letters = texts.bytes | ((texts.bytes - np.uint8(65) < 26) * np.uint8(32))
    last = letters[ends - 1] * np.uint64(257) + np.where(ends - starts > 1, letters[ends - 2], 0).astype(np.uint64)
    words = (hashes & ~_CLASS) | (mix(last) & _CLASS)
    return np.insert(words, cuts[1:], _END), cuts + np.arange(len(cuts))


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``docs`` (text): (word, n)."""
    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        words, counts = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(words)
        first = np.flatnonzero(np.append(True, np.diff(words[order]) != 0))
        return words[order][first], np.add.reduceat(counts[order], first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, texts in buffers(batch):
                parts.append(np.unique(tokens(texts)[0], return_counts=True))
                size += len(parts[-1][0])
                if size > 1 << 21:
                    parts = [merged(parts)]
                    size = len(parts[0][0])
                    if size > 1 << 20:
                        yield pa.record_batch({"word": parts[0][0].view(np.int64), "n": parts[0][1]})
                        parts, size = [], 0
        if parts:
            words, counts = merged(parts)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class WordModel:
    """Word counts, of the frequent words and in total, and the weights of both softmaxes."""

    words: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    weights: list[np.ndarray] = field(default_factory=lambda: [np.zeros((ROWS, CLASSES), np.float32), np.zeros((ROWS, PLACES), np.float32)])

    def __post_init__(self) -> None:
        own = (self.words & _CLASS).astype(np.int64)
        order = np.lexsort((self.words, -self.counts, own))
        rank = np.arange(len(own)) - np.searchsorted(own[order], own[order])
        self.places = np.zeros(len(own), np.int64)
        self.places[order] = np.where(rank < PLACES - 1, rank + 1, 0)
        # Every word counts half a time more than it occurs, and so does one word that never did.
        mass = np.full((CLASSES, PLACES), 0.0)
        placed = self.places > 0
        mass[own[placed], self.places[placed]] = self.counts[placed] + 0.5
        whole = self.totals + 0.5 * (self.kinds + 1)
        mass[:, 0] = whole - mass.sum(1)
        self.unplaced = np.log10(mass[:, 0])
        with np.errstate(divide="ignore"):
            self.priors = np.log(whole / whole.sum()).astype(np.float32)[None], np.log(mass / whole[:, None]).astype(np.float32)

    @property
    def base_total(self) -> float:
        return float(np.log10(self.totals.sum() + 0.5 * (self.kinds.sum() + 1)))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is among the frequent ones, and whether it is."""
        if not len(self.words):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return at, self.words[at] == words

    def events(self, words: np.ndarray, cuts: np.ndarray, at: np.ndarray, known: np.ndarray) -> list[tuple[np.ndarray, ...]]:
        """For either softmax the offsets' row, the three rows of weights and the outcome of every word."""
        kind = (words & _CLASS).astype(np.int64)
        place = np.where(known, self.places[at] if len(self.places) else 0, 0)
        # A rare word tells what its class does.
        told = mix(np.where(known, words, words & _CLASS))
        before, earlier = np.append(_START, told[:-1]), np.append([_START, _START], told[:-2])[:len(told)]
        first = cuts[:-1]
        before[first] = earlier[first] = _START
        earlier[first[np.diff(cuts) > 1] + 1] = _START
        rows = before, mix(earlier + np.uint64(1)), mix(before * np.uint64(3) + earlier)
        own = mix(kind.astype(np.uint64) + np.uint64(77))
        place_of = lambda x: (x >> np.uint64(40)).astype(np.int64) & (ROWS - 1)
        return [(np.zeros(len(kind), np.int64), *map(place_of, rows), kind), (kind, *(place_of(mix(x ^ own)) for x in rows), place)]

    def log_chances(self, level: int, event: tuple[np.ndarray, ...]) -> np.ndarray:
        """The log10 probability of every outcome."""
        own, a, b, c, outcome = event
        weights, prior = self.weights[level], self.priors[level]
        out = weights.take(a, 0)
        out += weights.take(b, 0)
        out += weights.take(c, 0)
        out += prior.take(own, 0)
        chosen = out[np.arange(len(out)), outcome]
        np.exp(out, out=out)
        return (chosen - np.log(out @ np.ones(out.shape[1], np.float32))) / np.log(10)

    def noise(self, level: int) -> np.ndarray:
        """For each row of the offsets a long list of outcomes, as frequent as they are likely."""
        shares = np.cumsum(np.exp(self.priors[level].astype(np.float64)), axis=1)
        return np.stack([np.searchsorted(x / x[-1], (np.arange(NOISE) + 0.5) / NOISE) for x in shares])

    def train(self, level: int, event: tuple[np.ndarray, ...], drawn: np.ndarray, squares: np.ndarray) -> None:
        """One gradient step towards telling the outcomes from ``drawn`` ones, scaled by the ``squares`` of each row's slopes so far."""
        weights = self.weights[level].reshape(-1)
        rows = np.stack(event[1:4])
        places = rows[:, None] * self.weights[level].shape[1] + np.vstack([event[-1], drawn])
        slopes = 1 / (1 + len(drawn) * np.exp(-weights.take(places).sum(0)))
        slopes[0] -= 1
        squares += np.bincount(rows.ravel(), np.tile((slopes * slopes).sum(0), 3), ROWS)
        np.subtract.at(weights, places.ravel(), (slopes * (STEP / np.sqrt(squares.take(rows) + STEP_START))[:, None]).ravel().astype(np.float32))


def _train_round(docs: DataFrame, model: WordModel) -> None:
    """Let every task go on from the model over its texts, and take the mean of what they changed, by use."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = WordModel(model.words, model.counts, model.totals, model.kinds, [x.copy() for x in model.weights])
        squares, seen = [np.zeros(ROWS) for _ in own.weights], [np.zeros(ROWS, np.int64) for _ in own.weights]
        noise, random = [own.noise(level) for level in range(2)], np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            for _, texts in buffers(batch):
                words, cuts = tokens(texts)
                events = own.events(words, cuts, *own.find(words))
                for level, event in enumerate(events):
                    seen[level] += np.bincount(np.concatenate(event[1:4]), minlength=ROWS)
                    for i in range(0, len(words), STEP_WORDS):
                        some = tuple(x[i:i + STEP_WORDS] for x in event)
                        drawn = noise[level][some[0], random.integers(NOISE, size=(DRAWN, len(some[0])))]
                        own.train(level, some, drawn, squares[level])
        for level in range(2):
            used = np.flatnonzero(seen[level])
            changes = (own.weights[level] - model.weights[level])[used] * seen[level][used, None]
            for k in range(SLICES):
                some = used % SLICES == k
                yield pa.record_batch({"slice": pa.array([level * SLICES + k], pa.int32()), "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                       "rows": [used[some].astype(np.int32).tobytes()], "seen": [seen[level][used[some]].tobytes()],
                                       "changes": [changes[some].astype(np.float32).tobytes()]})

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for i, k in enumerate(batch["slice"].to_pylist()):
                rows, seen, changes = (np.frombuffer(batch[x][i].as_buffer(), kind) for x, kind in (
                    ("rows", np.int32), ("seen", np.int64), ("changes", np.float32)))
                total, uses = totals.setdefault(k, (np.zeros((ROWS // SLICES, model.weights[k // SLICES].shape[1])), np.zeros(ROWS // SLICES)))
                total[rows // SLICES] += changes.reshape(len(rows), total.shape[1])
                uses[rows // SLICES] += seen
        for k, (total, uses) in totals.items():
            yield pa.record_batch({"slice": pa.array([k], pa.int32()), "changes": [(total / np.maximum(uses, 1)[:, None]).astype(np.float32).tobytes()]})

    parts = docs.select("text").mapInArrow(run, "slice int, task int, rows binary, seen binary, changes binary")
    for x in parts.repartition("slice").sortWithinPartitions("slice", "task").mapInArrow(mean, "slice int, changes binary").collect():
        weights = model.weights[x.slice // SLICES]
        own = weights[x.slice % SLICES::SLICES] + np.frombuffer(x.changes, np.float32).reshape(-1, weights.shape[1])
        # Three of them add up to what an exponential of 32 bits can hold.
        weights[x.slice % SLICES::SLICES] = np.clip(own, -20, 20)


def fit_word_model(docs: DataFrame, counts: DataFrame, rounds: int = ROUNDS) -> WordModel:
    """Train on all of ``docs`` (doc_id, text), given their ``counts`` as ``count_words`` makes them."""
    level = F.floor(F.log2("n") * 8)
    sizes = dict(map(tuple, counts.groupBy(level).count().collect()))
    least, words = max(sizes, default=0) + 1, 0
    while least - 1 in range(max(sizes, default=-1) + 1) and words + sizes.get(least - 1, 0) <= FREQUENT:
        least -= 1
        words += sizes.get(least, 0)
    frequent = counts.filter(level >= least).toArrow()
    own = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(own)
    totals = np.zeros((2, CLASSES), np.int64)
    for kind, n, different in counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1)).agg(F.sum("n"), F.count("*")).collect():
        totals[:, kind] = n, different
    model = WordModel(own[order], frequent["n"].to_numpy()[order], *totals)
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, int(totals[0].sum()) // TASK_WORDS)
    for k in range(rounds if totals[0].sum() else 0):
        _train_round(docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k).coalesce(tasks), model)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, model: WordModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_tokens (words and an end), n_known (those in the ``counts``),
    base_score and score: the log10 probability of the text by word frequencies and by the model. A null text is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(model.counts + 0.5)
        for batch in batches:
            for rows, texts in buffers(batch):
                words, cuts = tokens(texts)
                at, known = model.find(words)
                base = np.where(known, logs[at] if len(logs) else 0, 0)
                events = model.events(words, cuts, at, known)
                kind, place = events[0][-1], events[1][-1]
                score = np.where(place == 0, base - model.unplaced[kind], 0)
                for i in range(0, len(words), 4 * STEP_WORDS):
                    for level, event in enumerate(events):
                        some = tuple(x[i:i + 4 * STEP_WORDS] for x in event)
                        score[i:i + len(some[0])] += model.log_chances(level, some)
                rest = np.append(0, np.cumsum(~known))[cuts].astype(np.int32)
                first = cuts[:-1]
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "n_tokens": np.diff(cuts), "known": np.add.reduceat(known.astype(np.int64), first),
                    "base": np.add.reduceat(base, first), "model": np.add.reduceat(score, first),
                    "rest": pa.ListArray.from_arrays(rest, words[~known].view(np.int64))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, known long, base double, model double, rest array<long>").withColumn(
        "row", F.monotonically_increasing_id()), "text-scores")
    rare = scored.select("row", F.explode("rest").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.drop("rest").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + logs - F.col("n_tokens") * model.base_total).alias("base_score"), (F.col("model") + logs).alias("score"))


def held_out() -> Column:
    """The fifth of the documents that the model never learns from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """The log10 probability of every document, by a model of those outside the held-out fifth."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    training = docs.filter(~held_out())
    counts = stored(count_words(training), "word-counts")
    model = fit_word_model(training, counts)
    return score_texts(docs, counts, model).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(int(model.totals.sum())).alias("train_tokens"), "base_score", "score")
