"""A quality classifier: random-indexing word vectors, pooled, and a small calibrated network.

Every word has a fixed sparse random vector. A word's meaning is the sum of the vectors around it in
all texts, labelled or not, and a document is the mean of its words. Each word counts twice: as it is written
and by its shape (kinds of its first two characters, its last one, and whether it repeats the word before),
so that words never seen before still tell something. A network of two layers scores the mean; a temperature fitted on rows kept back
from training turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.spans import Buffer, buffers, in_buffers
from patronage.llm.tables import read_table, stored

#: At most so many labelled documents train the model.
TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3
WIDTH = 48
WORDS = 1 << 14
HIDDEN = 32

#: Kind of each byte: blank, mark, digit, small, capital, other letter.
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 2 if 48 <= b < 58 else 3 if 97 <= b < 123 else 4 if 65 <= b < 91
                  else 5 if b >= 128 else 1 for b in range(256)], np.int32)
TERMS = WORDS + 2 * 36 * 256
#: The table of word vectors is summed up in so many slices, and each first in so many parts.
SLICES, PARTS = 16, 64
#: Words are looked up in pieces of so many, as each has an array of numbers.
PIECE = 1 << 14


def terms(texts: Buffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The number of each word and of its shape, and each text's bounds in them."""
    starts, ends, cuts = texts.words()
    hashes = texts.hasher()(starts, ends)
    word = (hashes % np.uint64(WORDS)).astype(np.int32)
    kinds = _KIND[texts.bytes]
    again = np.append(False, hashes[1:] == hashes[:-1])[:len(hashes)]
    shape = ((again * 6 + kinds[starts]) * 6 + kinds[starts + 1]) * 256 + texts.bytes[ends - 1]
    return word, WORDS + shape, cuts


def add_contexts(texts: Buffer, random: np.ndarray, out: np.ndarray) -> None:
    """Add to every term the random vectors of the two words on either side of it."""
    word, shape, _ = terms(texts)
    word, shape = (np.pad(x, 2, constant_values=TERMS) for x in (word, shape))
    for a in range(2, len(word) - 2, PIECE):
        b = min(a + PIECE, len(word) - 2)
        own = random[word[a - 2:b + 2]] + random[shape[a - 2:b + 2]]
        around = own[:-4] + own[1:-3] + own[3:-1] + own[4:]
        for term in (word[a:b], shape[a:b]):
            order = np.argsort(term, kind="stable")
            first = np.flatnonzero(np.diff(term[order], prepend=-1))
            out[term[order][first]] += np.add.reduceat(around[order], first).astype(np.int64)


def pooled(texts: Buffer, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each text's words; zeros without words."""
    word, shape, cuts = terms(texts)
    out = np.zeros((texts.n, WIDTH), np.float32)
    full = np.flatnonzero(np.diff(cuts))
    for a in range(0, len(word), PIECE):
        # The texts with words in this piece, the first of which may have begun earlier.
        some = full[np.searchsorted(cuts[full + 1], a, "right"):np.searchsorted(cuts[full], a + PIECE)]
        out[some] += np.add.reduceat(vectors[word[a:a + PIECE]] + vectors[shape[a:a + PIECE]], np.maximum(cuts[some] - a, 0))
    out[full] /= np.diff(cuts)[full, None]
    return out


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every term, of length 1, from its contexts in all of ``docs`` (text)."""
    random = np.random.default_rng(11).choice(np.array([-1, 0, 1], np.float32), (TERMS, WIDTH), p=[0.1, 0.8, 0.1])
    random = np.append(random, np.zeros((1, WIDTH), np.float32), axis=0)

    def parts(total: np.ndarray, group: int, slices: Iterable[int]) -> Iterator[pa.RecordBatch]:
        # Only the terms that occur, in slices that are added up apart from each other.
        for k in slices:
            own = total[k::SLICES]
            rows = np.flatnonzero(own.any(1)).astype(np.int32)
            if len(rows):
                yield pa.record_batch({"slice": pa.array([k], pa.int32()), "part": pa.array([group], pa.int32()), "rows": [rows.tobytes()],
                                       "sums": [own[rows].tobytes()]})

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums of whole numbers, so their order does not matter.
        total = np.zeros((TERMS, WIDTH), np.int64)
        for batch in batches:
            for _, texts in buffers(batch):
                add_contexts(texts, random, total)
        yield from parts(total, TaskContext.get().partitionId() % PARTS, range(SLICES))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros((TERMS, WIDTH), np.int64), set()
        for batch in batches:
            for k, rows, sums in zip(batch["slice"].to_pylist(), batch["rows"], batch["sums"], strict=True):
                seen.add(k)
                total[k::SLICES][np.frombuffer(rows.as_buffer(), np.int32)] += np.frombuffer(sums.as_buffer(), np.int64).reshape(-1, WIDTH)
        yield from parts(total, 0, sorted(seen))

    columns = "slice int, part int, rows binary, sums binary"
    sums = docs.select("text").mapInArrow(contexts, columns)
    for keys in (("slice", "part"), ("slice",)):
        sums = sums.repartition(*keys).mapInArrow(added, columns)
    vectors = np.zeros((TERMS, WIDTH))
    for x in sums.collect():
        vectors[x.slice::SLICES][np.frombuffer(x.rows, np.int32)] = np.frombuffer(x.sums, np.int64).reshape(-1, WIDTH)
    return (vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-6)).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def logits(self, means: np.ndarray) -> np.ndarray:
        centre, scale, w1, b1, w2, b2 = self.layers
        return np.tanh((means - centre) / scale @ w1 + b1) @ w2 + b2

    def scores(self, texts: Buffer) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled(texts, self.vectors)) / self.temperature, -50, 50)))


def _train(means: np.ndarray, labels: np.ndarray, steps: int = 3000, batch: int = 256) -> tuple[np.ndarray, ...]:
    """The two layers, by Adam on the cross entropy."""
    random = np.random.default_rng(7)
    centre, scale = means.mean(0), means.std(0) + 1e-6
    x = (means - centre) / scale
    weights = [random.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        at = random.integers(len(x), size=batch)
        hidden = np.tanh(x[at] @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-(hidden @ weights[2] + weights[3]))) - labels[at]) / batch
        back = error[:, None] * weights[2] * (1 - hidden**2)
        slopes = [x[at].T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return (centre, scale, *weights)


def _temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least cross entropy on rows that trained nothing."""
    tried = np.geomspace(0.25, 8, 61)
    losses = [np.logaddexp(0, -np.where(labels == 1, 1, -1) * logits / t).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Train on ``docs`` (doc_id, text) with ``labels`` (doc_id, quality: 1 good, 0 bad; others are
    left out). Of more than ``documents`` labelled rows, those of lowest hash are taken; the word vectors
    come from all of ``docs``. Without labels of both kinds every text gets the share of good ones, or one half."""
    chosen = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(documents)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "quality-sample").coalesce(8)
    vectors = word_vectors(docs)

    def means(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in buffers(batch):
                own = pa.FixedSizeListArray.from_arrays(pa.array(pooled(texts, vectors).ravel()), WIDTH)
                yield pa.record_batch({"doc_id": rows["doc_id"], "quality": rows["quality"].cast(pa.int32()),
                                       "means": own.cast(pa.list_(pa.float32()))})

    kind = sample.schema["doc_id"].dataType.simpleString()
    rows = sample.mapInArrow(means, f"doc_id {kind}, quality int, means array<float>").toPandas().sort_values(
        "doc_id", kind="stable")
    y = rows["quality"].to_numpy(np.float64)
    if len(set(y)) < 2:
        share = min(max(float(y.mean()) if len(y) else 0.5, 1e-6), 1 - 1e-6)
        nothing = np.zeros(WIDTH)
        return QualityModel(vectors, (nothing, nothing + 1, np.zeros((WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                                      np.array([np.log(share / (1 - share))])))
    x = np.stack(rows["means"].to_numpy()).astype(np.float64)
    back = np.random.default_rng(3).random(len(x)) < 0.15
    model = QualityModel(vectors, _train(x[~back], y[~back]))
    if back.any():
        model.temperature = _temperature(model.logits(x[back]), y[back])
    return model


def quality_score(model: QualityModel, text: str | Column = "text") -> Column:
    """The probability that a text is good; null and empty texts are scored as texts without words."""
    def run(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(Buffer(x)) for x in in_buffers(column))]), pa.float64())

    return F.arrow_udf(run, "double", F.ArrowUDFType.SCALAR)(text)


def held_out() -> Column:
    """The fifth of the documents whose labels never train a model, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, by a model of the labels outside the held-out fifth."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    labels = read_table(spark, base, "labels", "doc_id", "quality")
    model = fit_quality_model(docs, labels.filter(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
