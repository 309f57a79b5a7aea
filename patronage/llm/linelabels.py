"""Quality rules over labelled lines: a linear-chain conditional random field and plain counts.

Each line is content or boilerplate. The field weighs how a line looks (its marks, capitals, digits,
length, repetition) and which kind follows which; Viterbi decoding finds the best labels of a whole
document, and the share of its characters in content lines decides whether it stays. Documents that
fail the plain counts, too short or repeating themselves, go in any case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.quality import held_out
from patronage.llm.spans import Buffer, buffers, in_buffers, mix, word_windows
from patronage.llm.tables import read_table

#: At most so many labelled documents, of at most so many lines, train the field.
TRAINING_DOCUMENTS, TRAINING_LINES = 5_000, 200
CONTENT_SHARE = 0.5
MIN_WORDS = 10
REPEATED_PERCENT = 20
WINDOW = 5

_AS_IS = np.arange(256, dtype=np.uint8)
_BYTES = {
    "symbol": b"#*$%&|<>",
    "mark": bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"),
    "capital": bytes(range(65, 91)),
    "digit": b"0123456789",
}
_IS = {name: np.isin(_AS_IS, np.frombuffer(own, np.uint8)) for name, own in _BYTES.items()}
_BLANK = np.isin(_AS_IS, np.frombuffer(b" \t\n\v\f\r", np.uint8))
#: Upper limits of the levels of each property of a line.
LEVELS = {"mark": (0.005, 0.03, 0.08, 0.2), "capital": (0.005, 0.05, 0.15, 0.5), "digit": (0.005, 0.05, 0.3),
          "words": (0.5, 2.5, 5.5, 12.5), "word_length": (2.5, 4, 6, 9), "repeated": (0.5,)}
FEATURES = sum(len(x) + 1 for x in LEVELS.values())


class Lines:
    """The lines of a buffer of texts, what each looks like, and the counts of each text."""

    def __init__(self, texts: Buffer):
        ends = np.flatnonzero(texts.bytes == 10)
        starts = np.append(0, ends[:-1] + 1)
        after = np.searchsorted(ends, texts.ends) + 1
        #: Each text's bounds in the lines.
        self.cuts = np.append(0, after)
        text = np.repeat(np.arange(texts.n), np.diff(self.cuts))

        def count(flags: np.ndarray) -> np.ndarray:
            return np.append(0, np.cumsum(flags, dtype=np.int64))

        hashes = texts.hasher(_AS_IS)
        first, last, words = texts.words()
        in_line = np.searchsorted(first, np.append(starts, len(texts.bytes)))
        letters = count((~_BLANK & ((_AS_IS & 0xC0) != 0x80))[texts.bytes])
        self.characters = letters[ends] - letters[starts]
        n_words = np.diff(in_line)

        # A line is repeated if an earlier one of its text has the same bytes.
        key = mix(hashes(starts, ends) + text.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        _, earliest, same = np.unique(key, return_index=True, return_inverse=True)
        repeated = (earliest[same] != np.arange(len(key))) & (n_words > 0)

        size = np.maximum(self.characters, 1)
        values = {name: (count(_IS[name][texts.bytes])[ends] - count(_IS[name][texts.bytes])[starts]) / size
                  for name in ("mark", "capital", "digit")}
        values |= {"words": n_words, "word_length": self.characters / np.maximum(n_words, 1), "repeated": repeated}
        base, columns = 0, []
        for name, limits in LEVELS.items():
            columns.append(base + np.searchsorted(limits, values[name]))
            base += len(limits) + 1
        #: The number of each line's level of each property.
        self.features = np.stack(columns, 1)

        def per_text(sums: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.diff(sums[bounds])

        windows, own = word_windows(hashes(first, last), words, WINDOW)
        key = mix(windows + own.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        # Where each window begins, in words.
        begins = np.arange(len(key)) + (words[own] - np.searchsorted(own, np.arange(texts.n))[own])
        twice = begins[times[which] > 1]
        covered = np.zeros(len(first) + WINDOW + 1, np.int64)
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + WINDOW, -1)
        symbols = count(_IS["symbol"][texts.bytes])
        self.counts = {
            "n_words": np.diff(words), "word_chars": per_text(count(self.characters), self.cuts),
            "n_symbols": symbols[texts.ends] - symbols[texts.starts],
            "n_dup_lines": per_text(count(repeated), self.cuts),
            "n_repeat_words": per_text(count(np.cumsum(covered)[:len(first)] > 0), words)}


def _by_place(cuts: np.ndarray) -> Iterator[np.ndarray]:
    """The first lines of all texts, then the second lines, and so on, as numbers of lines; texts with
    more lines come first, so that each array continues the beginning of the one before."""
    sizes = np.diff(cuts)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = cuts[:-1][order], -sizes[order]
    for k in range(-sizes[0] if len(sizes) else 0):
        yield starts[:np.searchsorted(sizes, -k)] + k


class LineField:
    """A conditional random field over two kinds of lines, 0 boilerplate and 1 content."""

    def __init__(self) -> None:
        self.weights = np.zeros((FEATURES, 2))
        self.steps = np.zeros((2, 2))

    def labels(self, features: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The most likely labels of all lines, by Viterbi decoding of each text."""
        score = self.weights[features].sum(1)
        came = np.zeros((len(score), 2), np.int8)
        places = list(_by_place(cuts))
        for before, at in zip(places, places[1:]):
            ways = score[before[:len(at)]][:, :, None] + self.steps
            came[at] = ways.argmax(1)
            score[at] += ways.max(1)
        out = score.argmax(1)
        for before, at in zip(places[-2::-1], places[:0:-1]):
            out[before[:len(at)]] = came[at, out[at]]
        return out

    def fit(self, features: np.ndarray, cuts: np.ndarray, truth: np.ndarray, rounds: int = 150) -> None:
        """Ascend the likelihood of the true labels by its exact slope, from forward and backward sums."""
        places = list(_by_place(cuts))
        seen, pairs = np.zeros((FEATURES, 2)), np.zeros((2, 2))
        np.add.at(seen, (features, truth[:, None]), 1)
        for before, at in zip(places, places[1:]):
            np.add.at(pairs, (truth[before[:len(at)]], truth[at]), 1)
        speed = [np.zeros_like(self.weights), np.zeros_like(self.steps)]
        for _ in range(rounds):
            own = self.weights[features].sum(1)
            ahead, back = own.copy(), np.zeros_like(own)
            for before, at in zip(places, places[1:]):
                ahead[at] += np.logaddexp.reduce(ahead[before[:len(at)]][:, :, None] + self.steps, axis=1)
            for before, at in zip(places[-2::-1], places[:0:-1]):
                back[before[:len(at)]] = np.logaddexp.reduce(self.steps + (own + back)[at][:, None, :], axis=2)
            total = np.logaddexp.reduce(ahead + back, axis=1)
            chance = np.exp(ahead + back - total[:, None])
            expected, expected_pairs = np.zeros((FEATURES, 2)), np.zeros((2, 2))
            for k in (0, 1):
                expected[:, k] = sum(np.bincount(column, chance[:, k], FEATURES) for column in features.T)
            for before, at in zip(places, places[1:]):
                ways = ahead[before[:len(at)]][:, :, None] + self.steps + (own + back)[at][:, None, :]
                expected_pairs += np.exp(ways - total[at][:, None, None]).sum(0)
            for i, (values, slope) in enumerate(((self.weights, seen - expected), (self.steps, pairs - expected_pairs))):
                speed[i] = 0.9 * speed[i] + slope / len(truth) - 1e-4 * values
                values += 0.5 * speed[i]


def fit_line_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """Train on the lines of labelled documents (doc_id, text; doc_id, quality): those of good ones
    count as content, those of bad ones as boilerplate. Of more than ``TRAINING_DOCUMENTS`` labels
    those of lowest hash are taken of each kind; without any, all lines are content."""
    chosen = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    halves = [chosen.filter(F.col("quality") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS // 2)
              for k in (0, 1)]

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in buffers(batch):
                lines = Lines(texts)
                own = [lines.features[a:b].ravel() for a, b in zip(lines.cuts[:-1], lines.cuts[1:], strict=True)]
                yield pa.record_batch({"quality": rows["quality"].cast(pa.int32()), "features": pa.array(own, pa.list_(pa.int32()))})

    found = docs.select("doc_id", "text").join(F.broadcast(halves[0].unionByName(halves[1])), "doc_id").mapInArrow(
        look, "quality int, features array<int>").filter(F.size("features") <= TRAINING_LINES * len(LEVELS))
    rows = found.toArrow().to_pandas()
    # The order of rows from Spark may change, and sums with it.
    rows = rows.iloc[np.argsort([x.tobytes() for x in rows["features"]], kind="stable")] if len(rows) else rows
    field = LineField()
    if not len(rows):
        field.weights[:, 1] = 1
        return field
    sizes = np.array([len(x) // len(LEVELS) for x in rows["features"]])
    field.fit(np.concatenate(rows["features"].to_list()).reshape(-1, len(LEVELS)), np.append(0, np.cumsum(sizes)),
              np.repeat(rows["quality"].to_numpy(np.int64), sizes))
    return field


def line_quality(field: LineField, text: str | Column = "text") -> Column:
    """A struct of a text's counts, its share of content, whether it fails the plain counts, and
    whether it is kept. Null has no words, and fails."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def look(texts: Buffer) -> pa.StructArray:
        lines = Lines(texts)
        content = field.labels(lines.features, lines.cuts) * lines.characters
        share = np.diff(np.append(0, np.cumsum(content))[lines.cuts]) / np.maximum(lines.counts["word_chars"], 1)
        n_words, repeated = lines.counts["n_words"], lines.counts["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (100 * repeated > REPEATED_PERCENT * n_words)
        columns = [lines.counts[name] for name in names] + [share, failed, ~failed & (share >= CONTENT_SHARE)]
        return pa.StructArray.from_arrays([pa.array(x) for x in columns], [*names, "content_share", "base_failed", "kept"])

    def run(column: pa.Array) -> pa.Array:
        return pa.concat_arrays([look(Buffer(x)) for x in in_buffers(column)] or [look(Buffer([]))])

    return F.arrow_udf(run, ", ".join(f"{x} long" for x in names) + ", content_share double, base_failed boolean, kept boolean",
                       F.ArrowUDFType.SCALAR)(text)


def judged_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's counts, its share of content lines, and whether it is kept."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    field = fit_line_field(docs, read_table(spark, base, "labels", "doc_id", "quality").filter(~held_out()))
    return docs.select("doc_id", line_quality(field).alias("found")).select(
        "doc_id", *(f"found.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept", "content_share")))
