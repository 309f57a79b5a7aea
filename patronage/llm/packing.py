"""Packing of tokenised documents into fixed windows by concatenating and cutting.

The corpus is one long stream of token ids, cut every ``window`` ids; a document that crosses a
cut leaves one piece on each side, so only the last sequence is short. Two passes find the cuts
without moving text: the first tokenises, and stores each document's ids with its offset inside
its partition; the totals of the partitions, summed in order, then give every document its place
in the stream.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.spans import Buffer, buffers, ranges
from patronage.llm.tables import read_table, stored

WINDOW = 4096
END_ID = 2
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a worker remembers; beyond that it starts afresh, which bounds its memory.
REMEMBERED_WORDS = 1_500_000

AS_IS = np.arange(256, dtype=np.uint8)
IS_CUT = np.isin(AS_IS, np.frombuffer(b" \n", np.uint8))
IS_LETTER = np.isin(AS_IS | 32, np.arange(97, 123)) & (AS_IS < 128)
#: ASCII marks, but for the apostrophe, which can open a word's ending, and the last one of special tokens.
IS_MARK = np.isin(AS_IS, np.frombuffer(b"!\"#$%&()*+,-./:;<=?@[\\]^_`{|}~", np.uint8))


class WordEncoder:
    """Ids of many texts by a tokenizer that treats words apart by blanks or line ends on their own.

    A text is cut at those, and before the marks that close a word, which are tokenised on their
    own too. The ids of every word are remembered, as most words have been seen before.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.closes_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes_word[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.first, self.size, self.ids, self.used = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, "<u4"), 0

    def learn(self, keys: list[int], words: list[str]) -> None:
        """Remember the ids of ``words``. Those of letters alone are tokenised as one text, if each stays one word."""
        plain = np.array([word.isalpha() for word in words])
        whole = [word for word, one in zip(words, plain, strict=True) if one]
        ids = np.array(self.tokenizer.encode(" ".join(whole), add_special_tokens=False).ids, "<u4")
        ends = np.flatnonzero(self.closes_word[ids]) + 1
        if len(ends) != len(whole):
            # Some letters turn into a letter and a mark, which part the word; so each word is tokenised on its own.
            plain[:], ids, ends = False, ids[:0], ends[:0]
        sizes = np.zeros(len(words), np.int64)
        sizes[plain] = np.diff(ends, prepend=0)
        others = self.tokenizer.encode_batch_fast(
            [word for word, one in zip(words, plain, strict=True) if not one], add_special_tokens=False)
        sizes[~plain] = [len(x.ids) for x in others]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        first = np.empty(len(words), np.int64)
        first[order] = self.used + np.cumsum(sizes[order]) - sizes[order]
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys)), strict=True))
        self.first, self.size = np.append(self.first, first), np.append(self.size, sizes)
        new = np.concatenate([ids, *(np.array(x.ids, "<u4") for x in others)])
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[:self.used], np.empty(self.used + 2 * len(new), "<u4")])
        self.ids[self.used:self.used + len(new)] = new
        self.used += len(new)

    def encode(self, texts: Buffer) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        starts, ends, _ = texts.words(IS_CUT)
        # Marks at a word's end, after a letter, are a word of their own.
        last, at = ends - 1, np.flatnonzero(IS_MARK[texts.bytes[ends - 1]])
        while len(at):
            last[at] -= 1
            at = at[(last[at] >= starts[at]) & IS_MARK[texts.bytes[last[at]]]]
        split = last[(last < ends - 1) & (last >= starts) & IS_LETTER[texts.bytes[last]]] + 1
        starts, ends = np.sort(np.append(starts, split)), np.sort(np.append(ends, split))
        keys, example, word = np.unique(texts.hasher(AS_IS)(starts, ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = [i for i, key in enumerate(keys) if key not in self.known]
        if new:
            s, e = starts[example[new]], ends[example[new]]
            whole = texts.bytes.tobytes()
            self.learn([keys[i] for i in new],
                       [whole[a:b].decode() for a, b in zip(s.tolist(), e.tolist(), strict=True)])
        at = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))[word]
        sizes = self.size[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        before = sums[np.searchsorted(starts, texts.ends)]
        return self.ids[ranges(self.first[at], sizes)], np.diff(before, prepend=0)


_ENCODERS: dict[str, WordEncoder] = {}


def token_stream(docs: DataFrame, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ids, doc_tokens, and its place: part, start_in_part."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if vocabulary not in _ENCODERS:
            _ENCODERS[vocabulary] = WordEncoder(vocabulary)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in buffers(batch):
                ids, n = _ENCODERS[vocabulary].encode(texts)
                ids = np.insert(ids, np.cumsum(n), end_id).astype("<u4").tobytes()
                n = n + 1
                cuts = np.concatenate([[0], np.cumsum(n)])
                own = [ids[4 * a:4 * b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                yield pa.record_batch({
                    "doc_id": rows["doc_id"], "ids": pa.array(own, pa.binary()), "doc_tokens": n,
                    "part": np.full(len(n), part, np.int32), "start_in_part": start + cuts[:-1]})
                start += int(cuts[-1])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, doc_tokens long, part int, start_in_part long")


def pack(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of the documents in sequences of ``window`` tokens.

    ``docs`` needs doc_id and text; other columns are not read. A null or empty text is one piece
    with the closing id alone. Repeated rows and null ids are packed as rows of their own.

    Returns doc_id, start, length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id
    and offset.
    """
    stream = stored(token_stream(docs, vocabulary, end_id), "token-stream")
    # One row for each partition of the stored stream.
    totals = stream.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    at = F.col("part_start") + F.col("start_in_part")
    first = F.floor(at / window)
    placed = stream.join(F.broadcast(offsets), "part").select(
        "doc_id", "ids", "doc_tokens", at.alias("at"),
        F.explode(F.sequence(first, F.floor((at + F.col("doc_tokens") - 1) / window))).alias("sequence_id"))
    start = F.greatest(F.lit(0), F.col("sequence_id") * window - F.col("at"))
    end = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * window - F.col("at"))
    return placed.select(
        "doc_id", start.alias("start"), (end - start).alias("length"),
        F.substring("ids", (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", F.greatest(F.lit(0), F.col("at") - F.col("sequence_id") * window).alias("offset"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document in sequences of 4,096 tokens, each piece with a checksum of its ids."""
    docs = read_table(spark, base, "documents", "doc_id", "text")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
