"""Finding passages of benchmark items in documents with one Aho-Corasick automaton.

The automaton holds every window of consecutive item words, over text reduced to its words with
single blanks between them. One scan of a document finds all windows at once; the words hit are
then mapped back to places in the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.llm.spans import Buffer
from patronage.llm.tables import read_table, stored

WINDOW = 10
#: An automaton takes some hundred bytes for each byte of its windows, and a window has a few
#: dozen bytes for each item word, so this much item text is searched for in one scan.
BLOCK_BYTES = 500_000

#: Letters and digits of ASCII, and all of UTF-8 beyond it, are parts of words.
_IS_WORD = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
_TO_WORDS = bytes((b + 32 if 65 <= b < 91 else b) if _IS_WORD[b] else 32 for b in range(256))

RESULT = "n_words long, n_hit long, items array<string>, hit_words array<int>, spans array<struct<start:int,end:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def automaton(items: list[tuple[str | None, str | None]], window: int) -> ahocorasick.Automaton:
    """Windows of the items' words, each with its number of words and the ids of its items."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = words_of((text or "").encode())
        for i in range(max(1, len(words) - window + 1) if words else 0):
            own = words[i:i + window]
            ids = found.setdefault((b" " + b" ".join(own) + b" ").decode("latin-1"), (len(own), set()))[1]
            if item is not None:
                ids.add(item)
    out = ahocorasick.Automaton()
    for words, value in found.items():
        out.add_word(words, value)
    out.make_automaton()
    return out


def _spans(text: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Runs of hit words as places in the text, in characters."""
    starts, ends, _ = Buffer([text]).words(~_IS_WORD)
    characters = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
    return [{"start": int(characters[starts[a]]), "end": int(characters[ends[b - 1]])}
            for a, b in zip(edges[0::2], edges[1::2], strict=True)]


def _scan(items: list[tuple[str | None, str | None]], window: int):
    """A column function of the text and what earlier scans found: its items and hit words."""
    def run(batches):
        windows = automaton(items, window)
        for texts, old_items, old_words in batches:
            rows = []
            for text, names, hits in zip(texts.to_pylist(), old_items.to_pylist(), old_words.to_pylist(), strict=True):
                text = (text or "").encode()
                words = words_of(text)
                names, hits = set(names), set(hits)
                line = (b" " + b" ".join(words) + b" ").decode("latin-1")
                if len(windows) and (found := list(windows.iter(line))):
                    blanks = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                    for end, (n, ids) in found:
                        last = int(np.searchsorted(blanks, end))
                        hits.update(range(last - n, last))
                        names |= ids
                hit = np.zeros(len(words), bool)
                hit[list(hits)] = True
                rows.append({"n_words": len(words), "n_hit": len(hits), "items": sorted(names),
                             "hit_words": sorted(hits), "spans": _spans(text, hit) if hits else []})
            yield pa.array(rows, pa.struct([
                ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())),
                ("hit_words", pa.list_(pa.int32())),
                ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    return F.arrow_udf(run, RESULT, F.ArrowUDFType.SCALAR_ITER)


def mark_contamination(docs: DataFrame, items: DataFrame, column: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``column`` of what their text shares with the benchmark ``items``.

    A word is hit if it lies in ``window`` consecutive words that an item has too, or in a whole item
    of fewer words. The struct holds n_words, n_hit, the ids of the items found (each once; an item
    without an id is searched for, but not named), the numbers of the hit words and the hit spans of
    the text. ``docs`` needs text, ``items`` needs item_id and text. Null has no words. Rows and
    other columns stay as they are; a column of the same name is replaced.

    The items are searched for in blocks of ``BLOCK_BYTES`` of text, one scan of the documents for each.
    """
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    none: list[Column] = [F.array().cast("array<string>"), F.array().cast("array<int>")]
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        old = [F.col(f"{column}.items"), F.col(f"{column}.hit_words")] if block else none
        docs = docs.withColumn(column, _scan([tuple(x) for x in own], window)("text", *old))
        if block + 1 < blocks:
            docs = stored(docs, "contamination")
    return docs


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Per document how many of its words stand in benchmark passages, and of which items."""
    docs = mark_contamination(read_table(spark, base, "documents", "doc_id", "text"),
                              read_table(spark, base, "benchmark", "item_id", "text"), "found")
    return docs.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"), F.col("found.items"), F.col("found.spans"))
