"""Operators on documents against plain Python versions of what they compute."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex

from patronage.llm import decontamination, linelabels, lines, neardup, packing, quality, repeats, wordmodel

BLANKS = " \t\n\v\f\r"
LOWER = {c: c + 32 for c in range(65, 91)}
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A a a A", "\tOne two\x0b", "one TWO", "É é É x", "x\x00y z\x1c q",
    "a b c d e f g h i j k l m n\nlast line\nlast line\n", "a b c d e f g h i j k l m n\nlast line\nlast line\nx",
    "wide \U0001f600 text ### $$$ | %% & <b>", "it's 12 o'clock; don't... <|endoftext|>", "word " * 5000,
    *["Shared line \n own " + str(i) for i in range(12)], *["Shared line"] * 3]


@pytest.fixture(scope="module", params=["odd", "made", "none"])
def docs(request, spark, data_dir):
    """Documents with nulls and repeated rows, made texts with an extra column, and no rows at all."""
    if request.param == "odd":
        return spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    made = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)] if request.param == "made" else []
    return spark.createDataFrame(made, "doc_id long, text string, n_words string")


def rows_of(df):
    return [(row.doc_id, row.text or "") for row in df.select("doc_id", "text").collect()]


def words(text):
    return regex.findall(r"[^\x20\x09-\x0D]+", text)


def test_lines(docs):
    rows = rows_of(docs)
    keys = lambda text: [x.strip(BLANKS).translate(LOWER) for x in text.split("\n")]
    seen = Counter(key for _, text in rows for key in set(keys(text)) if key)
    expected = Counter()
    for i, text in rows:
        kept = [x for x, key in zip(text.split("\n"), keys(text)) if not key or seen[key] < 10]
        expected[i, text.count("\n") + 1, text.count("\n") + 1 - len(kept), "\n".join(kept)] += 1
    found = lines.drop_frequent_lines(docs, lines.count_lines(docs), "lines").select("doc_id", "lines.*")
    assert Counter(map(tuple, found.collect())) == expected


def test_line_counts_are_reversible(spark):
    docs = spark.createDataFrame([(i, f"shared\nown {i}\nhalf {i % 2}") for i in range(24)], "doc_id long, text string")
    first, second = docs.filter("doc_id < 9"), docs.filter("doc_id >= 9")
    before, after = lines.count_lines(first), lines.changed_counts(lines.count_lines(first), added=second)
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, lines.count_lines(docs).collect()))
    back = lines.changed_counts(after, removed=second)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, before.collect()))
    filters = lines.changed_filters(lines.build_filters(before), before, after)
    dropped = lambda counts, own: lines.drop_frequent_lines(docs, counts, "x", filters=own).selectExpr(
        "sum(x.n_dropped)").first()[0]
    assert dropped(after, filters) == dropped(after, None) == 48
    assert dropped(back, lines.changed_filters(filters, after, back)) == 0


def test_near_duplicates(docs):
    rows = rows_of(docs)

    def shingles(text):
        own = words(text.translate(LOWER))
        return {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()

    sets = [(i, shingles(text)) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for k, (_, own) in enumerate(sets):
        for x in own:
            holders[x].append(k)
    for k, (i, own) in enumerate(sets):
        for other, both in Counter(m for x in own for m in holders[x] if m < k).items():
            j, theirs = sets[other]
            if i is not None and j is not None and 100 * both >= 80 * (len(own) + len(theirs) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = Counter((i, len(own), None if i is None else find(i), i is None or find(i) == i) for i, own in sets)
    assert Counter(map(tuple, neardup.near_duplicates(docs, size=4).collect())) == expected


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK_DOCUMENTS", 7)
    random = np.random.default_rng(1)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(w if random.random() > 0.006 * (k % 5) else f"v{k}" for w in base) for k in range(60)]
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id long, text string")
    test_near_duplicates(docs)


def test_contamination(docs, spark, data_dir, monkeypatch):
    items = spark.read.parquet(os.path.join(data_dir, "odd", "benchmark.parquet")).select("item_id", "text").unionByName(
        spark.createDataFrame([(9001, "own 3"), (9002, "b c d e f g h i j k L"), (9003, ""), (9004, None)],
                              "item_id long, text string"))
    of = lambda text: regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    windows = defaultdict(set)
    for item in items.collect():
        own = of(item.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])] |= {str(item.item_id)} if item.item_id is not None else set()
    sizes = {len(x) for x in windows}
    expected = Counter()
    for i, text in rows_of(docs):
        own, hit, ids = of(text), set(), set()
        for n in sizes:
            for k in range(len(own) - n + 1):
                if tuple(own[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    ids |= windows[tuple(own[k:k + n])]
        expected[i, len(own), len(hit), tuple(sorted(ids))] += 1
    for size in (decontamination.BLOCK_BYTES, 2000):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        found = decontamination.mark_contamination(docs, items, "found").select("doc_id", "text", "found.*").collect()
        assert Counter((x.doc_id, x.n_words, x.n_hit, tuple(x["items"])) for x in found) == expected
        for x in found:
            assert [w for s in x.spans for w in of(x.text[s.start:s.end])] == [of(x.text)[k] for k in x.hit_words]


def test_packing(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, window=256).toPandas()
    rows = Counter((i, tuple([*tokenizer.encode(text, add_special_tokens=False).ids, 2])) for i, text in rows_of(docs))
    # Pieces of one document follow each other in the stream, so its ids come back whole.
    stream = pieces.sort_values(["sequence_id", "offset"])
    place = stream["sequence_id"] * 256 + stream["offset"]
    assert (place == stream["length"].cumsum() - stream["length"]).all()
    found, ids = Counter(), []
    for x in stream.itertuples():
        assert x.start == len(ids) and x.length > 0 and x.offset + x.length <= 256
        ids += np.frombuffer(x.ids, "<u4").tolist()
        if len(ids) == x.doc_tokens:
            found[None if np.isnan(x.doc_id) else x.doc_id, tuple(ids)] += 1
            ids = []
    assert found == rows


def test_packing_of_letters_that_part_a_word(spark):
    texts = ["plain words before", "from \u0130stanbul to \u0130zmir", "\u0958lam and \ufb2a", "plain words after"]
    test_packing(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_counts_of_words_and_lines(docs, spark):
    field = linelabels.fit_line_field(docs, spark.createDataFrame([], "doc_id long, quality int"))
    expected = Counter()
    for i, text in rows_of(docs):
        own, parts = words(text), text.split("\n")
        windows = [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
        times = Counter(windows)
        repeated = len({k + m for k, w in enumerate(windows) if times[w] > 1 for m in range(5)})
        failed = len(own) < 10 or 100 * repeated > 20 * len(own)
        expected[i, len(own), sum(map(len, own)), len(regex.findall(r"[#*$%&|<>]", text)),
                 sum(bool(words(x)) and x in parts[:k] for k, x in enumerate(parts)), repeated, failed, not failed] += 1
    found = docs.select("doc_id", linelabels.line_quality(field).alias("x")).selectExpr(
        "doc_id", "x.n_words", "x.word_chars", "x.n_symbols", "x.n_dup_lines", "x.n_repeat_words", "x.base_failed", "x.kept")
    assert Counter(map(tuple, found.collect())) == expected


def test_line_field_learns_and_decodes():
    random = np.random.default_rng(0)
    sizes = random.integers(1, 9, 300)
    cuts = np.append(0, np.cumsum(sizes))
    truth = np.repeat(random.integers(0, 2, 300), sizes)
    base = np.cumsum([0, *(len(x) + 1 for x in linelabels.LEVELS.values())])[:-1]
    features = base + (random.random((len(truth), len(base))) < 0.2 + 0.5 * truth[:, None])
    field = linelabels.LineField()
    field.fit(features, cuts, truth)
    found = field.labels(features, cuts)
    assert (found == truth).mean() > 0.97
    # The best path by trying all of them.
    for a, b in zip(cuts[:40], cuts[1:]):
        own = field.weights[features[a:b]].sum(1)
        paths = [[n >> k & 1 for k in range(b - a)] for n in range(2 ** (b - a))]
        score = lambda p: sum(own[k, x] for k, x in enumerate(p)) + sum(field.steps[x, y] for x, y in zip(p, p[1:]))
        assert score(found[a:b].tolist()) == pytest.approx(max(map(score, paths)))


@pytest.mark.parametrize("name", ["quality", "linelabels"])
def test_models_hold_on_documents_they_never_saw(spark, data_dir, name):
    read = lambda table: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{table}.parquet"))
    docs, labels = read("documents"), read("labels")
    train, test = labels.filter(~quality.held_out()), labels.filter(quality.held_out())
    if name == "quality":
        score = quality.quality_score(quality.fit_quality_model(docs, train)) >= quality.THRESHOLD
    else:
        score = linelabels.line_quality(linelabels.fit_line_field(docs, train)).getField("kept")
    rows = docs.join(test, "doc_id").select("quality", score.cast("int").alias("kept")).toPandas()
    kept = rows.groupby("quality")["kept"].mean()
    assert kept[1] > 0.97 and kept[0] < 0.1


def test_quality_without_labels_or_text(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "some words")], "doc_id long, text string")
    model = quality.fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [x[0] for x in docs.select(quality.quality_score(model)).collect()] == [0.5] * 3


def test_word_vectors_come_from_unlabelled_texts_too(spark):
    docs = spark.createDataFrame([(1, "good words here"), (2, "bad words there"), (3, "rare zebra crossing")], "doc_id long, text string")
    model = quality.fit_quality_model(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    word, _, _ = quality.terms(quality.Buffer([b"good bad zebra unseen"]))
    assert np.linalg.norm(model.vectors[word], axis=1).round(3).tolist() == [1, 1, 1, 0]


def test_repeats(docs):
    rows = [(i, text.encode()) for i, text in rows_of(docs)]
    earliest = {}
    for i, text in rows:
        for k in range(len(text) - 49) if i is not None else ():
            own = text[k:k + 50]
            earliest[own] = min(i, earliest.get(own, i))
    expected = Counter()
    for i, text in rows:
        gone = np.zeros(len(text) + 1, bool)
        for k in range(len(text) - 49) if i is not None else ():
            if earliest[text[k:k + 50]] < i:
                gone[k:k + 50] = True
        kept = bytes(x for x, out in zip(text, gone) if not out)
        expected[i, len(text), int(gone.sum()), int((gone & ~np.append(False, gone[:-1])).sum()), kept] += 1
    found = repeats.drop_repeats(docs).collect()
    assert Counter((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.text)) for x in found) == expected


def test_repeats_with_periodic_texts_and_edges(spark):
    whole = "".join(chr(97 + (k * k * 7 + k // 9) % 26) for k in range(400))
    texts = ["ab" * 100, "x" * 49, "x" * 50, "x" * 200, "ab" * 30 + "c", whole, whole[40:120] + "#" + whole[300:349],
             "é" * 40 + whole[200:250], whole, whole[:49] + "-" + whole[49:99], "a" + "b" * 60]
    test_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_repeats_of_a_passage_in_very_many_documents(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRINGS", 20)
    compared = repeats._compared

    def bounded(batches):
        batches = list(batches)
        sizes = Counter(anchor for batch in batches for anchor in batch["anchor"].to_pylist())
        assert max(sizes.values(), default=0) <= 20, "too many strings of one anchor in a task"
        return compared(iter(batches))

    monkeypatch.setattr(repeats, "_compared", bounded)
    random = np.random.default_rng(5)
    own = lambda n: "".join(map(chr, random.integers(97, 123, n)))
    passage = own(300)
    texts = [own(80) + passage + own(80) for _ in range(60)] + [own(60) + passage[40:] for _ in range(5)]
    test_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))


def test_strings_of_one_anchor_are_compared_together(monkeypatch):
    monkeypatch.setattr(repeats, "STRINGS", 10)
    anchors = np.repeat(np.arange(30), np.arange(30) % 17 + 1)
    rows = pa.table({"anchor": anchors, "lead": np.zeros(len(anchors), np.int32), "string": [b"%d" % i for i in range(len(anchors))],
                     "source": anchors, "last": anchors})
    found = [x["anchor"].to_pylist() for x in repeats._whole_anchors(iter(rows.to_batches(max_chunksize=4)))]
    assert sum(found, []) == anchors.tolist() and len(found) > 5
    assert sum(len(set(x)) for x in found) == 30


def test_word_scores(docs):
    rows = [(i, [*words(text.translate(LOWER)), None]) for i, text in rows_of(docs)]
    seen = Counter(x for i, own in rows if (i or 0) % 2 == 0 for x in own)
    training = docs.filter("coalesce(doc_id, 0) % 2 = 0")
    counts = wordmodel.count_words(training).cache()
    total, kinds = sum(seen.values()), len(seen)
    for frequent in (100, 1 << 17):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(wordmodel, "FREQUENT", frequent)
            model = wordmodel.fit_word_model(training, counts)
        assert len(model.words) <= frequent and model.totals.sum() == total and model.kinds.sum() == kinds
        found = wordmodel.score_texts(docs, counts, model).toPandas()
        chance = lambda own: sum(np.log10((seen[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in own)
        expected = sorted((-1 if i is None else i, len(own), sum(seen[x] > 0 for x in own), chance(own)) for i, own in rows)
        result = sorted(zip(found["doc_id"].fillna(-1), found["n_tokens"], found["n_known"], found["base_score"]))
        np.testing.assert_allclose(np.array(result).reshape(-1, 4), np.array(expected).reshape(-1, 4), atol=1e-6)
        assert np.isfinite(found["score"]).all()


def test_word_model_is_a_distribution_and_learns_order(spark):
    random = np.random.default_rng(6)
    heads = [f"{a}{b}" for a in "klmnp" for b in "aeiou"]
    # Made-up texts in which each word is mostly followed by the next one of the list.
    def text():
        at, own = random.integers(25), []
        for _ in range(300):
            at = (at + 1) % 25 if random.random() < 0.9 else random.integers(25)
            own.append(heads[at])
        return " ".join(own)

    docs = spark.createDataFrame([(i, text()) for i in range(300)], "doc_id long, text string")
    counts = wordmodel.count_words(docs)
    model = wordmodel.fit_word_model(docs, counts)
    # All words that may follow, and one that never occurred for each class.
    context = "ka ke"
    follow = [wordmodel.tokens(wordmodel.Buffer([f"{context} {x}".encode()]))[0][2] for x in heads] + [wordmodel._END]
    prefix = wordmodel.tokens(wordmodel.Buffer([context.encode()]))[0][:2]
    chances = []
    for word in [*follow, *(np.uint64(1 << 20) + np.arange(wordmodel.CLASSES, dtype=np.uint64))]:
        own = np.append(prefix, word)
        at, known = model.find(own)
        events = model.events(own, np.array([0, 3]), at, known)
        place = events[1][-1][2]
        rest = 0 if place else np.log10((model.counts[at[2]] if known[2] else 0) + 0.5) - model.unplaced[events[0][-1][2]]
        chances.append(10 ** (rest + sum(model.log_chances(level, event)[2] for level, event in enumerate(events))))
    assert sum(chances) == pytest.approx(1, abs=1e-4)
    new = spark.createDataFrame([(0, text()), (1, " ".join(random.permutation(text().split())))], "doc_id long, text string")
    ordered, mixed = (x.score - x.base_score for x in wordmodel.score_texts(new, counts, model).orderBy("doc_id").collect())
    assert ordered > 100 and ordered > mixed + 100


def test_word_model_beats_frequencies_on_documents_it_never_saw(spark, data_dir):
    rows = wordmodel.scored_documents(spark, os.path.join(data_dir, "sf0.1")).filter("held_out").toPandas()
    assert (rows["score"].sum() - rows["base_score"].sum()) / rows["n_tokens"].sum() > 0.1
