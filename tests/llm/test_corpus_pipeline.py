"""The whole chain from documents to packed sequences, on a small corpus made up for the test."""

import numpy as np
import pytest

import corpus_pipeline


@pytest.fixture
def base(spark, tmp_path):
    random = np.random.default_rng(9)
    words = np.array([f"w{i}" for i in range(900)])
    text = lambda n: " ".join(random.choice(words, n))
    item, copied = text(30), text(200)
    # Good texts are words; bad ones are marks.
    texts = {i: f"Shared line {'x'}\n{text(60)}" for i in range(40)} | {i: "## $$ || %% << >> " * 20 for i in range(40, 80)}
    texts |= {80: copied, 81: copied + " end", 82: f"{text(40)} {item} {text(40)}", 83: None, 84: ""}

    def tables(docs):
        folder = f"{tmp_path}/{len(docs)}"
        spark.createDataFrame([(i, x, "kept", len(x or ""), i) for i, x in docs], "doc_id long, text string, _lines string, n_chars long, _found long").write.parquet(
            f"{folder}/documents.parquet")
        spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder
    return tables, texts


def test_stages_keep_clean_documents_and_columns(spark, base):
    tables, texts = base
    folder = tables(list(texts.items()))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        assert sorted(docs.columns) == sorted(columns)
        kept[name] = {x.doc_id: x for x in docs.collect()}
        assert all((x["_lines"], x["_found"]) == ("kept", i) for i, x in kept[name].items())
    assert set(range(40)) | {80, 81, 82} <= set(kept["quality classifier"]) and not set(range(40, 80)) & set(kept["quality classifier"])
    assert all(kept["line dedup"][i].text == texts[i].split("\n")[1] and kept["line dedup"][i].n_chars == len(kept["line dedup"][i].text) for i in range(40))
    assert set(kept["line dedup"]) - set(kept["near duplicates"]) == {81}
    assert set(kept["near duplicates"]) - set(kept["benchmark decontamination"]) == {82}


def test_whole_run_packs_what_is_left(spark, base):
    tables, texts = base
    packed = corpus_pipeline.run(spark, tables(list(texts.items()))).toPandas()
    assert set(range(40)) | {80} <= set(packed["doc_id"]) and not {81, 82, *range(40, 80)} & set(packed["doc_id"])
    assert corpus_pipeline.run(spark, tables([])).count() == 0
