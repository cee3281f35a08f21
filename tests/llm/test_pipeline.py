"""The corpus pipeline on a small made-up corpus: what each stage keeps, changes and counts."""

import corpus
import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def test_stages(spark, tmp_path):
    base, other, passage = (corpus.words(seed, 60) for seed in (1, 2, 3))
    texts = {
        1: " ".join(base),
        2: " ".join(base[:30] + ["changed"] + base[31:]),  # near copy of 1
        3: "12 % $",  # no letters
        4: None,
        5: " ".join(other[:20] + passage + other[20:]),  # holds a benchmark passage
        6: "write to me.x@site.example.org " + " ".join(corpus.words(4, 30)),
        7: "",
    }
    rows = [(i, text, "en" if i % 2 else None, "s", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    items = spark.createDataFrame([("b1", " ".join(passage)), (None, None)], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    assert sorted(kept["language"]) == [1, 2, 5, 6] and sorted(kept["near_duplicates"]) == [1, 5, 6]
    assert kept["decontamination"][5].split() == other and kept["decontamination"][1] == texts[1]
    assert kept["personal_data"][6].startswith("write to <email> ") and kept["personal_data"][1] == texts[1]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 5, 6} and all(r.offset + r.length <= 1024 for r in packed)
