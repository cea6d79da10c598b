"""All stages of the corpus pipeline, on documents made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    random.seed(3)
    words = [f"{a}{b}{c}" for a in "bdfglm" for b in ("a", "ei", "o", "u") for c in ("n", "r", "st", "lk")]
    sentence = lambda n: " ".join(random.choices(words, k=n))
    good = [sentence(80) for _ in range(60)]
    junk = ["$$ win " * 30 + str(i) for i in range(60)]
    notice = "all rights to this long notice are reserved by its authors"
    passage = sentence(40)
    texts = [*good, *junk]
    texts[1] = f"{texts[1]}\n{notice}"
    texts[2] = f"{texts[2]}\n{notice}"  # loses the line that an earlier document has
    texts[3] = texts[4][:-3] + "x"  # a near copy
    texts[5] = f"{sentence(30)} {passage} {sentence(30)}"  # holds a benchmark passage
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(1000, None, "en", None, None), (1001, "", None, "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        before, docs = docs, spark.read.parquet(f"{tmp_path}/{name}")
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == before.columns
        left.append({r.doc_id for r in docs.select("doc_id").collect()})
    quality, lines, copies, clean, pieces = left
    assert set(range(60)) <= quality and len(quality & set(range(60, 120))) <= 3
    assert lines == quality and copies == lines - {4}
    assert clean == copies - {5} and pieces == clean
    kept = spark.read.parquet(f"{tmp_path}/{corpus_pipeline.STAGES[1][0]}").where("doc_id in (1, 2)")
    assert {r.doc_id: notice in r.text for r in kept.collect()} == {1: True, 2: False}
