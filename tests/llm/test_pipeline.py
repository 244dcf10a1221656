"""The whole pipeline over small tables. Texts and credentials are made up for the tests."""

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = "river stone quiet garden market winter letter silver morning harbour window people travel country music water bridge story".split()


def prose(seed, n=80):
    return " ".join(WORDS[(seed * 7 + i * i * (seed % 5 + 1) + i) % len(WORDS)] + str(seed % 3 * i % 7) for i in range(n))


def test_stages_take_effect(spark, tmp_path):
    item = "what is the answer to the old riddle about seven bridges and one careful walker"
    rows = [(i, prose(i), "en") for i in range(20)]
    rows += [(50, prose(3), "en"), (51, None, None), (52, "12 !!", "en"), (53, prose(31) + " " + item, "en"), (54, prose(40) + " token = abcdefgh12345 end", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage = docs
    for _, function in corpus_pipeline.STAGES[:-1]:
        stage = function(spark, stage, str(tmp_path))
        assert stage.dtypes == docs.dtypes
    kept = {r.doc_id: r for r in stage.collect()}
    assert set(kept) == {*range(20), 54}
    assert kept[54].text.endswith(" [secret] end") and kept[54].n_chars == len(kept[54].text)
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in out.collect()} == set(kept) and out.where(~F.col("exact") | (F.size("ids") != F.col("n_tokens"))).isEmpty()
