"""Language identification against direct parsing and on held-out documents. Short texts are made up for the tests."""

import math

from pyspark.sql import functions as F

from orderlens.llm import language_id as L

MODEL = (("aa", "the cat sat on the mat and the dog ran off "), ("bb", "der hund lag auf der matte und die katze lief "))


def slow_phrases(letters, reference):
    count, at = 0, 0
    while at < len(letters):
        size = 1
        while at + size < len(letters) and letters[at : at + size + 1] in reference:
            size += 1
        count, at = count + 1, at + size
    return count


def test_phrases_match_direct_parsing():
    texts = ["the cat and the hund", "Die Katze!! 12 lief", "q", "xyzzy the mat", "the  ,, cat"]
    bits, letters = L.phrase_bits(texts, MODEL)
    for row, count, text in zip(bits, letters, texts, strict=True):
        plain = L._letters(text + " ")
        for got, (_, reference) in zip(row, MODEL, strict=True):
            want = slow_phrases(plain, reference) * math.log2(len(reference) + 1) / count
            assert math.isclose(got, want)


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = L.predict_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_rows(spark):
    rows = [(i, t, lang) for lang, t in MODEL for i in range(5)]
    rows += [(90, None, "aa"), (91, "", None), (92, "12 ?!", "bb"), (94, "\U0001f600 \U0001f680", "aa"), (None, "the cat sat", None), (93, "the cat " * 60_000, None)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in L.predict_languages(docs).collect()}
    assert [got[i].lang_pred for i in (90, 91, 92, 94, None, 93)] == ["und", "und", "und", "und", "aa", "aa"]
    assert got[90].score == 0 and all(0 <= r.score <= 1 for r in got.values())
    assert L.predict_languages(docs.limit(0)).collect() == []
    assert {r.lang_pred for r in L.predict_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}


def test_shared_header_does_not_fill_the_reference(spark):
    header = "this notice is shown above all pages " * 40
    docs = spark.createDataFrame([(i, header + MODEL[1][1] * 1000, "bb") for i in range(20)], "doc_id long, text string, lang string")
    (_, reference), = L.fit_references(docs)
    assert reference.count("hund") > 5 * reference.count("notice")


def test_predicted_language_replaces_the_stated_one(spark):
    rows = [(i, t, lang, i) for lang, t in MODEL for i in range(8)] + [(50, MODEL[1][1], "aa", 1), (51, MODEL[0][1], None, 2), (52, "12", "aa", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    kept = L.keep_identified(docs)
    assert kept.dtypes == docs.dtypes
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    got = {r.doc_id: r.lang for r in kept.where("doc_id >= 50").collect()}
    assert got == {50: "bb", 51: "aa"}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string")).union(spark.createDataFrame([(60, None, None, 0)], docs.schema))
    assert {r.doc_id for r in L.keep_identified(unlabelled).where("doc_id >= 50").collect()} == {50, 51}
    assert L.keep_identified(docs.limit(0)).count() == 0
