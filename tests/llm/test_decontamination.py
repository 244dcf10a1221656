"""Benchmark passages hidden in documents. All texts are made up for the tests."""

import random

import pytest

from orderlens.llm import decontamination as D

ITEM = (
    "A train leaves Dover at 9 and travels 60 km to reach Lewes while another train with 60 seats stands idle. "
    "How many seats are left when the passengers of both trains meet at the platform?"
)
OTHER = ITEM.replace("60", "85").replace("Dover", "Kassel").replace("km", "miles")
MIXED = OTHER.replace("85 seats", "31 seats")
FILLER = "once upon a time there was plain prose about rivers hills and quiet towns that nobody had measured yet. "


def reworded(spark, item, copy):
    """Whether a copy within other prose is found, and only by its template."""
    docs = spark.createDataFrame([(1, FILLER + copy + " " + FILLER)], "doc_id long, text string")
    found = D.contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    return [r.reworded for r in found] == [True]


@pytest.fixture(scope="module")
def benchmark(spark):
    rows = [(1, ITEM, "x"), (1, ITEM, "x"), (2, "tiny item", None), (3, None, None), (4, "", None), (None, ITEM, None)]
    return spark.createDataFrame(rows, "item_id long, text string, key string")


def test_items_are_found(spark, benchmark):
    docs = [
        (1, FILLER + ITEM + FILLER),
        (2, ITEM.upper()),
        (3, FILLER + OTHER),
        (4, FILLER * 3),
        (5, "tiny item"),
        (6, FILLER + "tiny item"),
        (7, None),
        (8, ""),
        (9, FILLER * 2000 + ITEM),
        (10, ITEM[:60] + FILLER),
        (11, MIXED),
        (1, FILLER + ITEM + FILLER),
        (None, ITEM),
    ]
    table = spark.createDataFrame([(*d, 0, "k") for d in docs], "doc_id long, text string, item int, key string")
    got = sorted(((r.doc_id, r.item_id, r.reworded) for r in D.contaminated(table, benchmark).collect()), key=str)
    want = [(1, 1, False), (1, 1, False), (2, 1, False), (3, 1, True), (5, 2, False), (6, 2, False), (9, 1, False), (None, 1, False)]
    assert got == sorted(want, key=str)
    kept = D.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [4, 6, 7, 8, 10, 11]


def test_short_items_match_wherever_they_stand(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcd") for _ in range(rng.randrange(0, 9))) for _ in range(60)]
    items = sorted({" ".join(rng.choice("abcd") for _ in range(rng.randrange(1, 5))) for _ in range(25)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.words, r.alone, r.reworded) for r in D.contaminated(docs, bench).collect()}
    want = {
        (i, j): (len(item.split()), item == text, False)
        for i, text in enumerate(texts) for j, item in enumerate(items) if f" {item} " in f" {text} "
    }
    assert got == want
    sums = spark.createDataFrame([(1, "What is 2+2?"), (2, "what is 3+5")], "item_id long, text string")
    found = D.contaminated(spark.createDataFrame([(7, FILLER + "What is 2+2? " + FILLER)], "doc_id long, text string"), sums)
    assert [(r.item_id, r.words) for r in found.collect()] == [(1, 4)]


def test_long_items_match_as_by_comparing_all_windows(spark):
    rng = random.Random(8)
    prose = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(n)]
    phrase = prose(9)
    items = [prose(rng.randrange(0, 12)) + phrase + prose(rng.randrange(0, 12)) for _ in range(20)]
    texts = []
    for item in items * 3:
        copy = list(item)
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(prose(4) + copy + prose(4) + phrase)
    runs = lambda words: [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    want = set()
    for i, text in enumerate(texts):
        held = set(runs(text))
        want |= {(i, j) for j, item in enumerate(items) if sum(r in held for r in runs(item)) >= 0.8 * len(runs(item))}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(j, " ".join(t)) for j, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in D.contaminated(docs, bench).collect()} == want


def test_a_phrase_common_to_all_brings_no_pairs(spark):
    phrase = "this phrase opens each and every text there is"
    word = lambda i, k: f"w{'abcdefghij'[i // 10]}{'abcdefghij'[i % 10]}{'abcdefghij'[k]}"
    text = lambda i: phrase + " " + " ".join(word(i, k) for k in range(10))
    items = spark.createDataFrame([(i, text(i)) for i in range(30)], "item_id long, text string")
    docs = spark.createDataFrame([(i, text(i)) for i in range(20, 90)], "key long, text string")
    windows = D.benchmark_windows(items, "item_id", "text", 5)
    hits = D.benchmark_windows(docs, "key", "text", 5).withColumnRenamed("item", "key").select("key", "position", "hash", "reading")
    assert {(r.key, r.item) for r in D.candidates(hits, windows, 0.8).collect()} == {(i, i) for i in range(20, 30)}


def test_empty_tables(spark, benchmark):
    docs = spark.createDataFrame([(1, ITEM)], "doc_id long, text string")
    assert D.contaminated(docs.limit(0), benchmark).collect() == []
    assert D.contaminated(docs, benchmark.limit(0)).collect() == []
    assert D.drop_contaminated(docs, benchmark.limit(0)).count() == 1


def test_several_passes_find_the_same(spark, benchmark, monkeypatch):
    docs = spark.createDataFrame([(1, FILLER + ITEM), (3, FILLER + OTHER)], "doc_id long, text string")
    monkeypatch.setattr(D, "HASHES_AT_ONCE", 9)
    assert sorted((r.doc_id, r.reworded) for r in D.contaminated(docs, benchmark).collect()) == [(1, False), (3, True)]


def test_different_numbers_may_become_equal(spark):
    item = "The shop sells 5 red pens and 3 blue pens to every child who asks for them today"
    assert reworded(spark, item, item.replace("5", "4").replace("3", "4"))


def test_numbers_and_names_of_another_length(spark):
    item = "The museum in New York sold 1,250 tickets on the first day and then 2,400 more while the one in Jersey City sold none at all"
    copy = item.replace("New York", "Boston").replace("1,250", "900").replace("2,400", "3.5").replace("Jersey City", "Salem")
    assert reworded(spark, item, copy)
    assert reworded(spark, copy, item)
    assert reworded(spark, "Is 3.5 km far", "Is 4 miles far")


def test_items_full_of_numbers(spark):
    assert reworded(spark, "Sort 14 3 27 8 19 5 from small to large", "Sort 12 6 31 9 44 7 from small to large")
    assert reworded(spark, "Find the sum of 14 3 27 8 19 5", "Find the sum of 12 6 31 9 44 7")
    assert not reworded(spark, "Find the sum of 14 3 14 8 19 5", "Find the sum of 12 6 31 9 44 7")


def test_names_that_open_sentences(spark):
    item = "A shop has 12 pens. Maria buys 3. Maria pays 2 coins for each of them. How many coins does the shop have after that day?"
    assert reworded(spark, item, item.replace("Maria", "Jonas").replace("12", "15"))
    assert reworded(spark, item, item.replace("Maria", "Anna Lee").replace("12", "15"))
    assert not reworded(spark, item, item.replace("Maria buys", "Jonas buys").replace("Maria pays", "Peter pays"))
