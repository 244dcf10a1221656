"""Benchmark passages in training documents, including copies with other numbers, names or units.

Texts are compared by windows of five words. Each window is hashed as it
stands. Texts are then cut once more with every number, name and unit as one
typed placeholder, however many words it has, and again with capitalised words
at the start of sentences taken for names. A benchmark item is found in a
document that has at least four fifths of its windows; windows that match only
by their template count where all of them replace the same value by the same
value. Items of fewer than five words are looked for word by word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import Words, chunks, is_name, is_number, mix, run_hashes, split_words
from orderlens.session import broadcast_if_small, materialize

#: Units of measure and currency codes that a re-worded question may swap.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr ms hz khz mhz ghz kb mb gb tb w kw kwh v a j n pa c f k "
    "usd eur gbp percent meters metres kilometers kilometres miles feet inches grams kilograms pounds ounces liters "
    "litres seconds minutes hours days weeks months years dollars euros cents degrees"
).split()
#: A template with fewer words than this between its placeholders says too little, and is widened until it has them.
LEAST_PLAIN = 2
#: Window hashes that tasks hold at once; a larger benchmark is looked up in several passes over the documents.
HASHES_AT_ONCE = 4_000_000
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))
#: Ways to read a text: as it stands, with placeholders, and with placeholders also for capitalised words that open a
#: sentence or line, where a name looks like any other word.
LITERAL, TEMPLATE, OPENING_NAMES = range(3)
READINGS = (LITERAL, TEMPLATE, OPENING_NAMES)
#: Items shorter than a window as they stand, wherever a document holds them.
SHORT = 3
#: Characters that may stand between the words of one number, and of one name.
_in_number, _in_name = np.zeros(256, bool), np.zeros(256, bool)
_in_number[list(b",./:")] = True
_in_name[list(b" -'")] = True

_unit_hashes: list[np.ndarray] = []


def _units() -> np.ndarray:
    if not _unit_hashes:
        raw = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
        _unit_hashes.append(np.sort(split_words(raw, np.array([0, len(raw)])).hash))
    return _unit_hashes[0]


def _slots(words: Words, opening: bool) -> np.ndarray:
    """Placeholder type of each word, 0 for ordinary words. A unit is one only behind a number."""
    number = is_number(words)
    units = _units()
    unit = units[np.minimum(np.searchsorted(units, words.hash), len(units) - 1)] == words.hash
    unit &= np.r_[False, number[:-1] & (words.text[1:] == words.text[:-1])]
    kind = np.zeros(len(words.start), np.uint64)
    kind[is_name(words, opening)] = NAME
    kind[unit] = UNIT
    kind[number] = NUMBER
    return kind


class Tokens(NamedTuple):
    """Words, or runs of words that one placeholder stands for. ``start`` has one entry more, the number of words."""

    start: np.ndarray
    text: np.ndarray
    kind: np.ndarray
    value: np.ndarray


def _tokens(words: Words, reading: int) -> Tokens:
    """The words as they stand, or with each whole number ('1,250') and name ('New York') as one placeholder."""
    n = len(words.start)
    if reading == LITERAL:
        return Tokens(np.arange(n + 1), words.text, np.zeros(n, np.uint64), words.hash)
    kind = _slots(words, reading == OPENING_NAMES)
    gap = words.raw[np.minimum(words.end[:-1], len(words.raw) - 1)]
    joined = (kind[1:] == NUMBER) & _in_number[gap] | (kind[1:] == NAME) & _in_name[gap]
    joined &= (kind[1:] == kind[:-1]) & (words.start[1:] - words.end[:-1] == 1) & (words.text[1:] == words.text[:-1])
    start = np.flatnonzero(np.r_[True, ~joined])
    edge = np.r_[start, n]
    return Tokens(edge, words.text[start], kind[start], run_hashes(words.hash, start, edge[1:]))


class Windows(NamedTuple):
    """Windows as ranges of tokens.

    ``slots_from`` to ``slots_to`` are the tokens whose values the window
    reports, ``first`` to ``last`` the five-word windows it stands for, by
    their first words.
    """

    start: np.ndarray
    hash: np.ndarray
    slots_from: np.ndarray
    slots_to: np.ndarray
    first: np.ndarray
    last: np.ndarray


def windows(words: Words, tokens: Tokens, texts: int, width: int, reading: int, benchmark: bool) -> Windows:
    """All windows of a reading; of the templates only those with a placeholder.

    Templates with too few plain words are widened to the right, and once
    more to the left, as an item may begin or end there.

    A text with fewer than ``width`` tokens has one window, which can only
    equal another whole text; ``short_runs`` finds it within longer ones. If it has ``width`` words all the same, it is
    also looked for within documents, which have windows of that size too.
    """
    n = len(tokens.text)
    size = np.bincount(tokens.text, minlength=texts)
    edge = np.r_[0, np.cumsum(size)]
    low, high = edge[tokens.text], edge[tokens.text + 1]
    plain = np.r_[0, np.cumsum(tokens.kind == 0)]
    parts = []

    def add(start: np.ndarray, end: np.ndarray, slots_from=None, slots_to=None, first=None, last=None, whole: int = 0) -> None:
        parts.append((
            start, end, start if slots_from is None else slots_from, end if slots_to is None else slots_to,
            tokens.start[start] if first is None else first, tokens.start[end] - width if last is None else last, np.full(len(start), whole, np.uint64),
        ))

    for wide in range(width if reading == LITERAL else LEAST_PLAIN + 1, width + 1):
        start = np.arange(max(0, n - wide + 1))
        start = start[start + wide <= high[start]]
        if wide < width and benchmark:
            start = start[(size[tokens.text[start]] == wide) & (tokens.start[start + wide] - tokens.start[start] >= width)]
        held = plain[start + wide] - plain[start]
        few = start[held < LEAST_PLAIN]
        if reading != LITERAL:
            start = start[(held < wide) & (held >= LEAST_PLAIN)]
        add(start, start + wide)
    if reading != LITERAL and len(few):
        # The next window to the right (left) lies within a widened one that begins (ends) with a placeholder, and matches
        # wherever that does. It reports the other slots, so that long rows of numbers do not repeat them.
        place = np.r_[np.flatnonzero(tokens.kind == 0), n]
        end = place[np.minimum(plain[few] + LEAST_PLAIN - 1, len(place) - 1)] + 1
        start, end = few[end <= high[few]], end[end <= high[few]]
        slot = tokens.kind[start] > 0
        add(start, end, slots_to=np.where(slot, start + 1, end), last=np.where(slot, tokens.start[start + 1] - 1, tokens.start[end] - width))
        end = few + width
        at = plain[end] - LEAST_PLAIN
        start = np.where(at >= 0, place[np.maximum(at, 0)], -1)
        start, end = start[start >= low[few]], end[start >= low[few]]
        slot = tokens.kind[end - 1] > 0
        add(start, end, slots_from=np.where(slot, end - 1, start), first=np.where(slot, tokens.start[end - 1] - width + 1, tokens.start[start]))
    short = np.flatnonzero((size > 0) & (size < width))
    held = plain[edge[short + 1]] - plain[edge[short]]
    if reading != LITERAL:
        short = short[(held < size[short]) & (size[short] - held <= width - LEAST_PLAIN)]
    add(edge[short], edge[short + 1], whole=1)
    start, end, slots_from, slots_to, first, last, whole = (np.concatenate(x) for x in zip(*parts, strict=True))
    value = run_hashes(np.where(tokens.kind > 0, mix(tokens.kind), tokens.value), start, end)
    return Windows(start, np.where(whole > 0, mix(value + whole), value), slots_from, slots_to, first, np.maximum(first, last))


def short_runs(tokens: Tokens, texts: int, sizes: Iterable[int], whole: bool) -> Windows:
    """Runs of as many words as ``sizes`` has, once for each text that holds them; with ``whole`` only those that are a text."""
    size = np.bincount(tokens.text, minlength=texts)
    high = np.cumsum(size)[tokens.text]
    parts = []
    for wide in sizes:
        start = np.arange(max(0, len(tokens.text) - wide + 1))
        start = start[start + wide <= high[start]]
        if whole:
            start = start[size[tokens.text[start]] == wide]
        parts.append((start, run_hashes(tokens.value, start, start + wide)))
    start, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    return Windows(start, value, start, start, start, start)


def _slot_values(tokens: Tokens, found: Windows) -> pa.ListArray:
    """What stands in the placeholders that each window reports."""
    slot = np.flatnonzero(tokens.kind)
    before = np.r_[0, np.cumsum(tokens.kind > 0)]
    start, count = before[found.slots_from], before[found.slots_to] - before[found.slots_from]
    offsets = np.r_[0, np.cumsum(count)]
    at = np.repeat(start - offsets[:-1], count) + np.arange(offsets[-1])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.value[slot[at]].view(np.int64)))


def _window_rows(width: int, wanted: np.ndarray | None, sizes: list[int]):
    """Arrow function from (key, text) to one row per window, of those with a wanted hash if given.

    ``sizes`` are the lengths in words of items shorter than a window.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if wanted is not None:
            known = np.zeros(1 << 22, bool)
            known[wanted >> np.uint64(42)] = True
        for batch in batches:
            keys = batch.column(0)
            for first, last, raw, offsets in chunks(batch.column(1)):
                words = split_words(raw, offsets)
                if not len(words.start):
                    continue
                n_words = np.bincount(words.text, minlength=last - first)
                words_before = np.r_[0, np.cumsum(n_words)]
                for reading in (*READINGS, SHORT) if sizes else READINGS:
                    tokens = _tokens(words, LITERAL if reading == SHORT else reading)
                    if reading == SHORT:
                        found = short_runs(tokens, last - first, sizes, wanted is None)
                    else:
                        found = windows(words, tokens, last - first, width, reading, wanted is None)
                    if wanted is not None:
                        hit = np.flatnonzero(known[found.hash >> np.uint64(42)])
                        at = np.minimum(np.searchsorted(wanted, found.hash[hit]), len(wanted) - 1)
                        hit = hit[wanted[at] == found.hash[hit]]
                        if reading == SHORT:
                            hit = hit[np.unique(mix(found.hash[hit] + mix(tokens.text[found.start[hit]].astype(np.uint64))), return_index=True)[1]]
                        found = Windows(*(x[hit] for x in found))
                    text = tokens.text[found.start]
                    tokens_before = np.searchsorted(tokens.text, text)
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(text + first)),
                            pa.array(found.start - tokens_before, pa.int64()),
                            pa.array(found.hash.view(np.int64)),
                            pa.array(np.full(len(text), reading), pa.int32()),
                            _slot_values(tokens, found),
                            pa.array(found.first - words_before[text], pa.int64()),
                            pa.array(found.last - words_before[text], pa.int64()),
                            pa.array(n_words[text], pa.int64()),
                        ],
                        ["key", "position", "hash", "reading", "slots", "first", "last", "words"],
                    )

    return rows


#: Columns of a window beside its key.
WINDOW = "position bigint, hash bigint, reading int, slots array<bigint>, first bigint, last bigint, words bigint"


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, width: int) -> DataFrame:
    """Every window of every benchmark item, with the number of five-word windows of its item."""
    items = benchmark.where(F.col(item_col).isNotNull()).select(item_col, text_col).distinct()
    rows = items.mapInArrow(_window_rows(width, None, list(range(1, width))), f"key {dict(benchmark.dtypes)[item_col]}, {WINDOW}").withColumnRenamed("key", "item")
    sizes = rows.where(F.col("reading") == LITERAL).groupBy("item").agg(F.countDistinct("position").alias("windows"))
    return rows.join(sizes, "item")


def candidates(hits: DataFrame, items: DataFrame, least: float) -> DataFrame:
    """Pairs (key, item) of which all that hold ``least`` of an item's windows are part.

    Such a document lacks few of the item's windows, so it holds at least one
    of any set that is larger than that. For each item the set is made of the
    windows that the fewest documents hold: a phrase common to many items and
    documents then brings no pairs, unless an item is made of such phrases.
    """
    held = hits.groupBy("hash", "reading").agg(F.count("*").alias("docs"))
    spots = items.select("item", "windows", "hash", "reading", F.explode(F.sequence("first", "last")).alias("at")).distinct()
    spots = materialize(spots.join(held, ["hash", "reading"], "left"), "benchmark-spots")
    cost = spots.groupBy("item", "windows", "at").agg(F.coalesce(F.sum("docs"), F.lit(0)).alias("cost"))
    of_item = Window.partitionBy("item")
    cost = cost.withColumn("rank", F.row_number().over(of_item.orderBy("cost", "at"))).withColumn("all", F.count("*").over(of_item))
    rare = cost.where(F.col("rank") <= F.col("all") - F.ceil(F.lit(least) * F.col("windows")) + 1).select("item", "at")
    probes = spots.where("docs is not null").join(rare, ["item", "at"]).select("item", "hash", "reading").distinct()
    probes = broadcast_if_small(materialize(probes, "rare-windows"))
    return hits.select("key", "hash", "reading").join(probes, ["hash", "reading"]).select("key", "item").distinct()


def matched_texts(
    texts: DataFrame, benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text",
    width: int = 5, least: float = 0.8,
) -> DataFrame:
    """Benchmark items found in ``texts``, which has the columns ``key`` (a 64-bit text hash) and ``text``.

    Returns (key, item, share, reworded, words, alone). The tasks look windows
    up among the benchmark's hashes, at most ``HASHES_AT_ONCE`` at a time, and
    only the windows found are shuffled and joined with the benchmark.
    """
    spark = texts.sparkSession
    items = materialize(benchmark_windows(benchmark, item_col, text_col, width), "benchmark-windows")
    sizes = sorted(r.words for r in items.where(F.col("reading") == SHORT).select("words").distinct().collect())
    hashes = items.select("hash").distinct()
    passes = max(1, -(-hashes.count() // HASHES_AT_ONCE))
    hits = None
    for i in range(passes):
        part = hashes.where(F.pmod("hash", F.lit(passes)) == i).toPandas()["hash"].to_numpy(np.int64)
        wanted = np.sort(part.view(np.uint64))
        if not len(wanted):
            wanted = np.zeros(1, np.uint64)
        found = texts.select("key", "text").mapInArrow(_window_rows(width, wanted, sizes), f"key bigint, {WINDOW}").drop("first", "last", "words")
        hits = found if hits is None else hits.unionByName(found)
    hits = materialize(hits.distinct(), "window-hits")
    likely = candidates(hits, items, least).join(broadcast_if_small(items), "item")
    pairs = hits.alias("d").join(likely.alias("b"), ["key", "hash", "reading"]).select(
        "key", "b.item", "b.windows", "b.words", "reading", "first", "last", (F.col("d.position") - F.col("b.position")).alias("shift"),
        F.col("b.slots").alias("was"), F.col("d.slots").alias("now"),
    )
    alignment = ["key", "item", "reading", "shift"]
    slots = pairs.where(F.col("reading").isin(TEMPLATE, OPENING_NAMES)).select(*alignment, F.explode(F.arrays_zip("was", "now")).alias("slot"))
    values = slots.groupBy(*alignment, "slot.was").agg(F.min("slot.now").alias("one"), F.max("slot.now").alias("other"))
    unsteady = values.where("one <> other").select(*alignment).distinct()
    kept = pairs.drop("was", "now").join(unsteady, alignment, "left_anti").withColumn("at", F.explode(F.sequence("first", "last")))
    share = kept.groupBy("key", "item", "windows").agg(
        F.countDistinct("at").alias("found"), F.countDistinct(F.when(F.col("reading").isin(LITERAL, SHORT), F.col("at"))).alias("plain"),
        F.max("words").alias("words"), F.max(F.col("reading") != SHORT).alias("whole"),
    )
    return share.where(F.col("found") >= least * F.col("windows")).select(
        "key", "item", (F.col("found") / F.col("windows")).alias("share"), (F.col("plain") < least * F.col("windows")).alias("reworded"),
        "words", (F.col("whole") & (F.col("words") < width)).alias("alone"),
    )


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", **options
) -> DataFrame:
    """Pairs of documents and the benchmark items they hold.

    Returns (id, item, ``share`` of the item's windows found, ``reworded``:
    found only with other numbers, names or units, ``words``: length of the
    item, ``alone``: the item is shorter than a window and the document holds
    nothing else). Short items are found wherever they stand, also by chance,
    so callers may ask for a least length; other numbers or names are seen
    through only where they are the whole document. Repeated rows repeat
    their pairs; null or empty texts, and items without an id or a word,
    match nothing. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"))
    found = matched_texts(docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text")), benchmark, item_col, text_col, **options)
    return rows.join(found, "key").select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "reworded", "words", "alone")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", least_words: int = 5, **options) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; clean rows stay unchanged.

    Items of fewer than ``least_words`` words also stand in clean texts, and
    remove only documents that hold nothing else.
    """
    texts = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    found = matched_texts(texts, benchmark, **options).where((F.col("words") >= least_words) | F.col("alone"))
    found = materialize(found.select("key").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(text_col) == found["key"], "left_anti")
