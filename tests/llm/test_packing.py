"""Packing against exhaustive search and the tokenizer library. All texts are made up for the tests."""

import os
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlens.llm import packing


@lru_cache(None)
def fewest(pieces, capacity):
    """Fewest sequences for a sorted tuple of lengths, by trying every set that goes with the longest."""
    if not pieces:
        return 0
    head, rest = pieces[-1], pieces[:-1]
    best = len(pieces)

    def grow(at, room, left):
        nonlocal best
        best = min(best, 1 + fewest(left, capacity))
        for i in range(at, len(rest)):
            if rest[i] <= room and rest[i] in left:
                out = list(left)
                out.remove(rest[i])
                grow(i + 1, room - rest[i], tuple(out))

    grow(0, capacity - head, rest)
    return best


def check_placements(counts, packer):
    """Every piece stands once, without gaps or overflow; returns the number of sequences."""
    spans, seen = defaultdict(list), Counter()
    for p in packer.placements:
        assert p.first == seen[p.length]
        seen[p.length] += p.bins * p.each
        for b in range(p.bins):
            spans[p.start + b] += [(p.offset + k * p.length, p.length) for k in range(p.each)]
    assert seen == Counter({k: n for k, n in counts.items() if n})
    for held in spans.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= packer.capacity
    assert len(spans) == packer.bins
    return packer.bins


@pytest.mark.parametrize("low", [1, 3, 6])
def test_fixed_sequences_leave_an_optimal_packing_possible(low):
    rng, fixed = random.Random(low), 0
    for _ in range(250):
        pieces = tuple(sorted(rng.randint(low, 20) for _ in range(rng.randint(1, 9))))
        packer = packing.Packer(Counter(pieces), 20)
        packer.reduce()
        fixed += packer.bins
        rest = tuple(sorted(Counter(packer.left).elements()))
        assert packer.bins + fewest(rest, 20) == fewest(pieces, 20), pieces
        packer.best_fit()
        assert check_placements(Counter(pieces), packer) <= fewest(pieces, 20) + 1
    assert fixed > 250


@pytest.mark.parametrize("scale", [1, 50_000])
def test_many_pieces_need_few_placements(scale):
    rng = np.random.default_rng(4)
    lengths = np.minimum(rng.lognormal(5.5, 1.2, 20_000).astype(int) + 1, 2048)
    counts = {k: n * scale for k, n in Counter(lengths.tolist()).items()}
    packer = packing.Packer(counts, 2048)
    packer.pack()
    least = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert packer.bins <= least * 1.001 + 2
    assert len(packer.placements) < 50_000
    if scale == 1:
        check_placements(counts, packer)


def test_documents_are_cut_packed_and_joined_exactly(spark):
    rng = random.Random(8)
    words = ["alpha", "beta", "naïve", "漢字", "x1", "\n", "gamma,"]
    texts = [None, "", "one", *(" ".join(rng.choices(words, k=rng.choice([3, 10, 40, 300]))) for _ in range(120)), "same text"] + ["same text"] * 40
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id int, text string, piece string").repartition(5)
    placed = packing.pack_documents(docs, capacity=64, end_id=0)
    assert dict(placed.dtypes)["doc_id"] == "int"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = placed.collect()
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        assert len(r.ids) == 4 * r.length <= 256 and (r.length == 64 or r.piece == 0)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert [r.piece for r in pieces] == list(range(len(pieces)))
    joined = {r.sequence_id: r.ids for r in packing.join_sequences(placed).collect()}
    for r in rows:
        assert joined[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)] == r.ids
    assert sum(map(len, joined.values())) == 4 * sum(r.length for r in rows)


def test_report_on_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    found = packing.packing_report(docs)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert found.count() == 0


def test_very_long_white_space_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_500_000 + "b<|endoftext|>"
    assert packing.encode(path, text).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
