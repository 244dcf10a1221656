"""Near-duplicate fingerprints against direct computation. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from orderlens.llm import simhash
from orderlens.llm.grouping import connected_components


def slow_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, bits):
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= bits and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.mark.parametrize("text", [None, "", "  \n", "One", "One two", "A b  C\tdÉ e f g", "x " * 500])
def test_fingerprint(text):
    assert simhash.fingerprint(None if text is None else text.encode(), 3) == slow_fingerprint(text)


@pytest.mark.parametrize("node_rows", [50_000, 20])
def test_links_connect_all_near_fingerprints(spark, node_rows):
    rng = random.Random(3)
    values = {0, 2**64 - 1}
    for _ in range(40):
        v = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 6])):
            values.add(v)
            for b in rng.sample(range(64), rng.choice([1, 2, 3])):
                v ^= 1 << b
    lead = rng.getrandbits(21) << 43
    values |= {lead | rng.getrandbits(12) for _ in range(150)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long"), 2, node_rows)
    assert all((r.a ^ r.b) & (2**64 - 1) >= 0 for r in links.collect())
    found = {r.node: r.root for r in connected_components(links).collect()}
    expected = groups(list(values), 2)
    together, same = {}, {}
    for v, s in zip(values, signed, strict=True):
        together.setdefault(expected[v], set()).add(s)
        same.setdefault(found.get(s, s), set()).add(s)
    assert sorted(map(sorted, together.values())) == sorted(map(sorted, same.values()))


def test_components_of_a_long_chain(spark):
    links = spark.range(400).selectExpr("(id * 7919) % 401 as a", "((id + 1) * 7919) % 401 as b")
    rows = connected_components(links).collect()
    assert {r.root for r in rows} == {0} and {r.node for r in rows} == set(range(1, 401))


def test_documents_with_odd_rows(spark):
    long = " ".join(f"w{i % 97}" for i in range(30_000))
    rows = [(5, "the quick brown fox jumps", "x"), (3, "The QUICK brown fox jumps", "x"), (7, None, None), (8, "", "x")]
    rows += [(None, "", None), (9, long, "x"), (9, long, "x"), (11, long + " end", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    want = sorted(((d, f"{slow_fingerprint(t):016x}", {5: 3, 3: 3, 9: 9, 11: 9}.get(d, 7)) for d, t, _ in rows), key=str)
    assert got == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, rows[1][1]), (7, None), (9, long)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []
    assert simhash.drop_near_duplicates(docs.limit(0)).collect() == []
