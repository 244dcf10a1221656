"""Source differences against a direct count in Python. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderlens.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def expected(rows, least_docs, top):
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lang, source, terms = lang or "", source or "", terms_of(text)
        groups.add((lang, source))
        count[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        own = {s: count[lang, s] for l, s in groups if l == lang}

        def shares(c, kept=kept):
            total = sum(c[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, by_source = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for s, p in by_source.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode(), o) for o, q in by_source.items() if o != s]
            marks = [(whole[t] - p[t], t.encode(), t) for t in kept if own[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


def corpus(seed=5, n=400):
    rng = random.Random(seed)
    words = ["a", "The", "the", "eightlet", "ninelette", "sixteen" * 2 + "xx", "seventeen" + "letters1"[:8], "Éa", "漢字かな交じり文" * 3, "naïve"]
    words += ["w" * k for k in (7, 8, 9, 15, 16, 17, 31, 32, 33, 64, 65, 130)] + [f"{chr(97 + i)}{chr(97 + j)}" for i in range(6) for j in range(6)]
    rows = []
    for _ in range(n):
        source = rng.choice(["s1", "s1", "s1", "s2", "s3", None, "é"])
        text = "".join(rng.choice(words[: rng.choice([5, 20, 60])]) + rng.choice([" ", ", ", "1", "\n"]) for _ in range(rng.randrange(30)))
        rows.append((text or None, rng.choice(["en", "en", "de", None]), source))
    return rows + [("x" * 5000 + " end", "en", "s2"), ("", "fr", "lonely"), (None, "it", "one"), ("", "it", "two"), *[("same text here", "en", "s9")] * 40]


@pytest.mark.parametrize("blocks", [(4096, 256), (7, 2)])
def test_audit_equals_direct_count(spark, monkeypatch, blocks):
    monkeypatch.setattr(source_audit, "BLOCK_TERMS", blocks[0])
    monkeypatch.setattr(source_audit, "BLOCK_SOURCES", blocks[1])
    monkeypatch.setattr(source_audit, "SORTED_BYTES", 2000)
    rows = corpus()
    docs = spark.createDataFrame([(*r, "other") for r in rows], "text string, lang string, source string, item string").repartition(4)
    found = [tuple(r) for r in source_audit.audit_sources(docs, least_docs=10, top=6).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, 10, 6)


def test_empty_table_and_no_kept_terms(spark):
    docs = spark.createDataFrame(corpus(n=5), "text string, lang string, source string")
    assert source_audit.audit_sources(docs.limit(0)).count() == 0
    pairs = source_audit.audit_sources(docs, least_docs=1000).collect()
    assert pairs and all(r.part == "pair" and r.value == 0 for r in pairs)


def test_radix_order_sorts_stably():
    rng = np.random.default_rng(3)
    low, high = rng.integers(0, 2**63, 500, np.uint64) >> np.uint64(40), rng.integers(0, 3, 500).astype(np.uint32)
    assert (source_audit.radix_order([low, high]) == np.lexsort([low, high])).all()
