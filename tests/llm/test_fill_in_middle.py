"""Rearranged texts against a direct computation over characters. All texts are made up for the tests."""

import hashlib
import re

import numpy as np
import pytest

from orderlens.llm import fill_in_middle as fim

TEXTS = [
    None, "", "\n", "one line", "one\ntwo\n", "\n\n\n", "é\nßx\n漢字\nlast 😀", "a<P>b\nc", "x\n<M>", "<\nS>\n", "a <\nP>b\n<S\n>",
    "\n".join(f"line {i} é{'😀' * (i % 3)}" for i in range(500)), "no break é" * 300, "tail\r\nunix\n\n  indented\n",
]


def expected(doc_id, text, unit="line"):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i * 8 : i * 8 + 8], 16) for i in range(4)]
    n = len(units)
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["line", "char"])
def test_forms_and_exact_restoration(spark, unit):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    out = fim.fill_in_middle(docs, unit=unit)
    got = {r.doc_id: r for r in out.select("*", fim.restore(out.fim.output, out.fim.form).alias("back")).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        assert tuple(got[doc_id].fim) == expected(doc_id, text, unit)
        assert got[doc_id].back == (text or "") and got[doc_id]["form"] == "kept"
    assert {r.fim.form for r in got.values()} == {"plain", "psm", "spm"}


def test_report_holds_digests(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in fim.fill_in_middle_report(docs).collect():
        n, form, prefix, middle, output = expected(r.doc_id, TEXTS[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (n, form, prefix, middle)
        assert r.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()


def test_share_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"a{i}\nb") for i in range(300)], "doc_id long, text string")
    forms = [r.fim.form for r in fim.fill_in_middle(docs, share=30, spm_share=0).collect()]
    assert set(forms) == {"plain", "psm"} and 50 < forms.count("psm") < 130
    assert fim.fill_in_middle_report(docs.limit(0)).count() == 0


def test_index_converts_between_characters_and_bytes():
    text = "ab é漢😀z" * 50 + "plain"
    index = fim.MultibyteIndex.of(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    in_bytes = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == in_bytes).all() and (index.to_chars(in_bytes) == chars).all()
    assert len(fim.MultibyteIndex.of(np.frombuffer(b"ascii only", np.uint8)).at_byte) == 0
