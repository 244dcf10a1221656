"""Secrets and personal data against plain pattern searches. Every credential, number and address here is made up."""

import hashlib
import random
import re
import time

from orderlens.llm import pii, secrets

PIECES = [
    "token = ", "password:", "API_KEY=\"", "secret", "AKIA", "ABCDEFGH12345678", "0123456789abcdef" * 2, "deadbeef", " ", "\n", "é", "x",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (013) 555-9871", "+", "@", "a.b@c.de", "mail.example.org", "_d@e.f", "10.0.0.1",
    "300.1.2.3", ".5.6.7.8", "7", "-", ".", "(013) 555-9871", "ſecret:", "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----",
]


def made_up_texts(n=4000):
    rng = random.Random(5)
    return ["", *("".join(rng.choice(PIECES) for _ in range(rng.randint(1, 14))) for _ in range(n))]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_pii(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, rule, holds in rules for m in re.finditer(rule, text) if holds(m)]


def plain_secrets(text):
    rules = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    ]
    found = [(m.start(), i, k, m.end()) for i, (k, r, g, n) in enumerate(rules) for m in re.finditer(r, text, re.A) if len(m[g]) >= n]
    return [f"{k}:{s}:{e}" for s, _, k, e in sorted(found)]


def test_patterns_match_plain_search():
    for text in made_up_texts():
        assert pii.exact_spans(text) == plain_pii(text), text
        got = secrets.find_secrets(text, list(secrets.BASE))
        assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in got] == plain_secrets(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "f" * 300_000, "+1 " * 100_000, "token " * 50_000):
        started = time.process_time()
        pii.exact_spans(text)
        secrets.find_secrets(text, list(secrets.RULES))
        assert time.process_time() - started < 20


def test_secret_report(spark, tmp_path):
    texts = made_up_texts(60)
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s"), (900, None, None), (901, texts[5], None), (None, texts[7], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    ledger = str(tmp_path / "ledger")
    got = secrets.secret_report(docs, ledger=ledger).collect()
    want = []
    for doc, text, _ in rows:
        base = plain_secrets(text or "")
        counts = tuple(sum(b.startswith(k) for b in base) for k in secrets.BASE)
        want.append((doc, *counts, hashlib.sha256(",".join(base).encode()).hexdigest()))
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(want, key=str)
    held = spark.read.parquet(ledger).count()
    assert held == len({t or "" for _, t, _ in rows})
    secrets.secret_report(docs.unionByName(spark.createDataFrame([(7, "new", "")], docs.schema)), ledger=ledger).count()
    assert spark.read.parquet(ledger).count() == held + 1
    assert secrets.secret_report(docs.limit(0)).collect() == []


def test_changed_rule_scans_again(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(1, "token = abcdefgh1")], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    first = secrets.secret_report(docs, ledger=ledger).collect()
    monkeypatch.setitem(secrets.RULES, "assign", (2, *secrets.RULES["assign"][1:]))
    assert secrets.secret_report(docs, ledger=ledger).collect() == first
    assert sorted(len(r.rules) for r in spark.read.parquet(ledger).collect()) == [1, len(secrets.RULES)]


def test_masking(spark):
    docs = spark.createDataFrame([(1, "my token = abcdefgh1 ends", "a"), (2, "clean", "b"), (3, None, None)], "doc_id long, text string, spans string")
    out = secrets.mask_secrets(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.spans) for r in out.collect()) == [(1, "my [secret] ends", "a"), (2, "clean", "b"), (3, None, None)]


def test_repeated_number_is_linked(spark):
    lines = [f"call me at +1 ({100 + i}) 555-{1000 + i} or {i}.{i}.0.1 item 77{i:05d}" for i in range(100)]
    text = "reach us at +1 (013) 555-9871 any day. " + "plain words " * 4000 + "phone (013) 555-9871 or order 7755112233"
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*lines, text, text])] + [(None, None, 2)], "doc_id long, text string, n_ip int")
    rows = {r.doc_id: r for r in pii.personal_data_report(docs).collect()}
    at = text.index("(013)", 100)
    assert rows[100].spans == f"phone:12:29,phone:{at}:{at + 14}"
    assert rows[100].base_sha256 == hashlib.sha256(b"phone:12:29").hexdigest() and rows[100].n_phone == 1
    assert rows[None].spans == "" and rows[None].n_email == 0
    assert pii.personal_data_report(docs.limit(0)).collect() == []


def test_numbers_without_a_full_match_are_labelled():
    lines = [f"phone +1 ({100 + i}) 555-{1000 + i} and order 77{i:05d}" for i in range(100)]
    field = pii.fit_field(lines)
    assert pii.linked_spans("phone (013) 555-9871", [], field) == [("phone", 6, 20)]
    assert pii.linked_spans("order 7712345", [], field) == pii.linked_spans("no number", [], field) == []
    text = "a.b@c.de, phone (013) 555-9871, order 7712345"
    assert pii.linked_spans(text, pii.exact_spans(text), field) == [("phone", 16, 30)]
