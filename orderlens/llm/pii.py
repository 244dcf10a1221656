"""Personal data in documents: exact patterns, extended by a skip-chain conditional random field.

The patterns find e-mail, internet and phone addresses and payment cards in
their full written forms. The same number often returns later in a document
in a form that no pattern is sure of (a phone number without its country
code, a card number in odd groups). Each number-like mention is a node of a
random field; neighbours share a chain factor, mentions with the same digits
share a skip factor however far apart they stand, and loopy message passing
settles one labelling per document.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.grouping import content_sample

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"[+(]?[0-9](?:[ ().-]{0,3}[0-9])+")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[^\w]*$")
#: Digits that two mentions must share at their ends to be taken for the same number, and the fewest of a mention.
SAME_DIGITS = 7


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Each @ takes the longest name before it that no earlier address used."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def exact_spans(text: str) -> list[Span]:
    """Personal data in full written form, by kind and then start, in code points."""
    found = _emails(text)
    if not _DIGIT.search(text):
        return found
    if "." in text:
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
                found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def mentions(text: str) -> list[tuple[int, int, str]]:
    """Number-like stretches as (start, end, digits)."""
    found = ((*m.span(), re.sub("[^0-9]", "", m[0])) for m in _MENTION.finditer(text) if m.end() - m.start() >= SAME_DIGITS)
    return [x for x in found if len(x[2]) >= SAME_DIGITS]


def _features(text: str, start: int, end: int, digits: str) -> list[str]:
    before = _WORD_BEFORE.search(text[max(0, start - 30) : start])
    marks = "".join(sorted(set(re.sub("[0-9]", "", text[start:end]))))
    sound = 16 <= len(digits) <= 19 and _luhn(digits)
    return [f"length {min(len(digits), 20)}", f"marks {marks}", f"sound {sound}", f"after {before[1].lower() if before else ''}"]


def _labels(nodes: list[tuple[int, int, str]], base: list[Span]) -> list[int]:
    """The pattern that covers each mention, or none."""
    labels = [0] * len(nodes)
    for label, kind in enumerate(LABELS[1:], 1):
        spans = [(s, e) for k, s, e in base if k == kind]
        ends = [e for _, e in spans]
        for i, (start, end, _) in enumerate(nodes):
            at = bisect_right(ends, start)
            if not labels[i] and at < len(spans) and spans[at][0] < end:
                labels[i] = label
    return labels


def fit_field(texts: list[str], smoothing: float = 0.5) -> dict:
    """Log-potentials learned factor by factor from the pattern matches of sample texts."""
    counts, chain, prior = defaultdict(Counter), Counter(), Counter()
    for text in texts:
        nodes = mentions(text)
        labels = _labels(nodes, exact_spans(text)) if nodes else []
        chain.update(zip(labels, labels[1:], strict=False))
        prior.update(labels)
        for node, label in zip(nodes, labels, strict=True):
            for feature in _features(text, *node):
                counts[feature][label] += 1
    n, total = len(LABELS), sum(prior.values())
    share = np.array([(prior[k] + smoothing) / (total + n * smoothing) for k in range(n)])
    seen = {f: np.array([c[k] for k in range(n)]) for f, c in counts.items() if sum(c.values()) > 1 or f[0] != "a"}
    node = {f: np.log((c + n * smoothing * share) / (c.sum() + n * smoothing) / share).tolist() for f, c in seen.items()}
    pairs = np.array([[chain[a, b] + n * smoothing * share[b] for b in range(n)] for a in range(n)])
    pairs = np.log(pairs / pairs.sum(1, keepdims=True) / share)
    return {"prior": np.log(share).tolist(), "node": node, "chain": (pairs * 0.5).tolist(), "skip": 6.0}


def linked_spans(text: str, base: list[Span], field: dict, rounds: int = 20) -> list[Span]:
    """Mentions that the field labels as personal data and that no pattern covers.

    What a mention looks like and the word before it can suffice for a label,
    also where no pattern matches. Mentions with the same last digits are
    linked in a chain, so a number repeated n times has n - 1 skip factors.
    """
    nodes = mentions(text)
    if not nodes:
        return []
    labels = _labels(nodes, base)
    skips, last = [], {}
    for i, (_, _, digits) in enumerate(nodes):
        tail = digits[-SAME_DIGITS:]
        if tail in last:
            skips.append((last[tail], i))
        last[tail] = i
    k = len(LABELS)
    node = np.tile(np.array(field["prior"]), (len(nodes), 1))
    for i, (start, end, digits) in enumerate(nodes):
        for feature in _features(text, start, end, digits):
            node[i] += field["node"].get(feature, [0.0] * k)
        if labels[i]:
            node[i] = -50.0
            node[i, labels[i]] = 0.0
    node = np.maximum(node - node.max(1, keepdims=True), -50.0)
    for i, label in enumerate(labels):
        if not label:
            node[i] *= min(1.0, 4.0 / max(4.0, -node[i].min()))
    chain = [(i, i + 1) for i in range(len(nodes) - 1)]
    a, b = np.array(chain + skips, int).reshape(-1, 2).T
    factor = np.concatenate([np.tile(field["chain"], (len(chain), 1, 1)), np.tile(np.eye(k) * field["skip"], (len(skips), 1, 1))])
    source, target = np.r_[a, b], np.r_[b, a]
    factor = np.concatenate([factor, factor.transpose(0, 2, 1)])
    back = np.r_[np.arange(len(a)) + len(a), np.arange(len(a))]
    sent = np.zeros((len(source), k))
    for _ in range(rounds if len(a) else 0):
        belief = node.copy()
        np.add.at(belief, target, sent)
        held = (belief[source] - sent[back])[:, :, None] + factor
        top = held.max(1)
        new = top + np.log(np.exp(held - top[:, None]).sum(1))
        new = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
        done = np.abs(new - sent).max() < 1e-3
        sent = new
        if done:
            break
    belief = node.copy()
    np.add.at(belief, target, sent)
    best = belief.argmax(1)
    return [(LABELS[best[i]], s, e) for i, (s, e, _) in enumerate(nodes) if best[i] and not labels[i]]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{k}:{s}:{e}" for k, s, e in spans)


def personal_data(text: Column, field: dict) -> Column:
    """Struct column of counts by pattern, a digest of the pattern spans, and all spans."""
    kind = "struct<" + ",".join(f"n_{k}:bigint" for k in KINDS) + ",base_sha256:string,spans:string>"

    @F.arrow_udf(kind)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            base = exact_spans(text)
            spans = sorted([*base, *linked_spans(text, base, field)], key=lambda s: (KINDS.index(s[0]), s[1]))
            count = Counter(k for k, _, _ in base)
            rows.append((*(count[k] for k in KINDS), hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(spans)))
        columns = zip(*rows, strict=True) if rows else [[]] * 6
        types = [pa.int64()] * 4 + [pa.string()] * 2
        names = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return find(text)


def personal_data_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fit_docs: int = 5000
) -> DataFrame:
    """Personal data of every document.

    One row per input row: counts of pattern matches by kind, the SHA-256 of
    their spans, and all spans (pattern matches and linked mentions) as
    ``kind:start:end`` by kind and start. Null and empty texts have none. The
    field is fitted on about ``fit_docs`` texts; every text is searched in
    full. Other columns are ignored.
    """
    texts = sorted(r.text for r in content_sample(docs, text_col, fit_docs).where(F.col("text").rlike("[0-9]{3}")).collect())
    found = docs.select(F.col(id_col), personal_data(F.col(text_col), fit_field(texts)).alias("found"))
    return found.select(id_col, "found.*")
