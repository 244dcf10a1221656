"""Fill-in-the-middle training texts: a cut-out middle moves to the end, so that a model learns to fill gaps."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import chunks

#: Markers before prefix, suffix and middle. Texts that hold one of them stay as they are.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = np.array(["plain", "psm", "spm"])

_RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"
_FIELDS = [("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())]


class MultibyteIndex(NamedTuple):
    """Where a UTF-8 buffer departs from one byte a character.

    Only characters of several bytes have an entry: their place in bytes and
    in characters, and the bytes in excess of one up to there. Between two
    entries both kinds of place run in step, so converting one takes a binary
    search and a subtraction, and ASCII text has an empty index.
    """

    at_byte: np.ndarray
    at_char: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, raw: np.ndarray) -> MultibyteIndex:
        at = np.flatnonzero(raw >= 0xC0)
        lead = raw[at]
        extra = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        excess = np.r_[0, np.cumsum(extra)]
        return cls(at, at - excess[:-1], excess)

    def to_chars(self, cuts: np.ndarray) -> np.ndarray:
        """Characters before each byte position, which must be a character's first byte or the end."""
        return cuts - self.excess[np.searchsorted(self.at_byte, cuts)]

    def to_bytes(self, cuts: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return cuts + self.excess[np.searchsorted(self.at_char, cuts)]


def _holds_marker(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts hold a marker."""
    found = np.zeros(len(offsets) - 1, bool)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        key = np.frombuffer(marker.encode(), np.uint8)
        at = np.flatnonzero(raw == key[0])
        at = at[at + len(key) <= len(raw)]
        for k in range(1, len(key)):
            at = at[raw[at + k] == key[k]]
        text = np.searchsorted(offsets, at, "right") - 1
        found[text[at + len(key) <= offsets[text + 1]]] = True
    return found


def _line_cuts(raw: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Lines of each text, and the byte position after as many of its lines as each draw asks for."""
    breaks = np.flatnonzero(raw == 10)
    first = np.searchsorted(breaks, offsets)
    start, end = offsets[:-1], offsets[1:]
    full = np.diff(first)
    open_end = (end > start) & (raw[np.maximum(end, 1) - 1] != 10) if len(raw) else np.zeros(len(start), bool)
    n, after = full + open_end, np.r_[breaks + 1, 0]
    cuts = []
    for draw in draws:
        units = draw % (n + 1)
        inner = np.where(units > 0, after[np.minimum(first[:-1] + units - 1, len(breaks))], start)
        cuts.append(np.where(units > full, end, inner))
    return n, cuts


def _char_cuts(index: MultibyteIndex, offsets: np.ndarray, draws: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Characters of each text, and the byte position after as many of its characters as each draw asks for."""
    edges = index.to_chars(offsets)
    n = np.diff(edges)
    return n, [index.to_bytes(edges[:-1] + draw % (n + 1)) for draw in draws]


def _rearrange(texts: pa.Array, draws: list[np.ndarray], unit: str, share: int, spm_share: int) -> pa.Array:
    columns: list[list] = [[] for _ in _FIELDS]
    for begin, stop, raw, offsets in chunks(texts):
        cut1, cut2, chosen, order = (d[begin:stop] for d in draws)
        index = MultibyteIndex.of(raw)
        n, cuts = _line_cuts(raw, offsets, [cut1, cut2]) if unit == "line" else _char_cuts(index, offsets, [cut1, cut2])
        low, high = np.minimum(*cuts), np.maximum(*cuts)
        plain = (offsets[1:] == offsets[:-1]) | _holds_marker(raw, offsets) | (chosen % 100 >= share)
        form = np.where(plain, 0, np.where(order % 100 < spm_share, 2, 1))
        edge, one, two = (index.to_chars(x) for x in (offsets[:-1], low, high))
        data, outputs = raw.tobytes(), []
        p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
        for kind, a, b, c, d in zip(form.tolist(), offsets[:-1].tolist(), low.tolist(), high.tolist(), offsets[1:].tolist(), strict=True):
            if kind == 0:
                outputs.append(data[a:d])
            elif kind == 1:
                outputs.append(b"".join((p, data[a:b], s, data[c:d], m, data[b:c])))
            else:
                outputs.append(b"".join((s, data[c:d], p, data[a:b], m, data[b:c])))
        columns[0].append(pa.array(n, pa.int64()))
        columns[1].append(pa.array(FORMS[form], pa.string()))
        columns[2].append(pa.array(one - edge, pa.int64(), mask=plain))
        columns[3].append(pa.array(two - one, pa.int64(), mask=plain))
        columns[4].append(pa.array(outputs, pa.binary()).cast(pa.string()))
    whole = [pa.concat_arrays(parts) if parts else pa.array([], kind) for parts, (_, kind) in zip(columns, _FIELDS, strict=True)]
    return pa.StructArray.from_arrays(whole, [name for name, _ in _FIELDS])


def draws(id_col: str, seed: int) -> list[Column]:
    """Four 32-bit numbers that depend only on the seed and the id: the first groups of its SHA-256. A null id is empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "fim",
    unit: str = "line", seed: int = 7, share: int = 100, spm_share: int = 50,
) -> DataFrame:
    """``docs`` with a struct column of each text's rearranged form.

    Two cuts drawn from seed and id split a text into prefix, middle and
    suffix between lines (``unit="line"``) or characters (``"char"``).
    ``share`` percent of texts are rearranged, ``spm_share`` percent of these
    with the suffix first. Fields: ``n`` (units), ``form`` (``psm``, ``spm``
    or ``plain``), ``prefix_chars``, ``middle_chars`` and ``output``.

    Null and empty texts and texts that hold a marker stay plain, without
    lengths of parts. Repeated ids get the same draws. Other columns are kept;
    one named ``out_col`` is replaced.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit must be 'line' or 'char', got {unit!r}")

    def rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        return _rearrange(texts, [x.to_numpy(zero_copy_only=False) for x in (a, b, c, d)], unit, share, spm_share)

    return docs.withColumn(out_col, F.arrow_udf(rearrange, _RESULT)(F.col(text_col), *draws(id_col, seed)))


def restore(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form.

    No part holds a marker and no marker ends in what another begins with, so
    each occurs exactly once in a rearranged text.
    """
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    body = F.substring(head, len(PREFIX) + 1, 2**31 - 1)
    psm = F.concat(F.substring_index(body, SUFFIX, 1), middle, F.substring_index(body, SUFFIX, -1))
    spm = F.concat(F.substring_index(body, PREFIX, -1), middle, F.substring_index(body, PREFIX, 1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each document was cut, with digests of its rearranged text and of the text restored from that."""
    found = fill_in_middle(docs.select(id_col, text_col), id_col, text_col)
    return found.select(
        id_col, "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
