"""Secrets in every version of every file, scanned once per distinct content and rule version."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import new_run_dir, path_exists

#: Kind -> (version, pattern, group whose length counts, least length), in the order in which ties are listed.
#: A match that is too short is dropped; the search goes on behind it. Raise the version when a rule changes.
RULES = {
    "assign": (
        1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    "access": (1, r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (1, r"[0-9a-f]{32,}", 0, 32),
    "private_key": (1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", 0, 1),
    "signed_token": (1, r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0, 1),
}
#: Characters without which a pattern cannot match; texts without them skip it.
NEEDS = {"assign": ":=", "access": "K", "hex": "0123456789abcdef", "private_key": "-", "signed_token": "J"}
BASE = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_patterns = {kind: re.compile(rule[1], re.ASCII) for kind, rule in RULES.items()}


def find_secrets(text: str, kinds: list[str]) -> list[dict]:
    """Spans of the given kinds in code points, by start and then by rule order."""
    found = []
    for order, (kind, (_, _, group, least)) in enumerate(RULES.items()):
        if kind in kinds and any(c in text for c in NEEDS[kind]):
            for m in _patterns[kind].finditer(text):
                if m.end(group) - m.start(group) >= least:
                    found.append((m.start(), order, kind, m.end()))
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _scan(texts: pa.Array, rules: pa.Array) -> pa.Array:
    found = []
    for text, wanted in zip(texts.to_pylist(), rules.to_pylist(), strict=True):
        found.append(find_secrets(text, [r.rpartition(":")[0] for r in wanted]))
    return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_blobs(versions: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan what the ledger at path ``ledger`` has not seen, add it there, and return the whole ledger.

    A ledger row holds a content address (``blob``, the SHA-256 of a text),
    the rules that were applied to it as ``kind:version``, and the spans
    found. Only contents or rule versions that are new are scanned, each
    content once however many versions carry it: copies are dropped inside
    each task before the shuffle. A rerun after a failure scans what is
    missing. Null texts count as empty.
    """
    spark = versions.sparkSession
    rules = F.array(*(F.lit(f"{kind}:{rule[0]}") for kind, rule in RULES.items()))
    blobs = versions.select(_blob(F.col(text_col)).alias("blob"), F.coalesce(text_col, F.lit("")).alias("text"))
    blobs = blobs.withColumn("rules", rules)
    if path_exists(spark, ledger):
        past = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("past"))
        blobs = blobs.join(past, "blob", "left").withColumn(
            "rules", F.array_except("rules", F.coalesce("past", F.array().cast("array<string>")))
        )
        blobs = blobs.where(F.size("rules") > 0).drop("past")
    once = blobs.groupBy("blob").agg(F.first("text").alias("text"), F.first("rules").alias("rules"))
    once.select("blob", "rules", F.arrow_udf(_scan, SPANS)("text", "rules").alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger)


def findings(versions: DataFrame, ledger: DataFrame, text_col: str = "text") -> DataFrame:
    """``versions`` with the column ``spans``: what current rules found in each row's text (null if nothing)."""
    current = [f"{kind}:{rule[0]}" for kind, rule in RULES.items()]
    spans = (
        ledger.where(F.size("spans") > 0)
        .select("blob", "rules", F.explode("spans").alias("span"))
        .where(F.exists("rules", lambda r: r.isin(current) & r.startswith(F.concat("span.kind", F.lit(":")))))
    )
    order = F.array(*(F.lit(kind) for kind in RULES))
    spans = spans.groupBy("blob").agg(
        F.array_sort(
            F.collect_set(F.struct("span.start", F.array_position(order, F.col("span.kind")).alias("rank"), "span.kind", "span.end"))
        ).alias("spans")
    )
    rows = versions.withColumn("_blob", _blob(F.col(text_col)))
    return rows.join(spans.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts by base rule, a digest of the base spans, and all spans.

    Spans read ``kind:start:end`` in code points, end exclusive, by start
    and then rule order, joined by commas. Repeated rows keep their rows,
    null texts are empty, other columns are ignored. Without a ``ledger``
    path the run starts a new one in the shared folder.
    """
    seen = scan_new_blobs(docs.select(text_col), ledger or new_run_dir(docs.sparkSession, "secret-ledger"), text_col)
    rows = findings(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), seen).drop("text")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:int,rank:bigint,kind:string,end:int>>"))
    text_of = lambda chosen: F.concat_ws(",", F.transform(chosen, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return rows.withColumn("spans", spans).select(
        F.col("id").alias(id_col),
        *(count(kind) for kind in BASE),
        F.sha2(text_of(F.filter("spans", lambda s: s.kind.isin(*BASE))), 256).alias("base_sha256"),
        text_of(F.col("spans")).alias("spans"),
    )


def _masked(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        parts, end = [], 0
        for span in found or []:
            if span["start"] >= end:
                parts += [text[end : span["start"]], "[secret]"]
            end = max(end, span["end"])
        out.append(text if not parts else "".join(parts) + text[end:])
    return pa.array(out, pa.string())


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; rows, other columns and clean texts stay as they are."""
    seen = scan_new_blobs(docs.select(text_col), new_run_dir(docs.sparkSession, "secret-ledger"), text_col)
    held = findings(docs.withColumnRenamed("spans", "_own_spans") if "spans" in docs.columns else docs, seen, text_col)
    masked = held.withColumn(text_col, F.when(F.col("spans").isNull(), F.col(text_col)).otherwise(F.arrow_udf(_masked, "string")(text_col, "spans")))
    masked = masked.drop("spans").withColumnRenamed("_own_spans", "spans")
    return masked.select(*docs.columns)
