"""Token ids against the published tokenizer library. Odd texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from orderlens.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(n):
    rng = random.Random(1)
    letters = "ab  '\n\r\t　\x85\x1c.,12½é́ßs𐐷re​\0"
    fixed = ["", "<|endoftext|>a <|endoftext|> <|endoftext", "don't  I'LL\n\n  x", "word " * 3000, "a" * 5000, "é" * 3000, "   \n "]
    return fixed + ["".join(rng.choice(letters) for _ in range(60)) for _ in range(n)]


def test_ids_match_the_library(spark, sf001):
    library, codec = Tokenizer.from_file(FILE), bpe.load_codec(FILE)
    stored = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").limit(300).collect()]
    for text in odd_texts(2000) + [t or "" for t in stored]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert codec.decode(ids) == text


def test_table(spark):
    texts = [*odd_texts(20), None]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)] + [(0, "", 1)], "doc_id long, text string, n_tokens int")
    library = Tokenizer.from_file(FILE)
    for row in bpe.token_report(docs).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    back = bpe.decode_ids(bpe.encode_texts(docs), text_col="back").collect()
    assert all(r.back == (r.text or "") for r in back) and len(back) == len(texts) + 1
    checked = bpe.encode_checked(docs)
    assert all(r.exact for r in checked.collect())
    assert checked.drop("exact").exceptAll(bpe.encode_texts(docs)).isEmpty()
    assert bpe.token_report(docs.limit(0)).collect() == []
