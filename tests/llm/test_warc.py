"""Archives written and read back. All pages are made up for the tests."""

import base64
import hashlib

import pytest
import zstandard

from orderlens.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, least):
    body = "<html>" + "long page " * 300_000
    rows = [(1, "http://a.example/x y\n", "same text"), (4, None, "same text"), (2, "http://b.example/é", None), (3, "u", "")]
    rows += [(5, "u", "x\r\n\r\ny\0"), (6, "u", body), (6, "u", body), (None, "u", "alone"), (7, "u", "same text")]
    rows += [(i, "u", f"<p>page {i}</p>" * (i % 7)) for i in range(100, 400)]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, last int")
    got = sorted((tuple(r) for r in warc.archive_report(pages, least_bytes=least).collect()), key=str)
    want = []
    for page, _, html in rows:
        size = len((html or "").encode())
        ids = [p for p, _, h in rows if (h or "") == (html or "") and p is not None]
        other = len(ids) > 1 and max(ids) != page and size >= least
        want.append((page, size, digest(html), "revisit" if other else "response", max(ids) if other else None))
    assert got == sorted(want, key=str)


def test_payloads_survive(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "é\n" * 9), (2, "u", "b")], "page_id long, url string, html string")
    warc.write_pages(pages, str(tmp_path / "a"))
    assert {bytes(r.payload).decode() for r in warc.read_pages(spark, str(tmp_path / "a")).collect()} == {"é\n" * 9, "b"}
    assert warc.archive_report(pages.limit(0)).collect() == []


def test_reader_checks_frames():
    dictionary = warc.train_dictionary([f"<p>some text {i} of a page</p>".encode() * 5 for i in range(900)], 2000)
    assert dictionary
    writer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    record = warc.http_record("1", "u", b"text of a page", None, "2020-01-01T00:00:00Z")
    data = warc.dictionary_frame(dictionary) + writer.compress(record) * 2
    assert [r.block[-4:] for r in warc.read_archive(memoryview(data))] == [b"page", b"page"]
    packed = warc.dictionary_frame(zstandard.compress(dictionary)) + writer.compress(record)
    assert len(list(warc.read_archive(memoryview(packed)))) == 1
    wrong = record.replace(b"text of a page", b"text of a pag")
    for bad in (data[:-3], warc.dictionary_frame(dictionary) + writer.compress(wrong), data[:50], writer.compress(b"no record")):
        with pytest.raises((warc.ArchiveError, zstandard.ZstdError)):
            list(warc.read_archive(memoryview(bad)))
