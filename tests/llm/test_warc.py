"""Web archives: exact round trips; all pages are made up."""

import hashlib
import io
import os
import random

import pytest
import zstandard

from cellmetry.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, archive int"


@pytest.fixture(scope="module")
def pages():
    chance = random.Random(2)
    texts = ["é\r\n\r\nx" * 300, "a" * 1000, "a" * 999, None, "", "<p>" + "z" * 3_000_000]
    texts += ["".join(chance.choices("ab \r\n", k=chance.randrange(3000))) for _ in range(40)]
    rows = [(k, f"http://example.org/{k}\r\nX: y é", chance.choice(texts[:6] * 3 + texts)) for k in range(200)]
    return [*rows, (300, None, "a" * 1000), (300, None, "a" * 1000), (301, None, "a" * 999), (None, "u", "a" * 1000)]


def expected(pages):
    latest = {}
    for page, _, html in pages:
        if page is not None and len((html or "").encode()) >= 1000:
            latest[html] = max(page, latest.get(html, 0))
    for page, _, html in pages:
        if page is not None:
            data, first = (html or "").encode(), latest.get(html, page)
            kind = "response" if first == page else "revisit"
            yield page, kind, hashlib.sha1(data).hexdigest(), len(data), None if first == page else first, data if first == page else None


@pytest.mark.parametrize("hot", [0, 1000])
def test_round_trip(spark, tmp_path, pages, monkeypatch, hot):
    monkeypatch.setattr(warc, "HOT", hot)
    table = spark.createDataFrame([(*row, "d", 1) for row in pages], SCHEMA).repartition(3)
    index = warc.write_archives(table, f"file:{tmp_path}/out")
    got = warc.read_records(index).drop("url").collect()
    key = lambda row: tuple(map(str, row))
    assert sorted(((r.page_id, r.record_type, r.payload_digest, r.payload_bytes, r.refers_to, r.payload and bytes(r.payload) if r.payload is not None else None) for r in got), key=key) == sorted(expected(pages), key=key)
    one = warc.read_records(index.filter("page_id = 300"), payloads=False).collect()
    assert len(one) == 2 and {r.payload for r in one} == {None}


def test_archives_are_plain_zstandard_with_whole_records(spark, tmp_path, pages):
    table = spark.createDataFrame([(*row, "d", 1) for row in pages], SCHEMA).repartition(2)
    index = warc.write_archives(table, f"{tmp_path}/out").collect()
    found = 0
    for name in os.listdir(tmp_path / "out"):
        with open(tmp_path / "out" / name, "rb") as file:
            text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read()), read_across_frames=True).read()
        while text:
            head, rest = text.split(b"\r\n\r\n", 1)
            size = int(warc.parsed(head)["Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            text, found = rest[size + 4 :], found + 1
    assert found == len(index) == len(pages) - 1


def test_no_pages(spark, tmp_path):
    index = warc.write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/out")
    assert index.collect() == [] and warc.read_records(index).collect() == []


def test_damaged_payload_is_reported():
    good = warc.record("urn:a:1", "http://example.org", "2026-01-01T00:00:00Z", hashlib.sha1(b"text").hexdigest(), b"text", 4, None)
    assert warc.unpacked(good)[5] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        warc.unpacked(good.replace(b"text\r", b"tex_\r"))
