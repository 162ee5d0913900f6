"""Archive conversion: both ARC versions, synthesised headers, revisits, odd records.  All pages are made up."""

from __future__ import annotations

import gzip
import io

import pytest

from pairlab.llm.archives import archived_payloads, convert_archives, digest, read_arc, read_warc

V1 = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(version: int, pages: list[tuple[str, int | None, bytes]], http: bool = True) -> bytes:
    about, more = (V1, b"") if version == 1 else (V2, b" 200 abc - 17 old.arc")
    out = b"filedesc://old.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"
    for url, number, body in pages:
        head = b"HTTP/1.0 200 OK\r\n" + (b"X-Record-Number: %d\r\n" % number if number is not None else b"") + b"\r\n"
        block = (head if http else b"") + body
        out += url.encode() + b" 192.0.2.7 20010203040506 text/html" + more + b" %d\n" % len(block) + block + b"\n"
    return out


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_record_lines(version, pack):
    pages = [("http://a.example/x y", 1, b"one\nhttp://b 1 2 3 4\n"), ("http://b.example/", 2, b"")]
    got = list(read_arc(io.BytesIO(pack(arc(version, pages)))))[1:]
    assert [(r.url, r.ip, r.timestamp, r.block[r.payload_at:]) for r in got] == [(u, "192.0.2.7", "2001-02-03T04:05:06Z", b) for u, _, b in pages]
    assert all(r.whole for r in got)


def test_damaged_files():
    cut = arc(1, [("http://a.example/", 1, b"0123456789")])[:-5]
    assert not list(read_arc(io.BytesIO(cut)))[-1].whole
    with pytest.raises(ValueError, match="no record line"):
        list(read_arc(io.BytesIO(arc(1, []) + b"not a record\n")))


def test_equal_payloads_become_revisits(spark, tmp_path):
    pages = {1: b"same", 2: b"other", 3: b"", 4: b"same", 5: b"same", 6: b"", 7: "é".encode() * 100_000}
    half = [(f"http://x.example/{k}", k, body) for k, body in pages.items()]
    (tmp_path / "a.arc.gz").write_bytes(gzip.compress(arc(1, half[:4])))
    (tmp_path / "b.arc").write_bytes(arc(2, half[4:]))
    files = spark.createDataFrame([(f"file://{tmp_path}/a.arc.gz", 1), (f"file://{tmp_path}/b.arc", 2)], "path string, records int")
    made = convert_archives(files, str(tmp_path / "out"))
    got = {r.number: tuple(r)[1:] for r in archived_payloads(made).collect()}
    last = {body: k for k, body in pages.items()}
    assert got == {k: (len(b), digest(b), *(("response", None) if last[b] == k else ("revisit", last[b]))) for k, b in pages.items()}
    ids = set()
    for r in made.collect():
        with open(r.path, "rb", buffering=0) as file:
            for headers, block in read_warc(file):
                ids.add(headers["warc-record-id"])
                assert headers["warc-date"] == "2001-02-03T04:05:06Z"
                assert headers["warc-type"] != "revisit" or block.endswith(b"\r\n\r\n")
    assert len(ids) == len(pages) + 2
    apart = archived_payloads(convert_archives(files, str(tmp_path / "out2"), least_bytes=5))
    assert {r.record_type for r in apart.collect()} == {"response"}


def test_no_archives_and_plain_resources(spark, tmp_path):
    none = spark.createDataFrame([], "path string")
    assert archived_payloads(convert_archives(none, str(tmp_path / "out"))).collect() == []
    (tmp_path / "c.arc").write_bytes(arc(1, [("dns:x.example", None, b"192.0.2.1")], http=False))
    made = convert_archives(spark.createDataFrame([(str(tmp_path / "c.arc"),)], "path string"), str(tmp_path / "out3"))
    assert [tuple(r) for r in archived_payloads(made).collect()] == [(None, 9, digest(b"192.0.2.1"), "resource", None)]
