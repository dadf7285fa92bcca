"""Archives in the older format, made up for the tests, converted and read back."""

from __future__ import annotations

import gzip
import os
from io import BytesIO

from pyspark.sql import functions as F

from chargecast.llm.archives import arc_records, convert_archives, iso_date, payload_digest, payload_facts, read_warc

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def _arc(version: int, documents: list[tuple[str, str, bytes]]) -> bytes:
    more = b" 200 - - 0 made-up.arc" if version == 2 else b""

    def record(url: str, date: str, block: bytes) -> bytes:
        return f"{url} 192.0.2.7 {date} text/html".encode() + more + f" {len(block)}\n".encode() + block

    block = f"{version} 0 made up\n{V2 if version == 2 else V1}\n".encode()
    return b"\n".join([record("filedesc://made-up.arc", "20010203040506", block), *(record(*d) for d in documents)]) + b"\n"


def _page(number: int, payload: bytes) -> bytes:
    return f"HTTP/1.1 200 OK\r\nX-Number: {number}\r\n\r\n".encode() + payload


def test_both_versions_become_the_same_records():
    tricky = b"line\n\nhttp://x/ 192.0.2.7 20010203040506 text/html 5\nWARC/1.0\r\n\r\n\xff\x00"
    documents = [("http://a.example/a b", "19990101", _page(1, tricky)), ("dns:a.example", "20010101010101", b"a.example 1"),
                 ("http://a.example/", "bad", b"HTTP/1.0 200 OK")]
    records = [list(arc_records("x", BytesIO(_arc(version, documents)))) for version in (1, 2)]
    for info, page, name, bare in records:
        assert (info["type"], info["date"], info["uri"]) == ("warcinfo", "2001-02-03T04:05:06Z", "filedesc://made-up.arc")
        assert (page["type"], page["uri"], page["date"]) == ("response", "http://a.example/a b", "1999-01-01T00:00:00Z")
        assert page["payload"] == tricky and page["payload_digest"] == payload_digest(tricky)
        assert (name["type"], name["content_type"], name["payload"]) == ("resource", "text/html", b"a.example 1")
        assert (bare["payload"], bare["date"]) == (b"", info["date"])  # an unusable date gives way to the archive's
    assert iso_date("x") is None


def test_reading_goes_on_after_a_wrong_length():
    data = _arc(1, [("http://a/", "20010101", _page(1, b"one")), ("http://b/", "20010101", _page(2, b"two"))])
    found = list(arc_records("x", BytesIO(data.replace(b"text/html 46", b"text/html 40", 1))))
    assert len(found) == 3 and found[-1]["payload"] == b"two"
    assert [r["payload"] for r in arc_records("x", BytesIO(data[:-2]))][-1] == b"tw"
    assert list(arc_records("x", BytesIO(b"no archive\nat all 5\n"))) == []


def test_equal_payloads_are_kept_once(spark, tmp_path):
    payloads = [b"", b"", b"\xff\xfe\n\r\n", b"same", b"same", b"same" * 30_000] + [b"often"] * 40
    documents = [(f"http://a/{i}", f"200101{i + 1:02d}" if i < 28 else "20020101", _page(i, p)) for i, p in enumerate(payloads)]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "one.arc").write_bytes(_arc(1, documents[::2]))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(_arc(2, documents[1::2])))
    number = F.regexp_extract("head", r"X-Number: (\d+)", 1).cast("int")
    out = str(tmp_path / "warc")
    convert_archives(spark, str(tmp_path / "arc"), out, priority=number, min_bytes=1)
    records = read_warc(spark, out)
    assert records.where("type = 'warcinfo'").count() == 2 and records.where("NOT intact").count() == 0
    kept = {r["n"]: bytes(r["payload"]) for r in records.where("type = 'response'").select(number.alias("n"), "payload").collect()}
    assert kept == {i: p for i, p in enumerate(payloads) if p == b"" or p not in payloads[i + 1:]}
    facts = {r["n"]: r for r in payload_facts(records, {"n": number}).collect()}
    for i, payload in enumerate(payloads):
        last = max(j for j, p in enumerate(payloads) if p == payload)
        original = None if payload == b"" or i == last else last
        assert (facts[i]["payload_bytes"], facts[i]["payload_digest"]) == (len(payload), payload_digest(payload))
        assert (facts[i]["original"] and facts[i]["original"]["n"]) == original
        assert facts[i]["type"] == ("response" if original is None else "revisit")

    earliest = str(tmp_path / "earliest")
    convert_archives(spark, str(tmp_path / "arc"), earliest)
    facts = {r["n"]: r["type"] for r in payload_facts(read_warc(spark, earliest), {"n": number}).collect()}
    assert [facts[i] for i in range(6)] == ["response", "revisit", "response", "response", "revisit", "response"]
    os.mkdir(tmp_path / "none")
    convert_archives(spark, str(tmp_path / "none"), str(tmp_path / "nothing"))
    assert read_warc(spark, str(tmp_path / "nothing")).count() == 0
