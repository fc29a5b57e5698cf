"""Records derived from archived responses; all pages and headers are made up for the tests."""

import base64
import datetime as dt
import gzip
import hashlib
import itertools
import re
import time
import zlib

import pytest

from inkframe.llm import web_archive as W

SCHEMA = ("response_id bigint, url string, fetched_at timestamp, status int, headers array<struct<name:string,value:string>>, "
          "payload binary, payload_digest string, id string, date string, content string")
PAGE = """<!DOCTYPE html><title>A &amp; B</title><style>p{x}</style><script>var t="</p>";</script>
<!-- no --><p>Fish &lt;b&gt; <b>ch</b>ips<br>{} at 3 < 4</p>"""
WORDS = {"utf-8": "é мы 天气", "iso-8859-1": "é “ü”", "windows-1251": "мы ешь", "gb18030": "天气很好"}


def response(key, payload, digest=None, **headers):
    sent = [{"name": name.replace("_", "-"), "value": value} for name, value in headers.items()]
    return (key, "http://a.example/", dt.datetime(2026, 1, 5, 12), 200, sent, payload, digest, "x", "y", "z")


def derived(spark, rows):
    return {(r["response_id"], r["warc_type"]): r for r in W.derive_records(spark.createDataFrame(rows, SCHEMA)).collect()}


def chunked(body):
    parts = [body[i : i + 37] for i in range(0, len(body), 37)]
    return b"".join(b"%x;note\r\n%s\r\n" % (len(p), p) for p in [*parts, b""])


def digest(body):
    return "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_text_is_read_however_it_was_sent(spark):
    rows, want = [], {}
    packings = {"": bytes, "gzip": gzip.compress, "deflate": zlib.compress}
    for key, (charset, packing, in_chunks) in enumerate(itertools.product(WORDS, packings, (False, True))):
        body = packings[packing](PAGE.replace("{}", WORDS[charset]).encode(
            "cp1252" if charset == "iso-8859-1" else charset))
        headers = {"content_TYPE": f"text/html; charset={charset}", "Content_Encoding": packing} | ({"Transfer_Encoding": "chunked"} if in_chunks else {})
        rows.append(response(key, chunked(body) if in_chunks else body, None, **headers))
        want[key] = (WORDS[charset], digest(body))
    found = derived(spark, rows)
    assert len(found) == 2 * len(want)
    for key, (words, source_digest) in want.items():
        text, about = found[key, "conversion"], found[key, "metadata"]
        assert words in text["content"] and text["content"].startswith("A & B\n") and text["content"].endswith("at 3 < 4")
        assert text["source_digest"] == about["source_digest"] == source_digest and text["digest"] == digest(text["content"].encode())
        assert text["refers_to"] == about["refers_to"] and text["record_id"] in about["content"] and text["date"] == "2026-01-05T12:00:00Z"


def test_headers_digests_and_odd_payloads(spark):
    page = gzip.compress(("<p>" + " ".join(map(str, range(3000)))).encode())
    rows = [response(1, b"<p>x", "sha1:MADEUP", Set_Cookie="a", set_cookie="b"), response(2, None), response(3, b"\0\1", Content_Type="image/png"),
            response(4, page[: len(page) // 2], digest(page), Content_Encoding="gzip"), response(None, b"<p>y"), response(6, b"zz\r\nnot chunks", Transfer_Encoding="chunked"),
            response(7, b"-5\r\nabc", Transfer_Encoding="chunked"), response(8, b"plain <b>", Content_Type="text/plain; charset=nonsense"),
            (9, None, None, None, None, b"\xff\xfea\0", None, None, None, None)]
    found = derived(spark, rows)
    assert {key for key, kind in found if kind == "metadata"} == {1, 2, 3, 4, None, 6, 7, 8, 9}
    assert (3, "conversion") not in found and found[2, "conversion"]["content"] == "" and found[8, "conversion"]["content"] == "plain <b>"
    assert [tuple(h) for h in found[1, "metadata"]["source_headers"]] == [("Set-Cookie", "a"), ("set-cookie", "b")]
    assert "source-header-Set-Cookie: a\r\nsource-header-set-cookie: b\r\n" in found[1, "metadata"]["content"]
    assert found[1, "metadata"]["source_digest"] == "sha1:MADEUP" and f"found: {digest(b'<p>x')}" in found[1, "metadata"]["content"]
    assert found[4, "conversion"]["content"].startswith("0 1 2 3 ") and found[None, "conversion"]["content"] == "y"
    assert found[9, "conversion"]["content"] == "a"
    assert derived(spark, rows) == found and derived(spark, []) == {}


@pytest.mark.parametrize("piece", ["<a ", "</p ", "<!-- ", "<script ", "</script ", "<p>", "<", "&", " ", "\n "])
def test_long_broken_pages_take_no_time(piece):
    start = time.time()
    W.page_text("<p>start</p>" + piece * (1_000_000 // len(piece)))
    assert time.time() - start < 2


def test_written_archives(spark, tmp_path):
    records = W.derive_records(spark.createDataFrame([response(1, b"<p>one</p>two")], SCHEMA))
    W.write_records(records.coalesce(1), str(tmp_path / "out"))
    written = "".join(r["value"] for r in spark.read.text(str(tmp_path / "out"), wholetext=True).collect())
    assert len(re.findall(r"WARC/1\.1\r\n", written)) == 2 and "one\ntwo\r\n\r\n" in written
