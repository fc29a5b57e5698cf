"""Derived web-archive records: metadata and plain text made from archived responses.

Each response gives a metadata record that says what was taken from where, and, unless it is
binary, a conversion record with its text.  Both refer to the response, and the metadata also
to the conversion.  Record ids are made from the response's id, so a repeated run gives the
same records.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.tables import limit_batches

RECORD_END = "\r\n\r\n"
RECORDS = ("response_id bigint, record_id string, warc_type string, refers_to string, target_uri string, date string, "
           "source_digest string, digest string, content_type string, content_length bigint, "
           "source_headers array<struct<name:string,value:string>>, content string")

_UNSEEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)", re.I | re.S)
_BREAK = re.compile(r"</?(?:p|div|br|hr|li|ul|ol|dl|dt|dd|tr|table|h[1-6]|article|section|header|footer|nav|main|aside|"
                    r"blockquote|pre|title|head|body|form|figure|figcaption|option)\b[^>]*>", re.I)
_TAG = re.compile(r"</?[a-zA-Z!?][^>]*>")
_OPEN = re.compile(r"</?[a-zA-Z!?]")
_SPACE = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?\s*([\w.:-]+)", re.I)
_MARKS = [(codecs.BOM_UTF8, "utf-8-sig"), (codecs.BOM_UTF16_LE, "utf-16"), (codecs.BOM_UTF16_BE, "utf-16")]


def page_text(markup: str) -> str:
    """The text a reader sees: no scripts, styles or comments, a line for each block, entities resolved.

    A tag that never ends hides the rest, as in a browser.
    """
    seen = _UNSEEN.sub(" ", markup).replace("\n", " ")
    last = seen.rfind(">") + 1
    endless = _OPEN.search(seen, last)
    text = _TAG.sub("", _BREAK.sub("\n", seen[: endless.start()] if endless else seen))
    return _LINES.sub("\n", _SPACE.sub(" ", html.unescape(text))).strip()


def without_chunks(body: bytes) -> bytes:
    """A body without the sizes between its chunks, as far as they are whole."""
    out, at = [], 0
    while (end := body.find(b"\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0].strip() or b"0", 16)
        except ValueError:
            break
        if size < 0:
            break
        out.append(body[end + 1 : end + 1 + size])
        at = end + 1 + size + (2 if body[end + 1 + size : end + 3 + size] == b"\r\n" else 1)
        if not size:
            break
    return b"".join(out)


def unpacked(body: bytes, encodings: str) -> bytes:
    """A body without its compression; one that is cut short gives what can be read."""
    for name in reversed([e.strip().lower() for e in encodings.split(",")]):
        if name in ("gzip", "x-gzip", "deflate"):
            out = []
            while body:  # several members may follow each other
                reader = zlib.decompressobj(47 if name != "deflate" or body[:1] == b"x" else -15)
                try:
                    out.append(reader.decompress(body))
                except zlib.error:
                    break
                body = reader.unused_data
            body = b"".join(out)
    return body


def decoded(body: bytes, content_type: str) -> str:
    """Text in the character set that its first bytes, its header or the page name; else UTF-8 or Western European."""
    for mark, name in _MARKS:
        if body.startswith(mark):
            return body.decode(name, "replace")
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        name = codecs.lookup(named[1]).name if named else ""
        # Browsers read Latin-1 and ASCII as Windows-1252, and so do pages expect it.
        return body.decode("cp1252" if name in ("iso8859-1", "ascii") else name or "utf-8", "replace" if name else "strict")
    except (LookupError, UnicodeError):
        return body.decode("cp1252", "replace")


def text_of(body: bytes, content_type: str) -> str | None:
    """The plain text of a body, None for binary ones; what has no type is told by its content."""
    kind = content_type.partition(";")[0].strip().lower()
    if not kind:
        binary = b"\0" in body and not body.startswith(tuple(mark for mark, _ in _MARKS))
        kind = "application/octet-stream" if binary else "text/html" if body.lstrip()[:1] == b"<" else "text/plain"
    if "html" in kind or kind.endswith("xml"):
        return page_text(decoded(body, content_type))
    return decoded(body, content_type) if kind.startswith("text/") or kind.endswith(("json", "javascript")) else None


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def derive(response: dict) -> list[dict]:
    """The metadata record and, if there is text, the conversion record of one response."""
    headers = [h for h in response["headers"] or [] if h and h["name"]]

    def sent(name: str) -> str:
        return ", ".join(h["value"] or "" for h in headers if h["name"].strip().lower() == name)

    payload = response["payload"] or b""
    if "chunked" in sent("transfer-encoding").lower():
        payload = without_chunks(payload)
    found = sha1_digest(payload)
    source = "response/" + str(response["id"]) if response["id"] is not None else f"{response['url']} {response['date']} {found}"
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + source)}>" for kind in ("", "conversion", "metadata")}
    text = text_of(unpacked(payload, sent("content-encoding")), sent("content-type"))
    digest = response["digest"] or found
    about = [("source-status", response["status"]), ("source-payload-digest", digest)]
    if digest != found:
        about.append(("source-payload-digest-found", found))  # the payload is cut short or was changed
    contents = {}
    if text is not None:
        contents["conversion"] = ("text/plain", text)
        about += [("conversion-record-id", ids["conversion"]), ("conversion-digest", sha1_digest(text.encode("utf-8", "replace"))),
                  ("text-length", len(text))]
    about += [(f"source-header-{h['name'].strip()}", h["value"]) for h in headers]
    contents["metadata"] = ("application/warc-fields", "".join(f"{name}: {'' if v is None else v}\r\n" for name, v in about))
    return [{"response_id": response["id"], "record_id": ids[kind], "warc_type": kind, "refers_to": ids[""], "target_uri": response["url"],
             "date": response["date"], "source_digest": digest, "digest": sha1_digest(content.encode("utf-8", "replace")),
             "content_type": content_type, "content_length": len(content.encode("utf-8", "replace")), "source_headers": headers,
             "content": content.encode("utf-8", "replace").decode()} for kind, (content_type, content) in contents.items()]


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of archived responses.

    ``responses`` has response_id, url, fetched_at, status, headers (array of name and value),
    payload (the bytes as they were sent) and payload_digest.  Chunks, gzip and deflate
    compression and character sets are undone for the text.  ``refers_to`` is the record id of the
    response, ``source_digest`` its recorded payload digest or else the one found, and
    ``source_headers`` are its headers in order; the metadata record lists all of these.

    A payload cut short gives the text that can be read.  Null and empty payloads give an empty
    text, binary ones no conversion.  Responses without an id give records without one, repeated
    rows the same records again, and an empty table none.  Other columns are not read.  A response
    takes several times its unpacked size in a task.
    """
    limit_batches(responses.sparkSession)
    shape = responses.sparkSession.createDataFrame([], RECORDS).toArrow().schema

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = [row for response in batch.slice(start, 64).to_pylist() for row in derive(response)]
                yield pa.RecordBatch.from_pylist(rows, shape)

    date = F.date_format(F.to_utc_timestamp("fetched_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return responses.select(F.col("response_id").alias("id"), "url", date.alias("date"), "status", "headers", "payload",
                            F.col("payload_digest").alias("digest")).mapInArrow(convert, RECORDS)


def write_records(records: DataFrame, path: str) -> None:
    """Write derived records as gzipped archive files, one for each partition, each a single gzip stream."""
    fields = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Date", "date"), ("WARC-Block-Digest", "digest"),
              ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    lines = [F.concat(F.lit(f"{name}: "), F.col(column).cast("string")) for name, column in fields]  # null: no line
    records.select(F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(RECORD_END), "content").alias("value")) \
        .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
