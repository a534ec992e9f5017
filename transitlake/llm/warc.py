"""Metadata and plain-text records derived from archived web responses.

Each WARC response gives a ``metadata`` record with its HTTP headers, title and
digests, and a ``conversion`` record with its text.  Both name the response in
WARC-Refers-To, and the conversion names the metadata record as concurrent, so
a derived file can be traced back record by record.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.tables import schema_with

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title\s*>|\Z)", re.S | re.I)
BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|header|footer|nav|main|pre|blockquote|hr|dd|dt)\b[^>]*>", re.I)
TAG = re.compile(r"<[a-zA-Z/!?][^>]*(?:>|\Z)")
BLANKS, LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n[ \n]*")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
#: Headers of a response that its derived records repeat.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Warcinfo-ID", "WARC-Identified-Payload-Type")


def plain_text(markup: str) -> str:
    """The visible text of an HTML page, one line for each block."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", HIDDEN.sub(" ", markup))))
    return LINES.sub("\n", BLANKS.sub(" ", text)).strip()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    return status, [(n.strip(), v.strip()) for n, c, v in (x.partition(":") for x in lines) if c], body


def decoded(body: bytes, content_type: str) -> str:
    named = CHARSET.search(content_type) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived(source: dict[str, str], block: bytes) -> Iterator[tuple[dict[str, str], str]]:
    """Headers and text of the records derived from one response."""
    status, http, body = http_parts(block)
    content_type = next((v for n, v in http if n.lower() == "content-type"), "")
    page = decoded(body, content_type)
    origin = source.get("WARC-Record-ID", "")
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, origin + kind)}>" for kind in ("metadata", "conversion")}
    title = TITLE.search(page)
    fields = [
        ("http-status", status),
        *((f"http-header-{n.lower()}", v) for n, v in http),
        ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
        ("source-block-digest", source.get("WARC-Block-Digest") or digest(block)),
        ("source-payload-digest", source.get("WARC-Payload-Digest") or digest(body)),
    ]
    texts = {"metadata": "".join(f"{n}: {v}\r\n" for n, v in fields), "conversion": plain_text(page)}
    types = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}
    for kind, text in texts.items():
        data = text.encode("utf-8", "replace")
        headers = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": origin}
        headers |= {name: source[name] for name in KEPT if source.get(name)}
        if kind == "conversion":
            headers["WARC-Concurrent-To"] = ids["metadata"]
        headers |= {"Content-Type": types[kind], "WARC-Block-Digest": digest(data), "Content-Length": str(len(data))}
        yield headers, data.decode()


def derive_records(responses: DataFrame, headers: str = "headers", block: str = "block") -> DataFrame:
    """Two derived records for each response: ``record_type``, ``record_headers`` and ``record_text``.

    ``headers`` is a map of the response's WARC headers, ``block`` its bytes: the HTTP
    status line, headers and body.  Null headers count as none and a null block as an
    empty one, which gives an empty text.  The other columns pass through to both
    records; repeated responses give repeated records.
    """
    more = "record_type string, record_headers map<string,string>, record_text string"
    kept = responses.drop("record_type", "record_headers", "record_text")
    schema = schema_with(kept.drop(headers, block), more)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                found = [
                    (i, *record)
                    for i, (h, b) in enumerate(zip(part.column(headers).to_pylist(), part.column(block).to_pylist()))
                    for record in derived(dict(h or ()), b or b"")
                ]
                rows = pa.array([i for i, _, _ in found], pa.int64())
                columns = [part.column(n).take(rows) for n in schema.names[:-3]]
                columns += [
                    pa.array([h["WARC-Type"] for _, h, _ in found], pa.string()),
                    pa.array([list(h.items()) for _, h, _ in found], pa.map_(pa.string(), pa.string())),
                    pa.array([text for _, _, text in found], pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    return kept.mapInArrow(convert, schema)


def record_lines(headers: str | Column = "record_headers", text: str | Column = "record_text") -> Column:
    """A record as it stands in a WARC file, but for the two line ends that close it."""
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"], F.lit("\r\n")))
    return F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, ""), F.lit("\r\n"), text)


def write_warc(records: DataFrame, path: str) -> None:
    """Writes derived records as gzipped WARC files, one for each partition."""
    lines = records.select(record_lines().alias("value"))
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
