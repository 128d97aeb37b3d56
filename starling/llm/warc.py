"""Metadata and plain-text conversion records from WARC response records.

Each response gives two records of WARC 1.1. The metadata record lists what the
source said: the HTTP status and headers, the payload's digest as recorded and whether it is
right, character set, links and text length. The conversion record holds the page's text.
Both name the response in WARC-Refers-To, with its target URI and date, so a
reader gets from any text back to its source. Their own ids follow from the source's id, so
a repeated run, or a lost executor's repeated task, makes the same records.

A page of another type than text, or packed in a way that isn't known here (gzip and deflate are), has no
conversion record; its metadata record says so by having no text length.
A record that isn't a response gives nothing. A null, cut or unreadable record is
not dropped: it gives one row of type ``unreadable`` with the reason. Repeated responses give repeated records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField(n, t) for n, t in (
    ("record_type", T.StringType()), ("record_id", T.StringType()), ("refers_to", T.StringType()), ("target_uri", T.StringType()), ("date", T.StringType()),
    ("source_digest", T.StringType()), ("block_digest", T.StringType()), ("n_bytes", T.LongType()), ("record", T.BinaryType()))])

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|main|aside|blockquote|pre|form|dl|dt|dd|title|body|html)\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_LINK = re.compile(rb"<a\s[^>]*?href\s*=", re.I)
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def headers_of(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """The first line, the headers (continued lines joined) and what follows the empty line."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("no end of headers")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(n.strip(), v.strip()) for n, _, v in (line.partition(":") for line in lines)], body


def value(headers: list[tuple[str, str]], name: str) -> str | None:
    return next((v for n, v in headers if n.lower() == name), None)


def digest(data: bytes, like: str | None = None) -> str:
    """A labelled digest, by the algorithm and in the spelling of ``like``; SHA-1 in base 32 by default."""
    label, _, written = (like or "sha1:").partition(":")
    raw = hashlib.new(label.replace("-", "").lower(), data)
    return f"{label}:{raw.hexdigest() if len(written) == 2 * raw.digest_size else base64.b32encode(raw.digest()).decode().rstrip('=')}"


def unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:end].split(b";")[0] or b"0", 16)):
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size
    return b"".join(out)


def inflated(body: bytes) -> bytes:
    """Unpack deflate, which servers send with or without its zlib header."""
    try:
        return zlib.decompress(body)
    except zlib.error:
        return zlib.decompress(body, -zlib.MAX_WBITS)


UNPACK = {"gzip": gzip.decompress, "x-gzip": gzip.decompress, "deflate": inflated, "identity": bytes}


def decoded(body: bytes, headers: list[tuple[str, str]]) -> tuple[str | None, str | None]:
    """The payload as text, and the character set that its headers or the page name; None if it is no text or can't be unpacked."""
    kind = (value(headers, "content-type") or "text/html").split(";")[0].strip().lower()
    packing = [p.strip() for p in (value(headers, "content-encoding") or "").lower().split(",") if p.strip()]
    if not (kind.startswith("text/") or kind.endswith(("xml", "json"))) or not all(p in UNPACK for p in packing):
        return None, None
    if "chunked" in (value(headers, "transfer-encoding") or "").lower():
        body = unchunked(body)
    for p in reversed(packing):
        body = UNPACK[p](body)
    named = _CHARSET.search(value(headers, "content-type") or "") or _CHARSET.search(body[:2048].decode("latin-1"))
    charset = named[1].lower() if named else "utf-8"
    try:
        return body.decode(charset, "replace"), charset
    except LookupError:
        return body.decode("utf-8", "replace"), "utf-8"


def plain_text(page: str) -> str:
    """Visible text, one line for each block."""
    lines = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", page).replace("\n", " ")))).split("\n")
    return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)


def written(kind: str, source: list[tuple[str, str]], content_type: str, block: bytes) -> dict:
    """One derived record, serialised and as columns."""
    refers, uri, date = (value(source, n) for n in ("warc-record-id", "warc-target-uri", "warc-date"))
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers} {uri} {date}')}>"
    named = {"WARC-Type": kind, "WARC-Record-ID": own, "WARC-Date": date, "WARC-Target-URI": uri, "WARC-Refers-To": refers, "WARC-Refers-To-Target-URI": uri,
             "WARC-Refers-To-Date": date, "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{n}: {v}\r\n" for n, v in named.items() if v is not None) + "\r\n"
    return {"record_type": kind, "record_id": own, "refers_to": refers, "target_uri": uri, "date": date, "source_digest": value(source, "warc-payload-digest"),
            "block_digest": named["WARC-Block-Digest"], "n_bytes": len(block), "record": head.encode() + block + b"\r\n\r\n"}


def derived(record: bytes | None) -> list[dict]:
    """The metadata and conversion records of one response record."""
    try:
        version, source, block = headers_of(record or b"")
        if not version.startswith("WARC/"):
            raise ValueError("not a WARC record")
        if (value(source, "warc-type") or "").lower() != "response":
            return []
        size = int(value(source, "content-length") or 0)
        if len(block) < size:
            raise ValueError("the record is cut")
        status, sent, body = headers_of(block[:size])
        text, charset = decoded(body, sent)
        said = value(source, "warc-payload-digest")
        fields = [("http-status", status), *((f"http-header-{n.lower()}", v) for n, v in sent), ("source-payload-digest", said),
                  ("source-payload-digest-valid", said and str(digest(body, said) == said).lower()), ("charset", charset), ("outlinks", str(len(_LINK.findall(body))))]
        content = None if text is None else plain_text(text).encode("utf-8", "replace")
        about = "".join(f"{n}: {v}\r\n" for n, v in [*fields, ("text-length", None if content is None else str(len(content)))] if v is not None).encode()
        metadata = written("metadata", source, "application/warc-fields", about)
        return [metadata] if content is None else [metadata, written("conversion", source, "text/plain; charset=utf-8", content)]
    except (ValueError, OSError, EOFError, zlib.error) as error:
        return [dict.fromkeys(SCHEMA.names) | {"record_type": "unreadable", "record": str(error).encode()}]


def derive_records(responses: DataFrame, key: str, record: str = "record") -> DataFrame:
    """The derived records of every row, with the row's ``key``."""
    schema = T.StructType([responses.schema[key], *(f for f in SCHEMA.fields if f.name != key)])

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [derived(r.as_py()) for r in part.column(1)]
                rows = pa.array([i for i, records in enumerate(found) for _ in records], pa.int32())
                flat = [r for records in found for r in records]
                types = {"n_bytes": pa.int64(), "record": pa.binary()}
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), *(pa.array([r[n] for r in flat], types.get(n, pa.string())) for n in schema.names[1:])], names=schema.names)

    return responses.select(key, record).mapInArrow(run, schema)
