"""Derive metadata and plain-text records from the responses of a web archive (WARC/1.1)."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from stayflow.llm.html_blocks import text_blocks

RECORD_SCHEMA = "record_id string, refers_to string, warc_type string, target_uri string, record binary, problem string"
Headers = list[tuple[str, str]]


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(data).digest()).decode()


def split_headers(data: bytes) -> tuple[str, Headers, bytes]:
    """First line, named fields in order (folded lines joined) and the rest after the empty line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in lines)], rest


def field(headers: Headers, name: str, default: str = "") -> str:
    return next((v for k, v in headers if k.lower() == name.lower()), default)


def build_record(headers: Headers, block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))])
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def inflated(data: bytes) -> bytes:
    """All parts of a compressed body; there may be several, one after another."""
    parts = []
    while data:
        part = zlib.decompressobj(47)
        parts.append(part.decompress(data))
        if not part.eof:
            raise ValueError("compressed body is cut off")
        data = part.unused_data.lstrip(b"\0")
    return b"".join(parts)


def decoded_payload(headers: Headers, body: bytes) -> bytes:
    """The body without its transfer and content encodings."""
    if "chunked" in field(headers, "Transfer-Encoding").lower():
        rest, parts = body, []
        while (line := rest.partition(b"\r\n"))[1] and (size := int(line[0].split(b";")[0] or b"0", 16)):
            parts.append(line[2][:size])
            rest = line[2][size + 2:]
        body = b"".join(parts)
    for coding in reversed(field(headers, "Content-Encoding").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = inflated(body)
        elif coding.strip() not in ("", "identity"):
            raise ValueError(f"unknown content encoding: {coding.strip()}")
    return body


def plain_text(kind: str, payload: bytes) -> str | None:
    """Text of an HTML or plain-text payload, a line a block; None for other kinds."""
    if not re.match(r"text/(html|plain)|application/xhtml", kind.lower() or "text/html"):
        return None
    charset = re.search(r"charset=[\"']?([\w.:-]+)", kind, re.I) or re.search(rb"<meta[^>]+charset=[\"']?([\w.:-]+)", payload[:4096], re.I)
    name = charset[1] if charset else "utf-8"
    try:
        text = payload.decode(name if isinstance(name, str) else name.decode(), "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return text if kind.lower().startswith("text/plain") else "\n".join(b.text for b in text_blocks(text))


def derive(record: bytes) -> list[tuple]:
    """The metadata record of one response, and its conversion if it has text; other records give none."""
    version, headers, rest = split_headers(record)
    if not version.startswith("WARC/") or not field(headers, "WARC-Record-ID"):
        raise ValueError("no WARC header")
    if field(headers, "WARC-Type").lower() != "response":
        return []
    source, uri, date = (field(headers, x) for x in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"))
    length = int(field(headers, "Content-Length", "-1"))
    if length < 0 or length > len(rest):
        raise ValueError("record is cut off")
    status, fields, body = split_headers(rest[:length])
    given, own = field(headers, "WARC-Payload-Digest"), digest(body)
    out = []

    def add(warc_type: str, kind: str, block: bytes) -> None:
        name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {warc_type}')}>"
        linked = [("WARC-Type", warc_type), ("WARC-Record-ID", name), ("WARC-Refers-To", source), ("WARC-Target-URI", uri), ("WARC-Date", date),
                  ("WARC-Block-Digest", digest(block)), ("Content-Type", kind)]
        out.append((name, source, warc_type, uri, build_record([x for x in linked if x[1]], block), None))

    kept = [("source-status", status), ("source-payload-digest", given or own)]
    if given.startswith("sha1:"):
        kept.append(("source-payload-digest-valid", str(given == own).lower()))
    kept += [(f"source-header-{k}", v) for k, v in fields]
    add("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in kept).encode())
    try:
        text = plain_text(field(fields, "Content-Type"), decoded_payload(fields, body))
    except (ValueError, zlib.error) as error:
        return [*out, (None, source, "conversion", uri, None, str(error))]
    if text is not None:
        add("conversion", "text/plain; charset=utf-8", text.encode("utf-8", "replace"))
    return out


def _derived(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    kinds = [pa.binary() if n == "record" else pa.string() for n in names]
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            rows = []
            for record in part.column("record").to_pylist():
                try:
                    rows += derive(record or b"")
                except (ValueError, zlib.error) as error:
                    rows.append((None, None, None, None, None, str(error)))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)


def derive_records(records: DataFrame) -> DataFrame:
    """Turn each response of a web archive (``record``: one whole WARC record) into linked records.

    A *metadata* record keeps the HTTP status, all HTTP headers and the payload digest, checked if it
    is SHA-1. A *conversion* record holds the plain text of HTML and text pages. Both name the response in
    ``WARC-Refers-To`` and keep its URI and date; their own ids follow from the response's, so that a repeated run
    gives equal records. Written one after another, the values of ``record`` are a valid WARC file.

    Returns ``record_id``, ``refers_to``, ``warc_type``, ``target_uri``, ``record`` and ``problem``. A null or damaged record
    gives one row with only ``problem`` set; a response whose body can't be decoded keeps its metadata record, and a row with
    ``problem`` takes the place of the conversion; records of other types give none; repeated ones repeat. Other columns
    are ignored.
    """
    return records.select("record").mapInArrow(_derived, RECORD_SCHEMA)
