"""Derive metadata and plain-text records from WARC response records.

Each response produces a ``metadata`` record, whose JSON contains the source's WARC and HTTP
headers, digests and links, and a ``conversion`` record with the extracted text. Both reference the
response, and the metadata also references the conversion. No shuffle is required, and record ids
are derived deterministically from the source, so a retried task writes identical bytes.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from spokehouse.llm.tasks import map_batches, bounded_slices
from spokehouse.llm.warc import Message, digest, verify_digest, format_record_header
from spokehouse.llm.web_pages import Page, read_page

COLUMNS = (
    "record_type",
    "record_id",
    "refers_to",
    "target_uri",
    "date",
    "source_head",
    "source_payload_digest",
    "block_digest",
    "head",
    "content",
)

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_STATUS = re.compile(r"HTTP/\S+\s+([0-9]{3})")


def build_derivatives(records: DataFrame) -> DataFrame:
    """Derive records from each response, returning ``COLUMNS`` plus the serialised ``record``.

    Reads the input ``record`` column, ignoring nulls, other record types and other columns. An
    unsuccessful or unreadable response produces only metadata, which reports the error; an empty
    page produces an empty conversion. A truncated or corrupted response is converted on a
    best-effort basis and flagged in its metadata. A response without an id is referenced by a
    digest of its bytes. Duplicate responses produce identical records.
    """
    arrow_type = pa.struct({name: pa.string() for name in COLUMNS})

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(batch["record"]):
                sources = batch["record"][chunk].drop_null().to_pylist()
                rows = [row for source in sources for row in derive_records(source)]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, arrow_type))

    schema = ", ".join(f"{name} string" for name in COLUMNS)
    derived = map_batches(
        records.select(col("record").cast("binary")), derive_batches, schema
    )
    return derived.withColumn("record", concat("head", "content").cast("binary"))


def derive_records(record: bytes) -> Iterator[dict[str, str | None]]:
    source = Message.parse(record)
    headers = source.by_name()
    if (
        not source.first_line.startswith("WARC/")
        or headers.get("warc-type") != "response"
    ):
        return
    is_http = source.body.startswith(b"HTTP/")
    response = (
        Message.parse(source.body) if is_http else Message("", "", [], source.body)
    )
    page, metadata = _parse_response(source, response)
    source_fields = {
        "refers_to": headers.get("warc-record-id") or f"<urn:{digest(record)}>",
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "source_head": source.head,
        "source_payload_digest": headers.get("warc-payload-digest")
        or digest(response.body),
    }
    conversion = (
        _build_derived_record("conversion", page.text, source_fields) if page else None
    )
    content = json.dumps(
        metadata | {"payload_digest": source_fields["source_payload_digest"]}
    )
    yield _build_derived_record(
        "metadata", content, source_fields, conversion and conversion["record_id"]
    )
    if conversion:
        yield conversion


def _parse_response(source: Message, response: Message) -> tuple[Page | None, dict]:
    headers = source.by_name()
    status_match = _STATUS.match(response.first_line)
    status = int(status_match[1]) if status_match else None
    page, error_message = None, None
    if status is None or not 200 <= status < 300:
        error_message = "not a successful HTTP response"
    else:
        try:
            page = read_page(response.by_name(), response.body)
        except ValueError as error:
            error_message = str(error)
    return page, {
        "warc_headers": source.fields,
        "http_status": status,
        "http_headers": response.fields,
        "complete": headers.get("content-length") == str(len(source.body)),
        "block_digest_holds": verify_digest(
            headers.get("warc-block-digest"), source.body
        ),
        "payload_digest_holds": verify_digest(
            headers.get("warc-payload-digest"), response.body
        ),
        "payload_length": len(response.body),
        "title": page and page.title,
        "links": page.links if page else [],
        "problem": error_message,
    }


def _build_derived_record(
    record_type: str,
    content: str,
    source_fields: dict,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode()
    block_digest = digest(block)
    record_uuid = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{source_fields['refers_to']} {record_type} {block_digest}"
    )
    header = format_record_header(
        [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", f"<{record_uuid.urn}>"),
            ("WARC-Date", source_fields["date"]),
            ("WARC-Target-URI", source_fields["target_uri"]),
            ("WARC-Refers-To", source_fields["refers_to"]),
            ("WARC-Concurrent-To", concurrent_to),
            ("WARC-Source-Payload-Digest", source_fields["source_payload_digest"]),
            ("WARC-Block-Digest", block_digest),
            ("Content-Type", _CONTENT_TYPES[record_type]),
            ("Content-Length", str(len(block))),
        ]
    )
    record_fields = {
        "record_type": record_type,
        "record_id": f"<{record_uuid.urn}>",
        "block_digest": block_digest,
    }
    return {**source_fields, **record_fields, "head": header, "content": content}
