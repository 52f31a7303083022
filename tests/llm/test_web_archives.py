"""Tests for WARC files and their derivatives, using synthetic pages and simulated corruption."""

import base64
import gzip
import json
import zlib
from hashlib import sha1
from itertools import accumulate

import pyarrow as pa
import pytest

from spokehouse.llm import web_pages
from spokehouse.llm.derivatives import build_derivatives, derive_records
from spokehouse.llm.warc import Message, read_archives, split_records, write_archives
from spokehouse.llm.web_pages import parse_html
from spokehouse.operators.frames import literal_rows
from tests.comparison import assert_rows_equal

PAGE = (
    "<!DOCTYPE html><html><head><title>Café &amp; more</title><style>p{}</style>"
    "<script>var t='</p>';</script></head><body><!-- <p>hidden --><h1>One\n <b>head</b>ing</h1>"
    "<p title='a>b'>1 < 2<br><A HREF=\"/next?a=1&amp;b=2\">next</A></p></body></html>"
)
TEXT = "Café & more\nOne heading\n1 < 2\nnext"


def format_sha1_digest(data):
    return "sha1:" + base64.b32encode(sha1(data).digest()).decode()


def make_response_record(
    body=PAGE.encode(), headers="Content-Type: text/html", status=200, number=1
):
    block = f"HTTP/1.1 {status} X\r\n{headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:test:{number}>\r\n"
        "WARC-Date: 2024-05-06T07:08:09Z\r\nwarc-target-uri: http://a.example/\r\n"
        f"WARC-Block-Digest: {format_sha1_digest(block)}\r\nWARC-Payload-Digest: {format_sha1_digest(body)}\r\n"
        f"X-Note: folded\r\n  line\r\nX-Note: again\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def derived(record):
    """Return the parsed metadata and extracted text for a record."""
    content_by_type = {
        row["record_type"]: row["content"] for row in derive_records(record)
    }
    return json.loads(content_by_type["metadata"]), content_by_type.get("conversion")


def make_records_df(spark, records):
    rows = [(record, "extra", "extra") for record in records]
    return literal_rows(spark, rows, "record binary, content string, offset string")


@pytest.mark.parametrize("compressed", [False, True])
def test_archive_round_trip_preserves_records(spark, tmp_path, compressed):
    bodies = [
        b"",
        bytes(range(256)) * 20_000,
        b"\r\n\r\nWARC/1.0\r\n\r\n",
        PAGE.encode(),
    ]
    records = [make_response_record(body) for body in bodies] * 2
    write_archives(
        make_records_df(spark, [*records, None]), str(tmp_path / "in"), compressed, 3
    )
    actual = read_archives(spark, str(tmp_path / "in")).collect()
    assert sorted(row.record for row in actual) == sorted(records)


def test_streamed_and_whole_file_reads_return_same_records_and_offsets(spark, tmp_path):
    nested_warc = b"\r\n\r\n".join(
        [make_response_record(number=7), make_response_record(number=8), b"WARC/"]
    )
    bodies = [
        b"",
        nested_warc,
        bytes(range(256)) * 40_000,
        b"\r\n\r\n\r",
        PAGE.encode(),
    ]
    members = [
        b"junk\n",
        *(make_response_record(body) + b"\r\n\r\n" for body in bodies * 2),
    ]
    contents = {
        "by record.warc.gz": b"".join(map(gzip.compress, members)),
        "whole.warc.gz": gzip.compress(b"".join(members)),
        "plain.warc": b"".join(members),
    }
    expected = []
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
        for offset, member in zip(accumulate(map(len, members)), members[1:]):
            expected.append(
                (f"file:{tmp_path / name}", offset, sha1(member[:-4]).hexdigest())
            )
    for whole_file_bytes in (0, 2**30):
        actual_df = read_archives(spark, str(tmp_path), whole_file_bytes)
        assert_rows_equal(
            actual_df.selectExpr("archive", "offset", "sha1(record)"), expected
        )


@pytest.mark.parametrize("name", ["crawl.warc.gz", "crawl.warc", "part-0.txt"])
def test_reads_archive_exceeding_binary_file_max_length(
    spark, tmp_path, configure, name
):
    records = [
        make_response_record(b"\r\n\r\n" + make_response_record(), number=number)
        for number in range(50)
    ]
    content = b"\r\n\r\n".join(records)
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    configure({"spark.sql.files.maxPartitionBytes": 3000})
    configure({"spark.sql.sources.binaryFile.maxLength": 100})
    assert [
        row.record for row in read_archives(spark, str(tmp_path), 100).collect()
    ] == records


def test_derivatives_are_valid_linked_records(spark, tmp_path):
    request = make_response_record().replace(b"Type: response", b"Type: request")
    source_df = make_records_df(
        spark,
        [make_response_record(), make_response_record(), request, None, b"", b"junk"],
    )
    write_archives(build_derivatives(source_df), str(tmp_path / "out"))
    records = [
        row.record for row in read_archives(spark, str(tmp_path / "out")).collect()
    ]
    assert len(records) == 4
    conversion_record, metadata_record = map(Message.parse, sorted(set(records)))
    for message in (conversion_record, metadata_record):
        fields = message.by_name()
        assert fields["warc-refers-to"] == "<urn:test:1>"
        assert fields["warc-target-uri"] == "http://a.example/"
        assert fields["warc-date"] == "2024-05-06T07:08:09Z"
        assert fields["warc-block-digest"] == format_sha1_digest(message.body)
        assert fields["warc-source-payload-digest"] == format_sha1_digest(PAGE.encode())
    assert (
        metadata_record.by_name()["warc-concurrent-to"]
        == conversion_record.by_name()["warc-record-id"]
    )
    assert conversion_record.body.decode() == TEXT

    metadata = json.loads(metadata_record.body)
    assert metadata["warc_headers"][-3:-1] == [
        ["X-Note", "folded line"],
        ["X-Note", "again"],
    ]
    assert metadata["http_headers"] == [["Content-Type", "text/html"]]
    assert metadata["title"] == "Café & more"
    assert metadata["links"] == [{"tag": "a", "url": "/next?a=1&b=2"}]
    assert metadata["block_digest_holds"] and metadata["payload_digest_holds"]


def test_empty_input_produces_no_derivatives(spark, tmp_path):
    write_archives(make_records_df(spark, []), str(tmp_path / "none"))
    assert (
        build_derivatives(read_archives(spark, str(tmp_path / "none"))).collect() == []
    )


def test_decodes_http_encodings_and_charsets():
    gzipped = gzip.compress(PAGE.encode())
    chunked = b"a;x\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:10],
        len(gzipped) - 10,
        gzipped[10:],
    )
    for body, headers in [
        (chunked, "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"),
        (PAGE.encode(), "Transfer-Encoding: chunked"),
        (zlib.compress(PAGE.encode(), wbits=-15), "Content-Encoding: deflate"),
        (pa.compress(PAGE.encode(), "brotli", asbytes=True), "Content-Encoding: br"),
        (pa.compress(PAGE.encode(), "zstd", asbytes=True), "Content-Encoding: zstd"),
        (PAGE.encode("latin-1"), "Content-Type: TEXT/HTML; charset=ISO-8859-1"),
        (f"<meta charset='cp1252'>{PAGE}".encode("cp1252"), "Content-Type: text/html"),
        (PAGE.encode("utf-8-sig"), "Content-Type: text/html; charset=base64"),
    ]:
        assert derived(make_response_record(body, headers))[1] == TEXT
    assert (
        derived(make_response_record(b"<b> stays", "Content-Type: text/plain"))[1]
        == "<b> stays"
    )
    assert derived(make_response_record(b""))[1] == ""


@pytest.mark.parametrize(
    "text, written_in, header, in_page",
    [
        ("“5 €”", "cp1252", "ISO-8859-1", "utf-8"),
        ("镕", "gbk", "unheard-of", "gb2312"),
        ("①", "cp932", "Shift_JIS", ""),
        ("café", "utf-8-sig", "ISO-8859-1", ""),
        ("café", "utf-16", "", ""),
        ("café", "utf-8", "", "UTF-16"),
    ],
)
def test_mislabelled_charset_decoding_matches_browsers(
    text, written_in, header, in_page
):
    body = f"<meta charset='{in_page}'><p>{text}".encode(written_in)
    assert (
        derived(
            make_response_record(body, f"Content-Type: text/html; charset={header}")
        )[1]
        == text
    )


def test_responses_without_text_produce_only_metadata(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_PAYLOAD_BYTES", 100)
    for record, expected_error in [
        (make_response_record(status=404), "not a successful"),
        (
            make_response_record(headers="Content-Type: image/png"),
            "no text in image/png",
        ),
        (make_response_record(headers="Content-Encoding: compress"), "unsupported"),
        (make_response_record(headers="Content-Encoding: br"), "damaged"),
        (
            make_response_record(
                pa.compress(bytes(101), "zstd", True), "Content-Encoding: zstd"
            ),
            "beyond the",
        ),
        (make_response_record(b"\xff\xff", "Content-Encoding: gzip"), "damaged"),
        (
            make_response_record(gzip.compress(bytes(101)), "Content-Encoding: gzip"),
            "beyond the limit",
        ),
    ]:
        metadata, text = derived(record)
        assert text is None and expected_error in metadata["problem"]


def test_corruption_is_reported_and_invalid_bytes_are_skipped():
    metadata, text = derived(make_response_record()[:-40])
    assert text.startswith("Café") and not metadata["complete"]
    assert metadata["block_digest_holds"] is metadata["payload_digest_holds"] is False
    record_without_id = make_response_record().replace(
        b"WARC-Record-ID", b"X-Was-The-ID"
    )
    assert {row["refers_to"] for row in derive_records(record_without_id)} == {
        f"<urn:{format_sha1_digest(record_without_id)}>"
    }

    first = make_response_record()
    second = make_response_record(number=2)
    uncompressed = b"junk\n" + first + b"\r\n\r\nmore junk\n" + second[:-9]
    assert list(split_records(uncompressed)) == [
        (5, first),
        (len(first) + 19, second[:-9]),
    ]
    members = b"".join(
        gzip.compress(record + b"\r\n\r\n") for record in (first, second)
    )
    assert [record for _, record in split_records(members)] == [first, second]
    complete, truncated = (record for _, record in split_records(members[:-30]))
    assert complete == first and second.startswith(truncated)


@pytest.mark.parametrize(
    "opening", ["<!--", "<script>", "<a href='", "<p ", "<", "<a =", "&"]
)
def test_unclosed_markup_parses_in_linear_time(opening):
    assert parse_html("<p>start</p>" + opening * 200_000).text.startswith("start")
