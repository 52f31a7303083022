"""Read and write web archive (WARC 1.1) records and files.

A ``record`` column holds a record's header and content block, without the trailing blank lines.
File I/O uses Spark's built-in data sources, so it works on any file system that Spark supports.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.llm.tasks import SLICE_SIZE, map_batches
from spokehouse.operators.frames import union_all

RECORDS_PER_FILE = 2000

# Files above this size with one of these extensions are streamed in chunks, not loaded whole.
WHOLE_FILE_BYTES = 64 * 2**20
STREAMED_EXTENSIONS = (".gz", ".warc", ".txt")

_RECORD_DELIMITER = "\r\n\r\nWARC/"
_BLANK_LINE = re.compile(rb"\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK = re.compile(r"[\r\n]+")
_CONTENT_LENGTH = re.compile(rb"content-length:\s*([0-9]{1,18})\s*", re.IGNORECASE)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_RECORD_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "record": pa.binary()}
)


@dataclass(frozen=True)
class Message:
    """A WARC record or an HTTP message: a start line, header fields, a blank line and a body."""

    head: str
    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        blank_line = _BLANK_LINE.search(data)
        head_end, body_start = (
            blank_line.span() if blank_line else (len(data), len(data))
        )
        head = data[:head_end].decode(errors="replace").removesuffix("\r")
        first_line, *lines = _HEADER_FOLD.sub(" ", head).split("\n")
        field_parts = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in field_parts if colon
        ]
        return cls(head, first_line.strip(), fields, data[body_start:])

    def by_name(self) -> dict[str, str]:
        """Map each lowercased field name to its first value."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def format_record_header(fields: Iterable[tuple[str, str | None]]) -> str:
    """Format a record header, including its closing blank line. Empty fields are omitted."""
    lines = (
        f"{name}: {_LINE_BREAK.sub(' ', value)}\r\n" for name, value in fields if value
    )
    return f"WARC/1.1\r\n{''.join(lines)}\r\n"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def verify_digest(declared: str | None, data: bytes) -> bool | None:
    """Check ``data`` against an ``algorithm:value`` digest in base32 or hex.

    Returns None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, value = (declared or "").lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if value == actual.hex():
        return True
    return value.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read each ``record`` from plain or gzipped files, with its ``archive`` and ``offset``.

    Offsets are in uncompressed bytes. Invalid data between records is skipped, and a record
    truncated by the end of its file is returned incomplete.

    Files larger than ``whole_file_bytes`` with one of the ``STREAMED_EXTENSIONS`` are streamed, so
    a task buffers only a few records regardless of file size. Among streamed files, only ``.gz``
    files may be compressed, and corrupt compressed data fails the job. All other files are loaded
    into memory as stored.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(
            zip(batch[0].to_pylist(), batch[1]) for batch in batches
        )
        rows, buffered_bytes = [], 0
        for file_path, file_chunks in groupby(chunks, itemgetter(0)):
            contents = (content.as_buffer() for _, content in file_chunks)
            for offset, record in split_records(next(contents), contents):
                rows.append(
                    {"archive": unquote(file_path), "offset": offset, "record": record}
                )
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    file_path = col("_metadata.file_path")
    file_size = col("_metadata.file_size")
    whole_files = spark.read.format("binaryFile").load(path)
    streamed = []
    for extension in STREAMED_EXTENSIONS:
        is_streamed = file_path.endswith(extension) & (file_size > whole_file_bytes)
        whole_files = whole_files.filter(~is_streamed)
        chunks = _read_ordered_chunks(spark, path, extension).filter(is_streamed)
        streamed.append(
            chunks.select(file_path, col("value").cast("binary").alias("content"))
        )
    files = union_all([whole_files.select(file_path, "content"), *streamed])
    return map_batches(
        files, extract_records, "archive string, offset bigint, record binary"
    )


def _read_ordered_chunks(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Scan ``path`` so that a single task reads all chunks of a file with this extension.

    Text inside a content block can look like a record boundary, and only the lengths of the
    preceding records distinguish the two. Spark never splits a compressed file, so a passthrough
    codec makes plain files non-splittable too.
    """
    # The option's name differs between plain and shaded builds of Hadoop.
    codec = getattr(spark._jvm, "org.apache.hadoop.io.compress.PassthroughCodec")
    codec_options = {
        "io.compression.codecs": codec.CLASSNAME,
        codec.OPT_EXTENSION: extension,
    }
    reader = spark.read if extension == ".gz" else spark.read.options(**codec_options)
    return reader.text(path, lineSep=_RECORD_DELIMITER)


def write_archives(
    records: DataFrame,
    path: str,
    compressed: bool = True,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write each non-null ``record`` to a new directory. Gzip applies per file, not per record."""
    options = {
        "lineSep": "\r\n\r\n",
        "compression": "gzip" if compressed else "none",
        "maxRecordsPerFile": records_per_file,
    }
    # The cast reinterprets the bytes without decoding them.
    raw = records.filter("record IS NOT NULL").select(col("record").cast("string"))
    raw.write.options(**options).text(path)


class _ChainedBufferReader(io.RawIOBase):
    """A file-like reader that lazily concatenates an iterable of buffers."""

    def __init__(self, buffers: Iterable[bytes | pa.Buffer]):
        self._waiting = filter(len, buffers)
        self._unread, self._position = memoryview(b""), 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, target: memoryview) -> int:
        unread = self._unread or memoryview(next(self._waiting, b"")).cast("B")
        count = min(len(target), len(unread))
        target[:count], self._unread = unread[:count], unread[count:]
        self._position += count
        return count


def split_records(
    content: bytes | pa.Buffer, remaining_chunks: Iterable[bytes | pa.Buffer] = ()
) -> Iterator[tuple[int, bytes]]:
    """Yield a file's ``(offset, record)`` pairs. A content block may span multiple chunks."""
    delimited_chunks = chain.from_iterable(
        (_RECORD_DELIMITER.encode(), chunk) for chunk in remaining_chunks
    )
    stream: BinaryIO = io.BufferedReader(
        _ChainedBufferReader(chain([content], delimited_chunks))
    )
    if bytes(content[:2]) == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    offset, parts = 0, []
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                offset, parts = stream.tell() - len(line), [line]
                _read_record_remainder(stream, parts)
                yield offset, b"".join(parts)
                parts = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        if parts:
            yield offset, b"".join(parts)


def _read_record_remainder(stream: BinaryIO, parts: list[bytes]) -> None:
    """Append a record's fields and block to ``parts`` in place, so partial reads survive errors."""
    remaining_bytes = 0
    for line in stream:
        parts.append(line)
        if not line.strip(b"\r\n"):
            break
        if length_match := _CONTENT_LENGTH.fullmatch(line):
            remaining_bytes = int(length_match[1])
    while remaining_bytes and (part := stream.read1(min(remaining_bytes, SLICE_SIZE))):
        parts.append(part)
        remaining_bytes -= len(part)
