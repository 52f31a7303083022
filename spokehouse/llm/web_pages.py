"""Extract a page's visible text, title and links from a raw HTTP response."""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa

# Payloads that decompress beyond this size are rejected as decompression bombs.
MAX_PAYLOAD_BYTES = 256 * 2**20

# The zlib window bits (with a header, then raw) or Arrow codec to try for each Content-Encoding.
_ZLIB_WBITS = dict.fromkeys(
    ("gzip", "x-gzip", "deflate"), (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS)
)
_ZLIB_WBITS |= {"br": ("brotli",), "zstd": ("zstd",)}

# Charsets that browsers decode with a superset encoding (WHATWG Encoding Standard).
_CHARSET_SUPERSETS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "tis-620": "cp874",
    "shift_jis": "cp932",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
}

# Elements that begin a new line of text, and those that link to another resource.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th title tr ul".split()
)
_LINK_TAGS = frozenset("a area iframe img link".split())

# Unclosed markup extends to the end of the page, as in a browser, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|template)(?![\w-]).*?(?:</\1[^>]*+>?|\Z)
    |(/?[a-z][^\s/>]*+)([^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?[^>=]*+)*+)>?
    |[!?][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LINK_TARGET = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)|'([^']*)|(\S+))""", re.IGNORECASE
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[^\n]*\n")
_SNIFFED_BYTES = 1024


class UnreadablePayload(ValueError):
    """The payload cannot be decoded to text."""


@dataclass(frozen=True)
class Page:
    text: str
    title: str | None = None
    links: list[dict[str, str]] = field(default_factory=list)


def read_page(headers: Mapping[str, str], body: bytes) -> Page:
    """Parse a response. Names in ``headers`` must be lowercase; content type defaults to HTML."""
    content_type = headers.get("content-type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        raise UnreadablePayload(f"no text in {media_type}")
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    body = _decompress(body, headers.get("content-encoding", "").lower())
    text = _decode_text(body, content_type)
    return Page(text) if media_type == "text/plain" else parse_html(text)


def parse_html(html: str) -> Page:
    """Parse HTML into one line of text per block element, skipping comments, scripts and styles."""
    first, *rest = _MARKUP.split(html)
    blocks, title, links = [[first]], None, []
    for tag, attributes, text in zip(rest[1::4], rest[2::4], rest[3::4]):
        name = tag.lower() if tag else ""
        if name.lstrip("/") in _BLOCK_TAGS:
            blocks.append([])
            if name == "title" and title is None:
                title = _normalise_text(text)
        elif name in _LINK_TAGS and (target := _LINK_TARGET.search(attributes)):
            links.append({"tag": name, "url": unescape(target[target.lastindex])})
        blocks[-1].append(text)
    lines = map(_normalise_text, filter(None, map("".join, blocks)))
    return Page("\n".join(filter(None, lines)), title, links)


def _normalise_text(text: str) -> str:
    return " ".join(unescape(text).split())


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it is not chunked.

    Crawlers often store an already decoded body with its original Transfer-Encoding header.
    """
    chunks, position = [], 0
    while (size_match := _CHUNK.match(body, position)) and (
        length := int(size_match[1], 16)
    ):
        position = size_match.end() + length
        chunks.append(body[size_match.end() : position])
    return b"".join(chunks) if chunks or size_match else body


def _decompress(body: bytes, encoding: str) -> bytes:
    if encoding in ("", "identity"):
        return body
    if encoding not in _ZLIB_WBITS:
        raise UnreadablePayload(f"unsupported content coding {encoding}")
    for wbits_or_codec in _ZLIB_WBITS[encoding]:
        try:
            decompressed = _decompress_at_most(
                body, wbits_or_codec, MAX_PAYLOAD_BYTES + 1
            )
        except (OSError, zlib.error):
            continue
        if len(decompressed) > MAX_PAYLOAD_BYTES:
            raise UnreadablePayload("the payload inflates beyond the limit")
        return decompressed
    raise UnreadablePayload(f"damaged {encoding} payload")


def _decompress_at_most(body: bytes, wbits_or_codec: int | str, size: int) -> bytes:
    if isinstance(wbits_or_codec, int):
        return zlib.decompressobj(wbits_or_codec).decompress(body, size)
    return pa.input_stream(pa.py_buffer(body), compression=wbits_or_codec).read(size)


def _decode_text(body: bytes, content_type: str) -> str:
    """Decode with browser charset precedence: BOM, HTTP header, in-page declaration, then UTF-8."""
    for charset in _declared_charsets(body, content_type):
        try:
            text = body.decode(
                _CHARSET_SUPERSETS.get(charset, charset), errors="replace"
            )
            return text.encode(errors="replace").decode("utf-8-sig")
        except (LookupError, ValueError):
            continue
    return body.decode(errors="replace")


def _declared_charsets(body: bytes, content_type: str) -> Iterator[str]:
    if body.startswith(codecs.BOM_UTF8):
        yield "utf-8"
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        yield "utf-16"
    yield from _named_charset(content_type.encode())
    # If the declaration is readable as ASCII, the page cannot be UTF-16, even if it says so.
    for charset in _named_charset(body[:_SNIFFED_BYTES]):
        yield "utf-8" if charset.startswith("utf") else charset


def _named_charset(declaration: bytes) -> list[str]:
    charset_match = _CHARSET.search(declaration)
    try:
        return [codecs.lookup(charset_match[1].decode()).name] if charset_match else []
    except LookupError:
        return []
