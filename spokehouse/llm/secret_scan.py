"""Detect and mask credentials in text.

Three regex patterns flag likely secrets: an assignment to a credential-like name (``assign``), an
access key id (``access``) and a long hex string (``hex``). Base64 and hex runs are also treated as
candidates for validation. They are decoded and reported only if the bytes parse as a
``private_key`` or ``signed_token``, or are text that contains one. Certificates, public keys and
other encoded data are ignored, regardless of their armour headers. No shuffle is required.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from spokehouse.llm.key_formats import from_base64, is_signed_token, private_key_length
from spokehouse.llm.tasks import map_values

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

MASK = "[SECRET]"

# Maximum levels of nested encoding, e.g. a configuration file embedded in another.
MAX_ENCODING_DEPTH = 3

_NAME = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
_ASSIGNMENT = re.compile(
    _NAME + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_MIN_ASSIGNED_LENGTH = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Encoded runs can span indented lines, including escaped line breaks in JSON strings.
_LINE_BREAK = r"(?:[\r\n]|\\[rn])+[ \t]*"
_BASE64_DIGIT = r"[A-Za-z0-9+/_-]"
_NON_ARMOUR_DIGIT = r"(?:[A-Za-z0-9+/_]|-(?!----))"
_HEX_DIGIT = r"[0-9A-Fa-f]"

# Minimum number of digits in a run, counted across all of its lines.
_MIN_RUN = 40


def _run_pattern(digit: str, separator: str) -> str:
    return rf"(?=(?:{digit}(?:{separator})?+){{{_MIN_RUN}}}){digit}++(?:{separator}{digit}++)*+"


_BASE64_RUN = re.compile(
    rf"(?!-|(?<=\\)[rn]){_run_pattern(_NON_ARMOUR_DIGIT, _LINE_BREAK)}={{0,2}}"
)
_HEX_RUN = re.compile(_run_pattern(_HEX_DIGIT, _LINE_BREAK))
_LINE = re.compile(rf"(?:{_LINE_BREAK})?({_BASE64_DIGIT}+)")
_DOTTED_RUN = re.compile(r"(?<![\w-])[\w-]++(?:\.[\w-]*+){2,}", re.ASCII)

# Separators between a key's lines in flattened pages, comments, quoted email and string literals.
_GAP = r"""(?:\s(?:[\s#>*]|//\s)*+|(?:\\[rn])*+["'][\s+,.\\]*+b?["'])"""

# Ordinary prose also matches with these separators, so require a base64-encoded key header: a DER
# sequence, the OpenSSH magic string, or an OpenPGP secret-key tag with any length and a version.
_KEY_OPENINGS = (
    ["M", "[A-P]"],
    list("b3Bl"),
    *(["[lx]", *[_BASE64_DIGIT] * num_digits, "[EFG]"] for num_digits in (2, 6)),
    *(["[lx]", *[_BASE64_DIGIT] * num_digits, "B"] for num_digits in (3, 7, 11)),
)
_KEY_OPENING = "|".join(f"{_GAP}?".join(digits) for digits in _KEY_OPENINGS)
_FRAGMENTED_RUN = re.compile(
    rf"(?:(?<![A-Za-z0-9+/_])|(?<=\\[rn]))(?={_KEY_OPENING}){_run_pattern(_NON_ARMOUR_DIGIT, _GAP)}={{0,2}}"
)
_FRAGMENTED_LINE = re.compile(rf"{_GAP}?({_BASE64_DIGIT}+)")

# Every match and candidate contains one of these, so a single fast pass filters out most texts.
_PREFILTER_PATTERN = (
    rf"(?i:{_NAME})|AKIA|[0-9a-f]{{16}}|(?:{_BASE64_DIGIT}(?:{_LINE_BREAK})?){{{_MIN_RUN}}}"
    rf"|(?:^|\W|\\[rn])(?:{_KEY_OPENING})"
)
# Arrow's regex engine has no possessive quantifiers and treats fewer characters as whitespace.
_SPACES = r"\s\v\x1c-\x1f\x85\pZ"
_PREFILTER_PATTERN = re.sub(
    r"(\[?)\\s",
    lambda match: f"[{_SPACES}" if match[1] else f"[{_SPACES}]",
    _PREFILTER_PATTERN.replace("*+", "*"),
)

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A detected secret, with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def secret_spans(text: Column | str) -> Column:
    """Return all secret spans in each full text, sorted by ``start`` and then in ``KINDS`` order.

    Spans of different kinds may overlap. Null or empty text yields an empty array.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row: list[list[Span]] = [[]] * len(texts)
        for row_idx in pc.indices_nonzero(_matches_prefilter(texts)).to_pylist():
            spans_by_row[row_idx] = find_secrets(texts[row_idx].as_py())
        return pa.array(spans_by_row, _SPANS_TYPE)

    return map_values(
        text, scan_batch, "array<struct<kind: string, start: bigint, end: bigint>>"
    )


def mask_secrets(text: Column | str, mask: str = MASK) -> Column:
    """Replace secrets with ``mask``, merging overlapping spans. Null or clean text is unchanged."""

    def mask_text(raw_text: str) -> str:
        clean_parts, position = [], 0
        for span in find_secrets(raw_text):
            if span.start >= position:
                clean_parts.append(raw_text[position : span.start])
            position = max(position, span.end)
        return mask.join([*clean_parts, raw_text[position:]])

    def mask_batch(texts: pa.Array) -> pa.Array:
        is_candidate = _matches_prefilter(texts)
        masked_texts = pa.array(
            map(mask_text, texts.filter(is_candidate).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, is_candidate, masked_texts)

    return map_values(text, mask_batch, "string")


def find_secrets(text: str) -> list[Span]:
    spans = {
        *_find_pattern_secrets(text),
        *_find_validated_secrets(text, MAX_ENCODING_DEPTH),
    }
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def _matches_prefilter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span())
    yield from (Span("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (Span("hex", *match.span()) for match in _HEX.finditer(text))


def _find_validated_secrets(text: str, wrappings: int) -> Iterator[Span]:
    for match in _DOTTED_RUN.finditer(text):
        yield from _find_signed_tokens(match)
    for pattern, bits_per_digit in ((_BASE64_RUN, 6), (_HEX_RUN, 4)):
        for match in pattern.finditer(text):
            yield from _find_encoded_secrets(match, _LINE, bits_per_digit, wrappings)
    # A fragmented run may end in prose, so only look for keys, which encode their own length.
    for match in _FRAGMENTED_RUN.finditer(text):
        if not _BASE64_RUN.fullmatch(match[0]):
            yield from _find_encoded_secrets(match, _FRAGMENTED_LINE, 6, wrappings=0)


def _find_signed_tokens(match: re.Match) -> Iterator[Span]:
    parts, start = match[0].split("."), match.start()
    for token in zip(parts, parts[1:], parts[2:]):
        if is_signed_token(*token):
            yield Span("signed_token", start, start + len(".".join(token)))
        start += len(token[0]) + 1


def _find_encoded_secrets(
    match: re.Match, line_pattern: re.Pattern, bits_per_digit: int, wrappings: int
) -> Iterator[Span]:
    """Yield the spans of private keys that start on any line of an encoded run.

    If there are none, search up to ``wrappings`` levels of nested encoding and yield the span of
    the encoded text that contains a secret.
    """
    lines = list(line_pattern.finditer(match.string, *match.span()))
    digits = "".join(line[1] for line in lines)
    line_offsets = list(accumulate((len(line[1]) for line in lines), initial=0))
    # Four digits decode to whole bytes, so four cached alignments cover every line offset.
    decode_at = cache(lambda shift: memoryview(_decode(digits[shift:], bits_per_digit)))

    consumed = 0
    for line, offset in zip(lines, line_offsets):
        data = decode_at(offset % 4)[offset // 4 * bits_per_digit // 2 :]
        if consumed <= offset <= len(digits) - _MIN_RUN and (
            key_length := private_key_length(data)
        ):
            # Use the key's declared length to find its end, since the next line may be prose.
            consumed = offset + math.ceil(8 * key_length / bits_per_digit)
            last_idx = bisect_left(line_offsets, consumed) - 1
            end = (
                match.end()
                if consumed == len(digits)
                else lines[last_idx].start(1) + consumed - line_offsets[last_idx]
            )
            yield Span("private_key", line.start(1), end)
    if consumed or not wrappings:
        return

    # Short leading lines may be either preceding prose or the start of the encoded text.
    first_long_idx = next(
        (i for i, line in enumerate(lines) if len(line[1]) >= _MIN_RUN), len(lines) - 1
    )
    candidate_starts = line_offsets[: first_long_idx + 1]
    # Decoded prose can merge with the start of a secret, so also decode from the first full line.
    full_line_idx = max(range(first_long_idx + 1), key=lambda i: len(lines[i][1]))
    shifts = [offset % 4 for offset in candidate_starts] + line_offsets[
        max(full_line_idx - 1, 0) : full_line_idx + 1
    ]
    for shift in dict.fromkeys(shifts):
        text = str(decode_at(shift), "latin-1")
        if nested_span := min(
            _find_validated_secrets(text, wrappings - 1),
            key=lambda span: span.start,
            default=None,
        ):
            binary_prefix_len = len(text[: nested_span.start].rstrip(string.printable))
            text_start, secret_start = (
                shift + 8 * n // bits_per_digit
                for n in (binary_prefix_len, nested_span.start)
            )
            aligned_starts = (
                pos
                for pos in candidate_starts
                if pos >= text_start and pos % 4 == shift % 4
            )
            start_idx = (
                bisect_right(
                    candidate_starts,
                    min(next(aligned_starts, secret_start), secret_start),
                )
                - 1
            )
            yield Span(nested_span.kind, lines[start_idx].start(1), match.end())
            return


def _decode(digits: str, bits_per_digit: int) -> bytes:
    """Decode hex or base64, dropping a trailing digit that does not complete a byte."""
    if bits_per_digit == 4:
        return bytes.fromhex(digits[: len(digits) // 2 * 2])
    return from_base64(digits[:-1] if len(digits) % 4 == 1 else digits)
