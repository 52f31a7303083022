"""Detect private keys and signed tokens by validating their structure."""

from __future__ import annotations

import base64
import json
import re

# One-letter codes for the DER tags used in keys; "a" and "b" are the optional fields [0] and [1].
_DER_TAGS = {
    0x02: "I",
    0x03: "B",
    0x04: "O",
    0x06: "D",
    0x30: "S",
    0x81: "b",
    0xA0: "a",
    0xA1: "b",
}
_CONSTRUCTED = 0x20
_MAX_DER_DEPTH = 12

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580) packet tags, key versions and public-key algorithm ids.
_PGP_SIGNATURE = 2
_PGP_SECRET_KEY = 5
_PGP_USER_ID = 13
_PGP_VERSIONS = (4, 5, 6)
_PGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature lengths in bytes, by JSON Web Signature algorithm (RFC 7518, 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
} | {
    f"{family}{bits}": range(128, 2049)
    for family in ("RS", "PS")
    for bits in (256, 384, 512)
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), b"-_", validate=True
        )
    except ValueError:
        return b""


def private_key_length(data: memoryview) -> int:
    """Return the length of the well-formed private key at the start of ``data``, or 0 if none."""
    try:
        if data[: len(_OPENSSH_MAGIC)] == _OPENSSH_MAGIC:
            return _openssh_key_length(data)
        return _pgp_key_length(data) if data[0] & 0x80 else _der_key_length(data)
    except (IndexError, ValueError):
        return 0


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Check that the JSON header names a known JWS algorithm and the signature length matches."""
    try:
        valid_lengths = _SIGNATURE_BYTES[json.loads(from_base64(header))["alg"]]
    except (KeyError, RecursionError, TypeError, ValueError):
        return False
    return len(from_base64(signature)) in valid_lengths and (
        not payload or bool(from_base64(payload))
    )


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Return the tag, content and total length of the first DER element."""
    start, length = 2, data[1]
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[2:start])
        if length < 0x80:
            raise ValueError("an indefinite or padded length")
    if start + length > len(data):
        raise ValueError("an element runs beyond its parent")
    return data[0], data[start : start + length], start + length


def _parse_der_fields(data: memoryview, depth: int = 0) -> tuple[str, list[memoryview]]:
    """Return element tags and contents, recursively checking that they exactly fill ``data``."""
    if depth > _MAX_DER_DEPTH:
        raise ValueError("nested deeper than any key")
    tags, contents = "", []
    while data:
        tag, content, length = _parse_der_element(data)
        if tag & _CONSTRUCTED:
            _parse_der_fields(content, depth + 1)
        tags += _DER_TAGS.get(tag, "?")
        contents.append(content)
        data = data[length:]
    return tags, contents


def _der_key_length(data: memoryview) -> int:
    tag, content, length = _parse_der_element(data)
    if _DER_TAGS.get(tag) != "S":
        return 0
    tags, fields = _parse_der_fields(content)
    has_version = bytes(fields[0]) in (b"\0", b"\1")
    if re.fullmatch("I{9}S?|I{6}", tags):  # PKCS #1 RSA key, or DSA key
        is_key = has_version and len(fields[1]) >= 32
    elif re.fullmatch("IOa?b?", tags):  # SEC 1 elliptic curve key
        is_key = has_version and len(fields[1]) >= 20
    elif re.fullmatch("ISOa?b?", tags):  # PKCS #8 wrapper around any key type
        is_key = (
            has_version
            and _parse_der_fields(fields[1])[0][0] == "D"
            and _parse_der_fields(fields[2])[0]
        )
    else:  # Encrypted PKCS #8 (encryption scheme with parameters), or PKCS #12 bundle
        is_encrypted_pkcs8 = tags == "SO" and _parse_der_fields(fields[0])[0] == "DS"
        is_key = (
            is_encrypted_pkcs8
            or re.fullmatch("ISS?", tags)
            and _parse_der_fields(fields[1])[0] == "Da"
        )
    return length if is_key else 0


def _openssh_key_length(data: memoryview) -> int:
    def skip_fields(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("a field runs beyond the key")
        return offset

    # Layout: cipher name, KDF name, KDF options, key count, public keys, private section.
    count_offset = skip_fields(len(_OPENSSH_MAGIC), 3)
    key_count = int.from_bytes(data[count_offset : count_offset + 4])
    return skip_fields(count_offset + 4, key_count + 1) if key_count else 0


def _parse_pgp_packet(data: memoryview) -> tuple[int, int, int]:
    """Return the first packet's tag and the start and end offsets of its body."""
    if not data[0] & 0x40:
        start = 1 + (1 << (data[0] & 3))
        return data[0] >> 2 & 0x0F, start, start + int.from_bytes(data[1:start])
    if data[1] < 192:
        return data[0] & 0x3F, 2, 2 + data[1]
    if data[1] < 224:
        return data[0] & 0x3F, 3, 3 + ((data[1] - 192) << 8) + data[2] + 192
    return data[0] & 0x3F, 6, 6 + int.from_bytes(data[2:6])


def _pgp_key_length(data: memoryview) -> int:
    """Return the length of an OpenPGP secret key, or 0 if ``data`` does not start with one.

    A key is a secret-key packet, then a user id or signature, then any further complete packets.
    """
    tag, start, end = _parse_pgp_packet(data)
    is_supported = data[start] in _PGP_VERSIONS and data[start + 5] in _PGP_ALGORITHMS
    if tag != _PGP_SECRET_KEY or not is_supported or end < start + 64:
        return 0
    tags = []
    while len(data) - end > 2 and data[end] & 0x80:
        tag, _, length = _parse_pgp_packet(data[end:])
        if end + length > len(data):
            break
        tags.append(tag)
        end += length
    return end if tags[:1] in ([_PGP_USER_ID], [_PGP_SIGNATURE]) else 0
