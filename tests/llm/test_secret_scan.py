"""Test secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import json
import random
import re
import textwrap
from hashlib import sha256

import pytest

from spokehouse.llm.key_formats import private_key_length
from spokehouse.llm.queries import secret_findings
from spokehouse.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    mask_secrets,
    secret_spans,
)
from spokehouse.llm.web_pages import parse_html
from tests.llm.corpora import EDGE_CASE_TEXTS, query_corpus, make_documents_df

random_bytes = random.Random(5).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    size = len(content).to_bytes(1 if len(content) < 256 else 2)
    return (
        bytes([tag, *([0x80 + len(size)] if len(content) > 127 else [])])
        + size
        + content
    )


def encode_length_prefixed(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def b64(data):
    return base64.b64encode(data).decode()


def make_jwt(algorithm, signature_bytes):
    parts = (
        json.dumps({"alg": algorithm}).encode(),
        b'{"sub":"nobody"}',
        random_bytes(signature_bytes),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(0x30, encode_der(6, b"\x2b\x65\x70"))
RSA = encode_der(
    0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(128)) for _ in range(8))
)
KEYS = {
    "rsa": RSA,
    "wrapped": encode_der(0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, RSA)),
    "edwards": encode_der(
        0x30,
        encode_der(2, b"\0"),
        ALGORITHM,
        encode_der(4, encode_der(4, random_bytes(32))),
    ),
    "curve": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, b"\x2a\x03")),
    ),
    "encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, b"\x2a\x03"), ALGORITHM),
        encode_der(4, random_bytes(96)),
    ),
    "openssh": b"openssh-key-v1\0"
    + encode_length_prefixed(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_length_prefixed(random_bytes(51), random_bytes(136)),
    "pgp": b"\xc5\x58\x04"
    + random_bytes(4)
    + b"\x16"
    + random_bytes(82)
    + b"\xcd\x06nobody",
}
NON_SECRETS = {
    "public key": encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(65))),
    "certificate": encode_der(
        0x30,
        encode_der(0x30, encode_der(2, random_bytes(90))),
        ALGORITHM,
        encode_der(3, random_bytes(65)),
    ),
    "cut off": RSA[:-40],
    "wrong inner length": RSA[:9] + b"\x7f" + RSA[10:],
    "cut-off openssh": KEYS["openssh"][:-20],
    "noise": random_bytes(300),
}


def find_confirmed_secrets(text):
    spans = find_secrets(text)
    return [
        (kind, text[start:end])
        for kind, start, end in spans
        if kind not in PATTERN_KINDS
    ]


def scan_with_plain_regex(text):
    names = "password|passwd|secret|token|api_?key"
    name_pattern = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", names
    )
    assignment_pattern = (
        rf"""({name_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    matches = [
        ("assign", m) for m in re.finditer(assignment_pattern, text) if len(m[2]) >= 12
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.mark.parametrize("name", KEYS)
def test_detects_keys_in_every_encoding(name):
    lines = textwrap.wrap(b64(KEYS[name]), 64)
    variants = [separator.join(lines) for separator in ("", "\n", "\r\n    ", "\\n")]
    for body in [*variants, KEYS[name].hex(), KEYS[name].hex().upper()]:
        assert find_confirmed_secrets(f"é🙂 {body}\nThen prose.") == [
            ("private_key", body)
        ]
    for separator in ("\n", "\\n", ""):
        armoured = separator.join(["-----BEGIN KEY-----", *lines, "-----END KEY-----"])
        assert find_confirmed_secrets(armoured) == [
            ("private_key", separator.join(lines))
        ]
        double_encoded = b64(b64(armoured.encode()).encode())
        assert find_confirmed_secrets(f"data: {double_encoded}") == [
            ("private_key", double_encoded)
        ]


LINE_SEPARATORS = [
    " ",
    "\n# ",
    "\n// ",
    "\r\n> > ",
    "\n * ",
    '\\n" +\n  "',
    "',\n'",
    '"\n b"',
    '" \\\n"',
]


@pytest.mark.parametrize("gap", LINE_SEPARATORS)
def test_detects_keys_split_by_spaces_comment_markers_and_quotes(gap):
    for name, data in (KEYS | NON_SECRETS).items():
        body = gap.join(textwrap.wrap(b64(data), 64))
        expected = [("private_key", body)] if name in KEYS else []
        assert find_confirmed_secrets(f"Use {body} and nothing else") == expected, name
        assert (
            find_confirmed_secrets(
                gap.join(["-----BEGIN KEY-----", body, "-----END KEY-----"])
            )
            == expected
        )


def wrap_lines(encoded, first_width, width, separator="\n"):
    rest = (
        encoded[start : start + width]
        for start in range(first_width, len(encoded), width)
    )
    return separator.join([encoded[:first_width], *rest])


@pytest.mark.parametrize(
    "first, width", [(32, 32), (16, 16), (1, 1), (1, 64), (7, 64), (39, 76)]
)
def test_detects_keys_at_any_line_width(first, width):
    for name, data in (KEYS | NON_SECRETS).items():
        encoded = b64(data).rstrip("=")
        bodies = [
            wrap_lines(encoded, first, width, separator)
            for separator in ("\n", "\r\n  ", "\\n", *LINE_SEPARATORS)
        ]
        for body in [*bodies, wrap_lines(data.hex().upper(), first, width)]:
            expected = [("private_key", body)] if name in KEYS else []
            assert find_confirmed_secrets(f"Use {body}. Then prose.") == expected, name
            assert find_confirmed_secrets(f"Use the code\n{body}") == expected, name


@pytest.mark.parametrize("first, width", [(32, 32), (7, 64), (64, 64)])
def test_line_wrapped_secret_excludes_preceding_word(first, width):
    encoded_pem = b64(f"-----BEGIN PRIVATE KEY-----\n{b64(RSA)}\n".encode()).rstrip("=")
    body = wrap_lines(encoded_pem, first, width)
    encoded_jwt = wrap_lines(
        b64(make_jwt("HS256", 32).encode()).rstrip("="), first, width
    )
    for prefix in ("", "the key\n", "the data\n", "see below\n"):
        assert find_confirmed_secrets(prefix + body) == [("private_key", body)]
        assert find_confirmed_secrets(prefix + encoded_jwt) == [
            ("signed_token", encoded_jwt)
        ]


def test_masks_keys_wrapped_on_short_lines(spark):
    separators = ["\n", "\\n", "\N{NO-BREAK SPACE}", *LINE_SEPARATORS]
    keys = [b64(key).rstrip("=") for key in KEYS.values()]
    texts = [
        f"Use {wrap_lines(key, 1, 12, separator)}."
        for key in keys
        for separator in separators
    ]
    masked_rows = (
        make_documents_df(spark, enumerate(texts))
        .select(mask_secrets("text"))
        .collect()
    )
    assert {text for [text] in masked_rows} == {"Use [SECRET]."}


def test_detects_key_in_text_extracted_from_html():
    lines = textwrap.wrap(b64(RSA), 64)
    page = parse_html("<pre>\n%s\n</pre>" % "\n".join(lines))
    assert find_confirmed_secrets(page.text) == [("private_key", " ".join(lines))]


def test_detects_key_directly_after_other_encoded_lines():
    key = b64(KEYS["edwards"])
    assert (
        find_confirmed_secrets(f"{b64(random_bytes(48))}\n{key}\n{key}")
        == [("private_key", key)] * 2
    )


@pytest.mark.parametrize("name", NON_SECRETS)
def test_pem_markers_alone_do_not_confirm_key(name):
    body = "\n".join(textwrap.wrap(b64(NON_SECRETS[name]), 64))
    assert (
        find_confirmed_secrets(
            f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----"
        )
        == []
    )


def test_jwt_algorithm_must_match_signature_length():
    for valid_jwt in (
        make_jwt("HS256", 32),
        make_jwt("RS512", 256),
        make_jwt("ES384", 96),
    ):
        assert find_confirmed_secrets(f"Bearer v1.{valid_jwt}. Next") == [
            ("signed_token", valid_jwt)
        ]
    for invalid_jwt in (
        make_jwt("HS256", 33),
        make_jwt("none", 32),
        make_jwt(["x"], 32),
        "www.example.com",
    ):
        assert find_confirmed_secrets(invalid_jwt) == []


@pytest.mark.parametrize(
    "unit",
    [
        "3",
        "A",
        "a.",
        "-",
        "token=",
        *("QUFB" * 16 + gap for gap in ("\n", " ", '" "', '"')),
    ],
)
def test_large_repetitive_input_has_no_confirmed_secrets(unit):
    assert find_confirmed_secrets(unit * (2**20 // len(unit))) == []


def test_parsers_handle_corrupted_keys():
    rng = random.Random(6)
    for key in KEYS.values():
        for _ in range(400):
            corrupted = bytearray(
                key[: rng.randint(1, len(key))] if rng.random() < 0.5 else key
            )
            corrupted[rng.randrange(min(len(corrupted), 40))] = rng.randrange(256)
            assert 0 <= private_key_length(memoryview(corrupted)) <= len(corrupted)


def test_spark_scan_matches_reference_regex(spark):
    rng = random.Random(7)
    fragments = (
        "token ToKen api_key toKen ſecret = : ' \" AKIA ABCDEF1 0123abcd é 🙂 \n".split(
            " "
        )
    )
    texts = [
        "".join(rng.choices([*fragments, " "], k=25)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    actual = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", secret_spans("text"))
        .collect()
    )
    expected = [scan_with_plain_regex(text or "") for text in texts]
    assert [spans for _, spans in sorted(actual)] == expected
    assert {span.kind for _, spans in actual for span in spans} == set(PATTERN_KINDS)
    assert make_documents_df(spark, []).select(secret_spans("text")).collect() == []


def test_masking_replaces_only_detected_secrets(spark):
    expected_by_text = {
        f"é token = {'ab12' * 8} or {make_jwt('HS256', 32)}!": "é [SECRET] or [SECRET]!",
        f"AKIA{'X' * 16} {b64(RSA)}": "[SECRET] [SECRET]",
        "password: short": "password: short",
        "": "",
        None: None,
    }
    masked_df = make_documents_df(spark, enumerate(expected_by_text)).select(
        "text", mask_secrets("text")
    )
    assert dict(masked_df.collect()) == expected_by_text


def test_job_reports_findings_per_document(spark, medium_dir):
    expected = []
    sql = "SELECT doc_id, text FROM documents ORDER BY doc_id"
    for doc_id, text in query_corpus(medium_dir, sql):
        findings = ",".join("%s:%d:%d" % span for span in scan_with_plain_regex(text))
        counts = (findings.count(kind) for kind in PATTERN_KINDS)
        expected.append(
            (doc_id, *counts, sha256(findings.encode()).hexdigest(), findings)
        )
    assert sorted(secret_findings(spark, medium_dir).collect()) == expected
