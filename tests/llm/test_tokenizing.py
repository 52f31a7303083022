"""Tests that word-by-word encoding matches the tokenizers library's full-text encoding."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokehouse.llm import tokenizing
from spokehouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from spokehouse.llm.tokenizing import TextEncoder, library_encoder, read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, encode_with_reference_tokenizer

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x1c\x85\xa0 　'sd.||aé́中7Σ"), max_size=30
)


def encode_to_lists(encoder, texts, eos_id=None):
    ids, offsets = encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:], eos_id
    )
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encoding_matches_reference_tokenizer(name):
    encoder = library_encoder(read_tokenizer(name))
    assert encode_to_lists(encoder, EDGE_CASE_TEXTS, 1) == [
        encode_with_reference_tokenizer(name, text) + [1] for text in EDGE_CASE_TEXTS
    ]

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text() | st.none(), max_size=4))
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            encode_with_reference_tokenizer(name, text) for text in texts
        ]

    assert_matches_reference()


def test_add_prefix_space_falls_back_to_full_text_encoding():
    config = json.loads(read_tokenizer(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "first\nsecond line"
    expected = Tokenizer.from_str(tokenizer_json).encode(text).ids
    assert encode_to_lists(library_encoder(tokenizer_json), [text]) == [expected]


@pytest.mark.parametrize("slots, encodings", [(1024, 3), (1, 5)])
def test_words_are_reencoded_only_after_cache_eviction(monkeypatch, slots, encodings):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", slots)
    cache_misses = []

    def encode_by_length(words):
        cache_misses.extend(words)
        return tokenizing.flatten([[70_000 + len(word)] for word in words.to_pylist()])

    encoder = TextEncoder(encode_by_length, vocabulary_size=100_000)
    for _ in range(2):
        assert encode_to_lists(encoder, ["a bb bb", "a\0"]) == [
            [70_001, 70_003, 70_003],
            [70_002],
        ]
    assert len(cache_misses) == encodings
