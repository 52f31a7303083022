"""Test the BPE trie encoder and decoder against the tokenizers library and naive merging."""

import random
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import bpe
from spokehouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from spokehouse.llm.tokenizing import read_tokenizer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_documents_df,
    encode_with_reference_tokenizer,
    library_tokenizer,
)


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(read_tokenizer(BYTE_TOKENIZER))


def apply_merges_sequentially(word, pairs):
    tokens = list(word)
    while matches := [
        (pairs.index(p), i) for i, p in enumerate(pairwise(tokens)) if p in pairs
    ]:
        _, index = min(matches)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_trie_matches_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    pairs = []
    while len(pairs) < 25:
        pair = rng.choice(tokens[:12]), rng.choice(tokens[:12])
        if "".join(pair) not in tokens:
            pairs.append(pair)
            tokens.append("".join(pair))
    words = ["".join(rng.choices("aabc", k=rng.randint(1, 14))) for _ in range(200)]
    expected = {word: apply_merges_sequentially(word, pairs) for word in words}
    assert dict(bpe.MergeRules(pairs).tokenize(words)) == expected


def test_shared_prefix_is_encoded_once(monkeypatch):
    merges = bpe.MergeRules([("a", "b"), ("ab", "c")])
    calls = []
    next_state = merges._next_state
    monkeypatch.setattr(
        merges, "_next_state", lambda *state: calls.append(1) or next_state(*state)
    )
    words = ["abcab", "abcabc", "abca", "abd", "abcab"]
    assert dict(merges.tokenize(words))["abcabc"] == ["abc", "abc"]
    assert len(calls) == len(
        {word[: i + 1] for word in words for i in range(len(word))}
    )


def test_encode_matches_reference_on_random_texts(codec):
    rng = random.Random(3)
    reference = library_tokenizer(BYTE_TOKENIZER)
    texts = [reference.decode(rng.choices(range(50256), k=30)) for _ in range(600)]
    texts += [text.replace(" ", "") for text in texts]
    expected = [encode_with_reference_tokenizer(BYTE_TOKENIZER, text) for text in texts]
    assert codec.encode(pa.array(texts)).to_pylist() == expected

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.text())
    def assert_matches_reference(text):
        assert codec.encode(pa.array([text])).to_pylist() == [
            encode_with_reference_tokenizer(BYTE_TOKENIZER, text)
        ]

    assert_matches_reference()


def test_decode_matches_reference_on_invalid_ids(codec):
    rng = random.Random(4)
    id_lists = [rng.choices([*range(300), 50256, 70000], k=9) for _ in range(500)]
    expected = library_tokenizer(BYTE_TOKENIZER).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert codec.decode(pa.array(id_lists)).to_pylist() == expected
    assert codec.decode(pa.array([None, [], [None, -1, 64]])).to_pylist() == [
        "",
        "",
        "a",
    ]


def test_edge_case_texts_round_trip_in_spark(spark):
    tokenizer = read_tokenizer(BYTE_TOKENIZER)
    documents_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    encoded_df = documents_df.withColumn("ids", bpe.encode("text", tokenizer))
    result_df = encoded_df.select("doc_id", "ids", bpe.decode("ids", tokenizer))
    assert sorted(result_df.collect()) == [
        (i, encode_with_reference_tokenizer(BYTE_TOKENIZER, text), text or "")
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        make_documents_df(spark, []).select(bpe.round_trip("text", tokenizer)).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode("text", read_tokenizer(WORD_TOKENIZER))


def test_job_hashes_token_ids_and_text(spark, small_dir):
    expected = []
    for doc_id, text in query_corpus(
        small_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = encode_with_reference_tokenizer(BYTE_TOKENIZER, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(bpe_round_trip(spark, small_dir).collect()) == expected
