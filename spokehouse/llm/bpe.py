"""Byte-level BPE tokenizer that encodes each shared word prefix only once.

Dropping the last token of a BPE encoding leaves the encoding of the remaining prefix (Berglund and
van der Merwe, "Formalizing BPE tokenization", 2023), so the last token is the only state needed
per prefix. Each task inserts its new distinct words into a trie, and a depth-first traversal
computes the state of each prefix from those of its ancestors. No shuffle is required.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from sys import intern

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers.pre_tokenizers import ByteLevel

from spokehouse.llm.tasks import as_lists, map_values, lengths_to_offsets, pack, unpack
from spokehouse.llm.tokenizing import TOKEN, Encoded, TextEncoder, flatten

# Vocabularies map printable bytes to themselves and the rest to characters starting at U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_BYTE_OF_SYMBOL = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), start=256))

# Words are sorted before batching, so each trie stays small but still captures shared prefixes.
_WORDS_PER_TRIE = 512
_STEP_CACHE_SIZE = 2**16


def encode(text: Column | str, tokenizer: str) -> Column:
    """Encode each text to byte-level BPE token ids. Null or empty text gives an empty array.

    No special tokens are added, but any that appear literally in the text are mapped to their ids.
    """
    _require_plain_byte_bpe(tokenizer)
    return map_values(
        text, lambda texts: _get_codec(tokenizer).encode(texts), "array<int>"
    )


def decode(ids: Column | str, tokenizer: str) -> Column:
    """Decode each array of token ids to text, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    _require_plain_byte_bpe(tokenizer)
    return map_values(
        ids, lambda id_lists: _get_codec(tokenizer).decode(id_lists), "string"
    )


def round_trip(text: Column | str, tokenizer: str) -> Column:
    """Encode and decode each text in one pass, returning a struct of ``ids`` and ``decoded``."""
    _require_plain_byte_bpe(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = _get_codec(tokenizer).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, _get_codec(tokenizer).decode(ids)], ["ids", "decoded"]
        )

    return map_values(text, encode_and_decode, "ids array<int>, decoded string")


@dataclass(slots=True)
class _TrieNode:
    """A node for the prefix ``word[:depth]`` in a path-compressed (radix) trie."""

    word: str
    depth: int
    children: dict[str, _TrieNode] = field(default_factory=dict)

    def insert(self, word: str) -> None:
        node = self
        while node.depth < len(word):
            symbol = word[node.depth]
            child = node.children.get(symbol)
            if child is None:
                node.children[symbol] = _TrieNode(word, len(word))
                return
            common_len = node.depth + 1
            max_len = min(child.depth, len(word))
            while common_len < max_len and word[common_len] == child.word[common_len]:
                common_len += 1
            if common_len < child.depth:
                child = node.children[symbol] = _TrieNode(
                    word, common_len, {child.word[common_len]: child}
                )
            node = child
        node.word = word


class MergeRules:
    """A vocabulary's BPE merge rules, in priority order."""

    def __init__(self, pairs: Iterable[tuple[str, str]]):
        self._made: dict[str, tuple[int, str, str]] = {}
        for rank, (left, right) in enumerate(pairs):
            parts_known = all(
                len(part) == 1 or part in self._made for part in (left, right)
            )
            if parts_known and self._stay_apart(left, right, rank):
                self._made[left + right] = rank, intern(left), intern(right)
        self._unfinished = {
            token[:end] for token in self._made for end in range(1, len(token))
        }
        self._can_follow = lru_cache(_STEP_CACHE_SIZE)(self._stay_apart)
        self._read = lru_cache(_STEP_CACHE_SIZE)(self._endings)

    def tokenize(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield ``(word, tokens)`` for each distinct non-empty word."""
        root = _TrieNode("", 0)
        for word in words:
            root.insert(word)
        last_tokens, suffixes = [""], [""]
        stack = [(0, child) for child in root.children.values()]
        while stack:
            parent_depth, node = stack.pop()
            del last_tokens[parent_depth + 1 :], suffixes[parent_depth + 1 :]
            for symbol in node.word[parent_depth : node.depth]:
                suffix, candidates = self._read(suffixes[-1] + symbol)
                suffixes.append(suffix)
                last_tokens.append(self._next_state(candidates, last_tokens) or symbol)
            stack += [(node.depth, child) for child in node.children.values()]
            if len(node.word) == node.depth:
                tokens, depth = [], node.depth
                while depth:
                    tokens.append(last_tokens[depth])
                    depth -= len(last_tokens[depth])
                yield node.word, tokens[::-1]

    def _endings(self, text: str) -> tuple[str, list[str]]:
        """Return the longest suffix that is a proper token prefix, and all merged-token suffixes."""
        suffixes = [text[start:] for start in range(len(text))]
        partial_token = next(
            (suffix for suffix in suffixes if suffix in self._unfinished), ""
        )
        return intern(partial_token), [
            intern(suffix) for suffix in suffixes if suffix in self._made
        ]

    def _next_state(self, candidates: list[str], last_tokens: list[str]) -> str | None:
        """Return the next prefix's last token: the candidate compatible with its predecessor."""
        for token in candidates:
            previous = last_tokens[-len(token)]
            if not previous or self._can_follow(previous, token):
                return token
        return None

    def _stay_apart(self, left: str, right: str, rank_limit: float = math.inf) -> bool:
        """Return True if no rule ranked below ``rank_limit`` merges across two adjacent tokens.

        Undoes the tokens' merges in reverse order, checking each pair that spans the boundary.
        """
        merges, no_merge = self._made, (-1, "", "")
        while True:
            boundary_merge = merges.get(left + right)
            if (
                boundary_merge
                and boundary_merge[1] == left
                and boundary_merge[0] < rank_limit
            ):
                return False
            left_rank, _, left_end = merges.get(left, no_merge)
            right_rank, right_start, _ = merges.get(right, no_merge)
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_end
            elif right_rank >= 0:
                # Rank ties go to the leftmost merge, which is the one spanning the boundary.
                rank_limit, right = right_rank + 1, right_start
            else:
                return True


class Codec:
    """Encodes and decodes Arrow arrays using a single tokenizer definition."""

    def __init__(self, tokenizer: str):
        definition = json.loads(tokenizer)
        self._ids: dict[str, int] = definition["model"]["vocab"]
        self._merges = MergeRules(_parse_merge_pairs(definition))
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_tokenizer = ByteLevel(add_prefix_space=False)

        bytes_by_id = {
            n: t.translate(_BYTE_OF_SYMBOL).encode("latin-1")
            for t, n in self._ids.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._unknown = max(bytes_by_id) + 1
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)
        ]
        self._bytes = pa.array(token_bytes, pa.large_binary())
        self._texts = TextEncoder(self._encode_words, self._unknown)

    def encode(self, texts: pa.Array) -> pa.Array:
        return as_lists(*self._texts.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, token_offsets = unpack(self._bytes.take(ids))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        encoded = pack(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in encoded], pa.string()
        )

    def _encode_words(self, words: pa.Array) -> Encoded:
        order = pc.sort_indices(words)
        starts = range(0, len(words), _WORDS_PER_TRIE)
        batches = (
            words.take(order[start : start + _WORDS_PER_TRIE]) for start in starts
        )
        encoded = pa.concat_arrays(
            [pack(*self._encode_together(batch)) for batch in batches]
        )
        return unpack(encoded.take(pc.sort_indices(order)), TOKEN)

    def _encode_together(self, words: pa.Array) -> Encoded:
        split_words = [self._pieces(word) for word in words.to_pylist()]
        distinct_pieces = {
            piece
            for pieces in split_words
            for piece in pieces
            if isinstance(piece, str)
        }
        ids: dict[str | int, list[int]] = {
            token_id: [token_id] for token_id in self._added.values()
        }
        for piece, tokens in self._merges.tokenize(distinct_pieces):
            ids[piece] = [self._ids[token] for token in tokens]
        return flatten(
            [
                [token_id for piece in pieces for token_id in ids[piece]]
                for pieces in split_words
            ]
        )

    def _pieces(self, word: str) -> list[str | int]:
        """Pre-tokenize a word into added-token ids and runs of letters, digits, symbols or spaces."""
        pieces: list[str | int] = []
        for part in self._around_added.split(word):
            if part in self._added:
                pieces.append(self._added[part])
            else:
                pieces.extend(
                    piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(part)
                )
        return pieces


@lru_cache(maxsize=1)
def _get_codec(tokenizer: str) -> Codec:
    return Codec(tokenizer)


def _parse_merge_pairs(definition: dict) -> Iterator[tuple[str, str]]:
    merges = definition["model"]["merges"]
    return (
        tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in merges
    )


def _require_plain_byte_bpe(tokenizer: str) -> None:
    definition = json.loads(tokenizer)
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            any(map(token.get, unsupported_token_flags))
            for token in definition["added_tokens"]
        )
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE without a normaliser"
        )
