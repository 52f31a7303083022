"""Tokenize texts into token ids, encoding each distinct word only once.

Words repeat heavily in a corpus, so texts are split at boundaries that no token can span. Only the
words missing from the worker's cache are encoded, and Arrow gathers the ids for the rest.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64
from tokenizers import Tokenizer

from spokehouse.llm.tasks import lengths_to_offsets, pack, unpack

TOKEN = np.dtype("<i4")

# A flat array of token ids for several texts, and each text's offset into it.
Encoded = tuple[np.ndarray, np.ndarray]

# Number of short words cached per worker: about 100 MB with 16-bit token ids.
REMEMBERED_WORDS = 2**21

_KEY_BYTES = 24
_IDS_PER_WORD = 12
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

# The tokenizers library is fastest on longer inputs, so words are joined into passages. No word
# can contain the separator, because it would have been split at the space.
_WORDS_PER_PASSAGE = 256
_SEPARATOR = "| |"

# UTF-8 encodings of non-ASCII whitespace, as integers. Older Unicode versions include U+180E.
_MULTIBYTE_SPACES = [
    int.from_bytes(character.encode())
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\u180e"
]

# The probe text puts each character class before and after each kind of whitespace.
_PROBE_FRAGMENTS = ("a", "The", "é", "7", ".", "'s", "中")
_PROBE_TEXT = " ".join(
    map(
        "".join,
        product(
            _PROBE_FRAGMENTS, (" ", "\n", "  ", "\n\n", " \n", "\n "), _PROBE_FRAGMENTS
        ),
    )
)


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition; ``directory`` defaults to ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors need no access to the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or line feed that follows a visible character.

    Returns the words, including their leading whitespace, and each text's offset into them.
    """
    data, offsets = unpack(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    last_bytes = sum(
        data.take(multibyte_ends - n, mode="clip").astype(int) << 8 * n
        for n in range(3)
    )
    is_boundary[multibyte_ends + 1] = ~(
        np.isin(last_bytes, _MULTIBYTE_SPACES)
        | np.isin(last_bytes & 0xFFFF, _MULTIBYTE_SPACES)
    )
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return pack(data, bounds), np.searchsorted(bounds, offsets)


def _no_split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return pack(*unpack(texts)), np.arange(len(texts) + 1)


class WordCache:
    """Fixed-size, direct-mapped cache of short words' token ids. Collisions evict the old entry."""

    def __init__(self, vocabulary_size: int):
        id_type = np.min_scalar_type(vocabulary_size)
        self._keys = np.zeros((REMEMBERED_WORDS, len(_HASH_MULTIPLIERS)), np.uint64)
        self._ids = np.zeros((REMEMBERED_WORDS, _IDS_PER_WORD), id_type)
        self._counts = np.zeros(REMEMBERED_WORDS, np.int8)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits and the packed token ids of those words."""
        keys, slots, fits_key = self._address(words)
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        counts = self._counts[slots[is_hit]]
        ids = self._ids.take(slots[is_hit], axis=0)[_prefix_mask(counts, _IDS_PER_WORD)]
        return is_hit, pack(ids.astype(TOKEN), lengths_to_offsets(counts))

    def remember(self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        (keys, slots, fits_key), counts = self._address(words), np.diff(offsets)
        cacheable = np.flatnonzero(fits_key & (counts <= _IDS_PER_WORD))
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        selected = cacheable[first_indices]
        self._keys[target_slots], self._counts[target_slots] = (
            keys[selected],
            counts[selected],
        )
        self._ids[target_slots] = _gather_windows(ids, offsets[selected], _IDS_PER_WORD)

    def _address(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's key, its slot, and whether its bytes and length fit in the key."""
        data, offsets = unpack(words)
        lengths = np.diff(offsets).clip(max=_KEY_BYTES).astype(np.int8)
        padded = _gather_windows(data, offsets[:-1], _KEY_BYTES) * _prefix_mask(
            lengths, _KEY_BYTES
        )
        padded[:, -1] = lengths
        keys = padded.view(np.uint64)
        hashes = (keys ^ keys >> np.uint64(29)) @ _HASH_MULTIPLIERS >> np.uint64(32)
        return keys, hashes.view(np.int64) * len(self._keys) >> 32, lengths < _KEY_BYTES


def _gather_windows(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(np.pad(values, (0, width)), width)[starts]


def _prefix_mask(counts: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=counts.dtype) < counts[:, None]


class TextEncoder:
    """Encodes texts using a function that maps distinct words to token ids and offsets."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], Encoded],
        vocabulary_size: int,
        split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]] = split_words,
    ):
        self._encode_words = encode_words
        self._split = split
        self._memory = WordCache(vocabulary_size)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Encoded:
        """Return a flat array of token ids and each text's offset. Nulls are treated as empty."""
        words, first_word_indices = self._split(texts)
        distinct = words.dictionary_encode()
        ids, word_offsets = unpack(
            self._look_up(distinct.dictionary).take(distinct.indices), TOKEN
        )
        offsets = word_offsets[first_word_indices]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        is_hit, cached = self._memory.recall(words)
        if is_hit.all():
            return cached
        misses = words.filter(~is_hit).cast(pa.string())
        encoded = self._encode_words(misses)
        self._memory.remember(misses, *encoded)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), len(cached) + np.cumsum(~is_hit)) - 1
        )
        return pa.concat_arrays([cached, pack(*encoded)]).take(indices)


def flatten(encodings: Sequence[Sequence[int]]) -> Encoded:
    ids = np.fromiter(chain.from_iterable(encodings), TOKEN)
    return ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Return the worker's cached encoder for a ``tokenizers`` definition.

    The encoder adds no special tokens. It falls back to encoding whole texts if the tokenizer's
    tokens or prefixes span word boundaries.
    """
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = _load_unpadded_tokenizer(definition)
    vocabulary_size = tokenizer.get_vocab_size()
    expected = tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
    tokenizer.add_special_tokens([_SEPARATOR])
    word_encoder = TextEncoder(partial(_encode_separated, tokenizer), vocabulary_size)
    if word_encoder.encode(pa.array([_PROBE_TEXT]))[0].tolist() == expected:
        return word_encoder
    return TextEncoder(
        partial(_encode_each, _load_unpadded_tokenizer(definition)),
        vocabulary_size,
        _no_split,
    )


def _load_unpadded_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> Encoded:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return flatten([encode([text])[0].ids for text in texts.to_pylist()])


def _encode_separated(tokenizer: Tokenizer, words: pa.Array) -> Encoded:
    bounds = pa.array(
        [*range(0, len(words), _WORDS_PER_PASSAGE), len(words)], pa.int32()
    )
    passages = pc.binary_join(pa.ListArray.from_arrays(bounds, words), _SEPARATOR)
    ids, offsets = _encode_each(tokenizer, passages)
    is_separator = ids == tokenizer.token_to_id(_SEPARATOR)
    word_bounds = np.sort(np.append(offsets, np.flatnonzero(is_separator)))
    return ids[~is_separator], lengths_to_offsets(~is_separator)[word_bounds]


def shard_by_doc_id(documents: DataFrame) -> DataFrame:
    """Range-partition and sort documents by ``doc_id``, nulls first, and add a ``shard`` number.

    Ties are broken by content hash, and even identical rows can be split across shards.
    """
    tiebreakers = {
        "_content": xxhash64(*documents.columns),
        "_origin": spark_partition_id(),
    }
    ordered = documents.withColumns(tiebreakers).orderBy("doc_id", *tiebreakers)
    return ordered.select(*documents.columns, spark_partition_id().alias("shard"))
