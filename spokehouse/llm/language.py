"""Compression-based language identification.

A text compresses best with a dictionary built from the same language. Each language's model is a
zstandard raw-content dictionary of excerpts from labelled documents. Case, digits and ASCII
punctuation carry little signal, so they are normalised away in both training and inference.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    greatest,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from spokehouse.llm.tasks import map_values, unpack

UNDETERMINED = "und"

# Minimum relative reduction in compressed size of the best language over the runner-up.
MIN_MARGIN = 0.02

# Compress texts in segments; otherwise a long text would match itself instead of the dictionary.
SEGMENT_BYTES = 2048

_COMPRESSION_LEVEL = 5
_MIN_MATCH = 4
_LETTER = r"\p{L}"
_NORMALISATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled_docs: DataFrame,
        sample_size: int = 512,
        excerpt_length: int = 256,
        max_languages: int = 256,
    ) -> LanguageModel:
        """Train on the ``text`` and ``lang`` of at most ``sample_size`` documents per language.

        Rows are sampled by text hash, so duplicates count once and the result is independent of
        row order and partitioning. Each sampled document contributes up to ``excerpt_length``
        characters. Rows with no label or no letters are ignored, as are other columns. To bound
        the model size, more than ``max_languages`` distinct labels raise ``ValueError``.
        """
        text_hash = xxhash64("text")
        max_offset = greatest(length("text") - excerpt_length, lit(0))
        start = (pmod(shiftright(text_hash, 16), max_offset + 1) + 1).cast("int")
        excerpt = substring("text", start, excerpt_length).alias("excerpt")
        entry = struct(text_hash, excerpt).alias("entry")
        valid_docs = labelled_docs.filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        entries = valid_docs.select(
            "lang", pmod(text_hash, sample_size).alias("place"), entry
        )
        sample = entries.groupBy("lang", "place").agg(F.min("entry").alias("entry"))
        content = array_join(array_sort(collect_list("entry"))["excerpt"], " ")
        languages = (
            sample.groupBy("lang").agg(content).orderBy("lang").take(max_languages + 1)
        )
        if len(languages) > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        return cls(
            {
                lang: _normalise_texts(pa.array([text]))[0].tobytes()
                for lang, text in languages
            }
        )

    def identify(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Classify each full text, returning a struct of ``lang``, ``margin`` and ``rejected``.

        The margin, from 0 to 1, is the best language's relative reduction in compressed size over
        the runner-up; a single-language model is compared with a no-dictionary baseline. Texts
        below ``min_margin`` are marked rejected but still report their best language. Ties are
        broken by language name. Null texts, texts without letters and all texts under an empty
        model are labelled ``und`` and rejected.
        """
        labels = [*sorted(self.dictionaries), UNDETERMINED]
        contents = tuple(self.dictionaries[label] for label in labels[:-1])

        def classify(texts: pa.Array) -> pa.Array:
            best_idx = np.full(len(texts), len(contents))
            margin = np.zeros(len(texts))
            has_letter = pc.match_substring_regex(texts, _LETTER).fill_null(False)
            if contents:
                sizes = _compressed_sizes(texts.filter(has_letter), contents)
                mask = has_letter.to_numpy(zero_copy_only=False)
                best_idx[mask] = sizes[:, : len(contents)].argmin(axis=1)
                ranked_sizes = np.sort(sizes, axis=1) if len(contents) > 1 else sizes
                margin[mask] = np.maximum(
                    1 - ranked_sizes[:, 0] / ranked_sizes[:, 1], 0
                )
            rejected = (best_idx == len(contents)) | (margin < min_margin)
            columns = [
                pa.array(labels).take(best_idx),
                pa.array(margin),
                pa.array(rejected),
            ]
            return pa.StructArray.from_arrays(columns, ["lang", "margin", "rejected"])

        return map_values(
            text, classify, "lang string, margin double, rejected boolean"
        )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normalise texts to lower-case, single-spaced words; return the bytes and per-text offsets."""
    data, offsets = unpack(pc.utf8_lower(texts))
    data = _NORMALISATION_TABLE[data]
    follows_word = np.concatenate([[False], data != ord(" ")])
    follows_word[offsets] = False
    is_extra_space = (data == ord(" ")) & ~follows_word[:-1]
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _compressed_sizes(texts: pa.Array, contents: tuple[bytes, ...]) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
    data, offsets = _normalise_texts(texts)
    view = memoryview(data)
    segment_rows = []
    segments = []
    for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        for start in range(text_start, text_end, SEGMENT_BYTES):
            segment_rows.append(row)
            segments.append(view[start : min(start + SEGMENT_BYTES, text_end)])
    row_idx = np.array(segment_rows, np.int64)
    sizes = (
        [len(compressor.compress(segment)) for segment in segments]
        for compressor in _get_compressors(contents)
    )
    return np.column_stack(
        [np.bincount(row_idx, column, len(texts)) for column in sizes]
    )


@lru_cache(maxsize=1)
def _get_compressors(contents: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=SEGMENT_BYTES,
        dict_size=max(map(len, contents)),
        min_match=_MIN_MATCH,
        write_content_size=False,
    )
    compressors = []
    for content in contents if len(contents) > 1 else (*contents, b" "):
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors
