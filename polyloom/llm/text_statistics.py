"""Language-agnostic, document-level text statistics for quality filtering, computed in batches."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from polyloom.llm.ragged import Ragged, lengths_to_bounds, find_run_bounds
from polyloom.llm.words import dictionary_encode_words

_CHAR_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "sentence_mark",
    "symbol",
)
_LOWER, _UPPER, _DIGIT, _SPACE, _LINE_BREAK, _SENTENCE_MARK, _SYMBOL = range(
    len(_CHAR_CLASSES)
)
_PUNCTUATION_MARKS = ".,;:。、，"
_SHORT_WORD_LENGTH = 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHAR_CLASSES),
    "log_words",
    "mean_log_word_length",
    "short_word_share",
    "plain_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
)


def _classify_char(character: str) -> int:
    if character.isspace():
        return _LINE_BREAK if character == "\n" else _SPACE
    if character in _PUNCTUATION_MARKS:
        return _SENTENCE_MARK
    category = unicodedata.category(character)
    return (
        _UPPER
        if category == "Lu"
        else {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(category[0], _SYMBOL)
    )


@cache
def _build_char_class_table(limit: int) -> np.ndarray:
    return np.array(
        [
            _classify_char(chr(codepoint))
            for codepoint in range(min(limit, sys.maxunicode + 1))
        ],
        np.uint8,
    )


def _char_class_ratios(texts: pa.Array) -> np.ndarray:
    strings = texts.to_pylist()
    codepoints = Ragged(
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4"),
        lengths_to_bounds(list(map(len, strings))),
    )
    classes = Ragged(
        _build_char_class_table(
            1 << int(codepoints.values.max(initial=0)).bit_length()
        )[codepoints.values],
        codepoints.bounds,
    )
    counts = np.array(
        [
            np.bincount(text_classes, minlength=len(_CHAR_CLASSES))
            for text_classes in classes
        ]
    )
    return counts / np.maximum(classes.lengths, 1)[:, None]


def _count_repeats(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of duplicate values and the count of its most frequent one. Values are 40-bit."""
    keys = np.sort(text_indices << 40 | values)
    run_bounds = find_run_bounds(keys)
    run_text_indices = keys[run_bounds[:-1]] >> 40
    counts = np.diff(run_bounds)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, counts)
    return np.bincount(run_text_indices, counts - 1, n_texts), max_counts


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of :data:`STATISTICS` per text. Texts must be non-null; an empty text gives all zeros."""
    unique_words, words = dictionary_encode_words(texts)
    codes = words.values
    text_indices = words.owners()
    n_texts = len(words)
    lengths = pc.utf8_length(unique_words).to_numpy()
    is_alpha = pc.utf8_is_alpha(unique_words).to_numpy(zero_copy_only=False)
    word_features = (
        np.log(lengths),
        is_alpha & (lengths <= _SHORT_WORD_LENGTH),
        is_alpha,
    )

    adjacent_repeats = np.bincount(
        text_indices[1:],
        (codes[1:] == codes[:-1]) & (text_indices[1:] == text_indices[:-1]),
        n_texts,
    )
    repeated_words, top_word_counts = _count_repeats(text_indices, codes, n_texts)
    codes64 = codes.astype(np.uint64)
    trigrams = (
        (codes64[:-2] * _HASH_MULTIPLIER + codes64[1:-1]) * _HASH_MULTIPLIER
        + codes64[2:]
    ) * _HASH_MULTIPLIER >> 24
    in_same_text = text_indices[:-2] == text_indices[2:]
    repeated_trigrams, _ = _count_repeats(
        text_indices[2:][in_same_text], trigrams[in_same_text].astype(np.int64), n_texts
    )

    sums = [
        *(
            np.bincount(text_indices, feature[codes], n_texts)
            for feature in word_features
        )
    ]
    sums += [
        adjacent_repeats,
        np.maximum(top_word_counts - 1, 0),
        repeated_words,
        repeated_trigrams,
    ]
    per_word_means = np.column_stack(sums) / np.maximum(words.lengths, 1)[:, None]
    return np.column_stack(
        [_char_class_ratios(texts), np.log1p(words.lengths), per_word_means]
    )
