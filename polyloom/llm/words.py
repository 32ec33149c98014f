"""Split text into words on ASCII whitespace, for Spark columns and Arrow batches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

from polyloom.llm.ragged import Ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def extract_words(text: Column) -> Column:
    """Return the words of a text as an array column."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the batch's words and each text's offsets into it. Null texts have no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following full stop or comma, to get fewer distinct words."""
    encoded = Ragged.from_binary(texts.cast(pa.binary()), np.uint8)
    raw_bytes = encoded.values
    punct_indices = (
        np.flatnonzero((raw_bytes[1:] == ord(".")) | (raw_bytes[1:] == ord(","))) + 1
    )
    punct_indices = punct_indices[_IS_LETTER[raw_bytes[punct_indices - 1]]]
    bounds = encoded.bounds + np.searchsorted(punct_indices, encoded.bounds)
    return (
        Ragged(np.insert(raw_bytes, punct_indices, ord(" ")), bounds)
        .to_binary()
        .cast(pa.string())
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return a dictionary of the batch's distinct words, and each text as indices into it.

    Most words repeat, so expensive per-word operations are best applied to the dictionary.
    """
    words, bounds = split_words(texts)
    encoded = pc.dictionary_encode(words)
    return encoded.dictionary, Ragged(encoded.indices.to_numpy(), bounds)


def lookup_word_indices(words: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return each word's index in ``dictionary``, or -1 if it is not found."""
    return pc.index_in(words, value_set=dictionary).fill_null(-1).to_numpy()
