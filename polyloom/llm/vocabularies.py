"""Load pretrained tokenizers: ``.model`` files for sentencepiece and ``.json`` for tokenizers. No training is done."""

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from polyloom.llm.ragged import Ragged
from polyloom.llm.words import lookup_word_indices, split_words, separate_punctuation

# (token index, start character offset, exclusive end character offset, token id)
SplicePoint = tuple[int, int, int, int]

_REMEMBERED_BYTES = 16 << 20
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f"[{_LATIN_LETTERS}]+")


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class _SentencePieceEncoder:
    """Encoder backed by a sentencepiece model."""

    words_stand_alone = False

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.size = self._model.vocab_size()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without special tokens."""
        return self._model.encode(texts, num_threads=1) if texts else []

    encode_words = encode

    def landmarks(self, text: str) -> tuple[int, Iterator[SplicePoint]]:
        """Return the token count and the splice points, which are the tokens that span whole characters."""
        encoded = self._model.encode_as_offset_mapping(text)
        tokens = enumerate(zip(encoded["offsets"], encoded["ids"]))
        return len(encoded["ids"]), (
            (i, start, stop, id_) for i, ((start, stop), id_) in tokens if start < stop
        )


class _HuggingFaceEncoder:
    """Encoder backed by a Hugging Face tokenizers pipeline."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self.size = self._model.get_vocab_size()
        self.words_stand_alone = self._parts_words()
        self._spellings = self._letter_spellings()

    def _parts_words(self) -> bool:
        """Check that encoding word by word, with trailing punctuation split off, matches encoding the whole text."""
        words = ["Two", "words,", "1", "2", "it", "'s.", "-", "-", "é", "so...)"]
        separated_words, _ = split_words(separate_punctuation(pa.array(words)))
        word_ids = [
            token for ids in self.encode(separated_words.to_pylist()) for token in ids
        ]
        text_ids = self.encode(
            [sep + sep.join(words) + sep for sep in (*" \t\n\v\f\r", " \n ")]
        )
        return bool(getattr(self._model.model, "end_of_word_suffix", None)) and all(
            ids == word_ids for ids in text_ids
        )

    def _letter_spellings(self) -> dict[int, str]:
        """Map each Latin letter to its normalised, pre-tokenized form. Empty unless letter runs stay one pre-token."""
        normalizer = self._model.normalizer
        pre_tokenizer = self._model.pre_tokenizer
        added = self._model.get_added_tokens_decoder().values()
        if (
            not self.words_stand_alone
            or None in (normalizer, pre_tokenizer)
            or any(t.content.isalpha() for t in added)
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            return [
                pre_token
                for pre_token, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(text)
                )
            ]

        char_map = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LATIN_LETTERS
        }
        return (
            char_map
            if pre_tokenize(_LATIN_LETTERS) == [_LATIN_LETTERS.translate(char_map)]
            else {}
        )

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Like :meth:`encode`, but pass Latin-letter words directly to the subword model, which is 3x as fast."""
        if not self._spellings:
            return self.encode(words)
        tokenize = self._model.model.tokenize
        char_map = self._spellings
        plain_mask = list(map(bool, map(_PLAIN_WORD.fullmatch, words)))
        fallback_ids = iter(
            self.encode(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        return [
            (
                [token.id for token in tokenize(word.translate(char_map))]
                if is_plain
                else next(fallback_ids)
            )
            for word, is_plain in zip(words, plain_mask)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text, without special tokens."""
        # The library's Encoding objects are large, so encode in batches to limit memory use.
        batches = (texts[start : start + 2048] for start in range(0, len(texts), 2048))
        encode = self._model.encode_batch_fast
        return [
            encoded.ids
            for batch in batches
            for encoded in encode(batch, add_special_tokens=False)
        ]

    def landmarks(self, text: str) -> tuple[int, Iterator[SplicePoint]]:
        """Return the token count and the splice points, which are the tokens that start a new pre-token."""
        encoded = self._model.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        tokens = enumerate(zip(encoded.offsets, encoded.ids))
        return len(encoded), (
            (i, *span, id_)
            for i, (span, id_) in tokens
            if i and word_ids[i] != word_ids[i - 1]
        )


Encoder = _SentencePieceEncoder | _HuggingFaceEncoder


class CachedWordEncoder:
    """Word encoder with an LRU cache, since a lookup is many times cheaper than encoding."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._words = pa.array([], pa.string())
        self._ids = Ragged.from_lists([], np.int32)
        self._last_used = np.zeros(0, np.int32)
        self._calls = 0

    def encode(self, distinct_words: pa.Array) -> Ragged:
        """Return the token ids of each word, encoded independently."""
        self._calls += 1
        input_indices = lookup_word_indices(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        new_words = distinct_words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        new_ids = Ragged.from_lists(
            self._encoder.encode_words(new_words.to_pylist()), np.int32
        )
        self._ids = self._ids.followed_by(new_ids)
        self._last_used = np.pad(self._last_used, (0, len(new_words)))
        self._last_used[cache_indices] = self._calls

        ids = self._ids.take(cache_indices)
        if self._words.nbytes > _REMEMBERED_BYTES:
            retained_indices = np.flatnonzero(
                self._last_used > np.quantile(self._last_used, 0.2)
            )
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            self._last_used = self._last_used[retained_indices]
        return ids


# Per-process cache keyed by file digest. Python workers are reused across tasks.
_encoder_cache: dict[str, tuple[Encoder, CachedWordEncoder]] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer file that tasks can use without access to its source directory."""

    content: Broadcast
    digest: str
    is_json: bool

    @classmethod
    def share(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read the file once and broadcast it. Its size does not depend on the corpus."""
        file = Path(path)
        if file.suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers .json nor a sentencepiece .model file"
            )
        content = file.read_bytes()
        return cls(
            spark.sparkContext.broadcast(content),
            hashlib.sha256(content).hexdigest(),
            file.suffix == ".json",
        )

    def _load(self) -> tuple[Encoder, CachedWordEncoder]:
        if self.digest not in _encoder_cache:
            encoder = (_HuggingFaceEncoder if self.is_json else _SentencePieceEncoder)(
                self.content.value
            )
            _encoder_cache[self.digest] = encoder, CachedWordEncoder(encoder)
        return _encoder_cache[self.digest]

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder for whole texts."""
        return self._load()[0]

    @property
    def word_encoder(self) -> CachedWordEncoder:
        """The per-process cached encoder for single words."""
        return self._load()[1]
