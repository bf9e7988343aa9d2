"""Load tokenizer files and encode text with the `tokenizers` library inside Spark tasks."""

from __future__ import annotations

import os
import string
from functools import cached_property
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from flowledger.errors import UsageError
from flowledger.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    to_python_strings,
)
from flowledger.llm.words import to_space_delimited_bytes
from flowledger.sources.files import HadoopPath

WORD_CACHE_SIZE = 750_000
MAX_CACHED_WORD_BYTES = 64
WORDS_PER_CALL = 1000
# Delimits words batched into one tokenizer call. If a word also produces this id, each is encoded separately.
_SEPARATOR = "~"
_PUNCTUATION = ".,;:!?"
_OTHER, _BLANK, _LETTER, _STOP = range(4)
_PROBE_TEXT = " It's  42\tCAFÉS,\r\né ́x\x0b\x0c-- 'll of the ΟΔΟΣ 字 "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise UsageError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return f"{folder}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a tokenizer definition on the driver only, from its local disk unless `path` is a URI."""
    return (
        HadoopPath(spark, path).read_bytes()
        if "://" in str(path)
        else Path(path).read_bytes()
    ).decode()


class TextEncoder:
    """Encodes text to the same ids as `tokenizers`, without added special tokens, truncation or padding.

    If a tokenizer discards whitespace, encoding a text is equivalent to encoding its words separately. In that
    case each distinct word is encoded only once, and each worker keeps a bounded cache of the results.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._remembered: dict[bytes, bytes] = {}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark runs one task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _divider_id(self) -> int | None:
        """The separator's token id, or None if this tokenizer does not support word-by-word encoding."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text_ids, whitespace_ids, separator_ids, *word_ids = self._ids(
            [_PROBE_TEXT, " \t\r\n", _SEPARATOR, *_PROBE_TEXT.split()]
        )
        is_splittable = (
            not whitespace_ids
            and text_ids == list(chain(*word_ids))
            and all(len(token.content.split()) == 1 for token in added_tokens)
        )
        return separator_ids[0] if is_splittable and len(separator_ids) == 1 else None

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Byte class lookup table for finding word boundaries.

        Words are split at whitespace, and between a letter and punctuation that the tokenizer never merges with it.
        """
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        char_classes = dict.fromkeys(string.whitespace, _BLANK) | dict.fromkeys(
            string.ascii_letters, _LETTER
        )
        for punct in _PUNCTUATION:
            unspaced_ids, spaced_ids = self._ids(
                [
                    f"{prefix}{punct} ".join([*string.ascii_letters, "word", ""])
                    for prefix in ("", " ")
                ]
            )
            if unspaced_ids == spaced_ids and punct not in added_chars:
                char_classes[punct] = _STOP
        return bytes(char_classes.get(chr(byte), _OTHER) for byte in range(256))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Null text is treated as empty."""
        if self._divider_id is None:
            ids = self._ids(to_python_strings(texts))
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        data, offsets = to_space_delimited_bytes(texts)
        byte_classes = np.frombuffer(
            data.tobytes().translate(self._byte_kinds), np.uint8
        )
        word_mask = byte_classes != _BLANK
        start_mask = word_mask.copy()
        start_mask[1:] &= ~word_mask[:-1] | (byte_classes[:-1] == _LETTER) & (
            byte_classes[1:] == _STOP
        )
        word_bytes = data[word_mask]
        words = to_binary_array(
            word_bytes,
            np.append(np.flatnonzero(start_mask[word_mask]), len(word_bytes)),
        ).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            pa.array(self._packed_ids(words.dictionary), pa.binary()).take(
                words.indices
            )
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(np.flatnonzero(start_mask), offsets)] // 4,
        )

    def _packed_ids(self, distinct_words: pa.Array) -> list[bytes]:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._remembered.get, words))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            for i, ids in zip(
                batch_indices,
                self._encode_words([words[i] for i in batch_indices]),
                strict=True,
            ):
                packed_ids[i] = ids
        cacheable_indices = (
            i for i in cache_misses if len(words[i]) <= MAX_CACHED_WORD_BYTES
        )
        remaining_capacity = WORD_CACHE_SIZE - len(self._remembered)
        self._remembered.update(
            (words[i], packed_ids[i])
            for i in islice(cacheable_indices, remaining_capacity)
        )
        return packed_ids

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        ids = np.array(
            self._ids(
                [
                    f" {_SEPARATOR} ".encode()
                    .join([*words, b""])
                    .decode(errors="replace")
                ]
            )[0],
            np.uint32,
        )
        separator_indices = np.flatnonzero(ids == self._divider_id)
        if len(separator_indices) != len(words):
            ids_per_word = self._ids([word.decode(errors="replace") for word in words])
            return [
                np.array(word_ids, np.uint32).tobytes() for word_ids in ids_per_word
            ]
        offsets = np.append(0, separator_indices - np.arange(len(separator_indices)))
        return (
            to_binary_array(ids[ids != self._divider_id], offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
