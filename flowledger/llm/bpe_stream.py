"""Streaming byte-level BPE encoder and decoder, each with constant-size state."""

from __future__ import annotations

import codecs
import json
import re

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from flowledger.errors import UsageError
from flowledger.llm.arrays import (
    CharacterLookupTable,
    to_binary_array,
    to_code_points,
    flatten_bytes,
)
from flowledger.llm.bpe_merges import MergeRules

# Surrogates never occur in valid text, so they serve as sentinels. The first marks the end of a text in a stream,
# and the following ones are placeholders for special tokens.
END_OF_TEXT = "\ud800"
END_OF_TEXT_ID = 2**31 - 1
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Whether a character starts a word depends on this many preceding characters, plus one character of lookahead.
_CONTEXT_CHARS = 4

_OTHER, _LETTER, _NUMBER, _SPACE, _MARK = range(5)


def _classify_character(character: str) -> int:
    """Classify a character using the `tokenizers` regex engine, to avoid Unicode version mismatches."""
    if END_OF_TEXT <= character <= "\udfff":
        return _MARK
    patterns = {_LETTER: r"\p{L}", _NUMBER: r"\p{N}", _SPACE: r"\s"}
    replacers = {
        char_class: normalizers.Replace(Regex(pattern), "")
        for char_class, pattern in patterns.items()
    }
    matched = (
        char_class
        for char_class, replacer in replacers.items()
        if not replacer.normalize_str(character)
    )
    return next(matched, _OTHER)


_CHARACTER_CLASSES = CharacterLookupTable(_classify_character)


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes represent themselves; others use code points 256+."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules, parsed from the `tokenizers` library's JSON format."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        token_bytes = [b""] * (max(*ids.values(), *special_tokens.values()) + 1)
        for token, token_id in (ids | special_tokens).items():
            is_byte_encoded = all(character in alphabet for character in token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if is_byte_encoded else token.encode()
            )
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        )
        self.merges = MergeRules(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            token_bytes,
        )
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self.byte_ids = np.array([ids[character] for character in alphabet], np.int32)
        self.marks = {
            token: chr(ord(END_OF_TEXT) + offset)
            for offset, token in enumerate(special_tokens, 1)
        }
        self.mark_ids = np.array([END_OF_TEXT_ID, *special_tokens.values()], np.int32)
        self.special = re.compile(
            "|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            or "(?!)"
        )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported_options = list(
        map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
    )
    unsupported_options += [
        token.get(name)
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported_options += [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise UsageError(
            "only plain byte-level BPE tokenizers, without a normalizer or affixes, can be streamed"
        )


def find_word_starts(code_points: np.ndarray) -> np.ndarray:
    """Return a mask of word starts under the byte-level pre-tokenizer regex, using only neighbouring characters.

    A word is a contraction; a run of letters, numbers or other symbols with at most one leading space; or a run
    of whitespace, excluding its last character if a word follows.
    """
    classes = _CHARACTER_CLASSES[code_points].astype(np.uint8)
    is_sentinel = classes == _MARK
    is_whitespace = classes == _SPACE
    is_space = code_points == ord(" ")
    precedes_word = np.append(~(is_whitespace | is_sentinel)[1:], False)
    starts = is_sentinel | is_whitespace & precedes_word
    starts[1:] |= (classes[1:] != classes[:-1]) & ~(is_space & precedes_word)[:-1]
    apostrophes = np.flatnonzero(starts & (code_points == ord("'")))
    padded = np.pad(code_points, (0, 2))
    for suffix in CONTRACTIONS if len(apostrophes) else ():
        letter_matches = [
            padded[apostrophes + offset] == ord(letter)
            for offset, letter in enumerate(suffix, 1)
        ]
        match_starts = apostrophes[np.all(letter_matches, axis=0)]
        match_ends = match_starts + 1 + len(suffix)
        starts[match_starts + 1], starts[match_ends[match_ends < len(starts)]] = (
            False,
            True,
        )
    return starts


class StreamEncoder:
    """Incrementally encode arbitrarily split text, emitting each token once further input cannot change it.

    Buffers only a possible special token prefix, a few characters of context, and up to `MergeRules.span` bytes
    of an incomplete word. `END_OF_TEXT` flushes the buffered input and is emitted as `END_OF_TEXT_ID`.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unmatched = ""
        self._context = END_OF_TEXT
        self._undecided = ""
        self._open_word = np.empty(0, np.int32)

    @property
    def held(self) -> int:
        """The number of characters and bytes currently buffered."""
        return (
            len(self._unmatched)
            + len(self._context)
            + len(self._undecided)
            + len(self._open_word)
        )

    def feed(self, text: str) -> np.ndarray:
        """Consume a chunk of text and return the token ids that are now final."""
        return self._merge(*self._split(self._mark_special_tokens(text)))

    def _mark_special_tokens(self, text: str) -> str:
        text = self._unmatched + text
        sentinels = self._vocabulary.marks
        parts = []
        consumed = 0
        safe_end = max(
            len(text) - max(map(len, sentinels), default=1) + 1,
            text.rfind(END_OF_TEXT) + 1,
        )
        for match in self._vocabulary.special.finditer(text):
            if match.start() < safe_end:
                parts += text[consumed : match.start()], sentinels[match[0]]
                consumed = match.end()
        self._unmatched = text[max(consumed, safe_end) :]
        return "".join([*parts, text[consumed:safe_end]])

    def _split(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Pre-tokenize text that has enough lookahead, returning byte token ids and word or end-of-text boundaries."""
        text = self._undecided + text
        ready_text = text if text.endswith(END_OF_TEXT) else text[:-1]
        code_points = to_code_points(self._context + text)
        ready_slice = slice(len(self._context), len(self._context) + len(ready_text))
        starts = find_word_starts(code_points)[ready_slice]
        code_points = code_points[ready_slice]
        self._context, self._undecided = (self._context + ready_text[-_CONTEXT_CHARS:])[
            -_CONTEXT_CHARS:
        ], text[len(ready_text) :]

        utf8_bytes = np.frombuffer(ready_text.encode(errors="replace"), np.uint8)
        symbols = self._vocabulary.byte_ids.take(utf8_bytes)
        char_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
        sentinel_indices = np.flatnonzero(code_points >> 11 == ord(END_OF_TEXT) >> 11)
        symbols[char_offsets[sentinel_indices]] = self._vocabulary.mark_ids[
            code_points[sentinel_indices] - ord(END_OF_TEXT)
        ]
        boundaries = char_offsets[np.flatnonzero(starts)]
        return symbols, (
            np.append(boundaries, len(symbols))
            if ready_text.endswith(END_OF_TEXT)
            else boundaries
        )

    def _merge(self, symbols: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Merge the complete words and the stable prefix of the incomplete one. Long words are merged in windows."""
        merges = self._vocabulary.merges
        token_chunks = []
        next_word = 0
        boundaries = np.concatenate(
            [
                [0],
                boundaries + len(self._open_word),
                [len(self._open_word) + len(symbols)],
            ]
        )
        symbols = np.concatenate([self._open_word, symbols])
        for word_index in np.flatnonzero(np.diff(boundaries) > merges.span):
            tokens, consumed = merges.stable_tokens(
                symbols[boundaries[word_index] : boundaries[word_index + 1]]
            )
            token_chunks += (
                self._merge_whole_words(
                    symbols, boundaries[next_word : word_index + 1]
                ),
                tokens,
            )
            boundaries[word_index], next_word = (
                boundaries[word_index] + consumed,
                word_index,
            )
        self._open_word = symbols[boundaries[-2] :].copy()
        return np.concatenate(
            [*token_chunks, self._merge_whole_words(symbols, boundaries[next_word:-1])]
        )

    def _merge_whole_words(
        self, symbols: np.ndarray, boundaries: np.ndarray
    ) -> np.ndarray:
        """Merge complete words, using dictionary encoding so that each distinct word is merged only once."""
        words = to_binary_array(symbols, boundaries).dictionary_encode()
        distinct_words, offsets = flatten_bytes(words.dictionary)
        tokens = to_binary_array(
            *self._vocabulary.merges.merge_words(
                distinct_words.view(np.int32), offsets // 4
            )
        )
        return flatten_bytes(tokens.take(words.indices))[0].view(np.int32)


class StreamDecoder:
    """Incrementally decode arbitrarily split token ids, emitting each character once its last byte arrives.

    Buffers at most three bytes of an incomplete UTF-8 character. Invalid byte sequences are replaced with
    U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._spellings = vocabulary.spellings
        self.pending = b""

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume token ids and return the completed characters. `final` flushes and resets for the next text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))].astype(np.int64)
        data = (
            self.pending + flatten_bytes(self._spellings.take(valid_ids))[0].tobytes()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text
