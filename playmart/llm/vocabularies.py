"""Tokenizer families, each defining where text can be split without changing its token IDs and how to encode a piece."""

from __future__ import annotations

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm.words import (
    SPACE,
    TextBatch,
    Words,
    is_alphanumeric,
    is_whitespace,
    in_char_range,
)

EncodeFn = Callable[[bytes], list[int]]

# The expected normalizers and split pattern of a lowercasing word-level BPE.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
_END_OF_CYRILLIC = 0x530


def read_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer from a ``tokenizers`` JSON file or a SentencePiece ``.model`` file.

    Raises ``ValueError`` if no supported family's pre-tokenization is guaranteed to preserve its token IDs.
    """
    content = Path(path).read_bytes()
    for vocabulary_cls in (
        [SentencePieceVocabulary]
        if path.endswith(".model")
        else [WordLevelBpe, ByteLevelBpe]
    ):
        if (vocabulary := vocabulary_cls(content)).cuts_safely():
            return vocabulary
    raise ValueError(f"{path} normalizes or splits text in a way that isn't supported")


@dataclass(frozen=True)
class Vocabulary(ABC):
    """The contents of a tokenizer file, which can be sent to workers that have no access to the file."""

    content: bytes

    @staticmethod
    @abstractmethod
    def pre_tokens(column: pa.Array) -> Words:
        """Split texts only where the tokenizer is guaranteed to split them. It may split a piece further."""

    @abstractmethod
    def cuts_safely(self) -> bool:
        """Return whether the tokenizer has the configuration that ``pre_tokens`` relies on."""

    @abstractmethod
    def load(self) -> EncodeFn:
        """Load the tokenizer and return a function that encodes a piece to token IDs."""


class WordLevelBpe(Vocabulary):
    """A BPE tokenizer that lowercases text and drops whitespace."""

    @staticmethod
    def pre_tokens(column: pa.Array) -> Words:
        """Split on whitespace and before punctuation.

        An uppercase letter after whitespace is lowercased, unless a combining mark might follow it.
        """
        texts = TextBatch.of(column)
        data = texts.data
        in_word = ~is_whitespace(data)
        is_split = _is_punctuation_after_word(data)
        starts = np.flatnonzero((in_word[1:] & ~in_word[:-1]) | is_split) + 1
        ends = np.flatnonzero((in_word[:-1] & ~in_word[1:]) | is_split) + 1
        data[1:-1] += (
            in_char_range(data[1:-1], "A", "Z") & ~in_word[:-2] & (data[2:] < 0x80)
        ).view(np.uint8) * np.uint8(0x20)
        return Words(texts, starts, ends)

    def cuts_safely(self) -> bool:
        config = json.loads(self.content)
        split, *_ = (config["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        return (
            (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
            and (split.get("pattern"), split.get("behavior"), split.get("invert"))
            == (_SPLIT_PATTERN, "Removed", True)
            and _has_plain_special_tokens(config)
        )

    def load(self) -> EncodeFn:
        tokenizer = _load_tokenizer(self.content)
        tokenize = tokenizer.model.tokenize
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        # Fast path: a run of these letters is one pre-token, so translating it and calling the model directly is 4x faster.
        letters = {
            char: tokenizer.normalizer.normalize_str(char)
            for char in map(chr, range(_END_OF_CYRILLIC))
        }
        letters = {
            char: normalized
            for char, normalized in letters.items()
            if char.isalpha() and normalized.isalpha()
        }
        translation_table = {
            ord(char): pre_tokenize(normalized)[0][0]
            for char, normalized in letters.items()
        }
        is_word = re.compile(f"[{''.join(letters)}]+").fullmatch

        def encode(piece: bytes) -> list[int]:
            text = piece.decode("utf-8", "replace")
            if piece.isalpha():
                return [token.id for token in tokenize(text.lower())]
            if is_word(text):
                return [
                    token.id for token in tokenize(text.translate(translation_table))
                ]
            return tokenizer.encode(text, add_special_tokens=False).ids

        return encode


class ByteLevelBpe(Vocabulary):
    """A byte-level BPE tokenizer that attaches whitespace to the following word."""

    @staticmethod
    def pre_tokens(column: pa.Array) -> Words:
        """Split at the start of each whitespace run and before punctuation."""
        texts = TextBatch.of(column)
        data = texts.data
        is_split = (
            _ends_visible_character(data)[:-1] & is_whitespace(data[1:])
        ) | _is_punctuation_after_word(data)
        return _split_at_offsets(texts, np.flatnonzero(is_split) + 1, skipped=0)

    def cuts_safely(self) -> bool:
        config = json.loads(self.content)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and _has_plain_special_tokens(config)
        )

    def load(self) -> EncodeFn:
        tokenizer = _load_tokenizer(self.content)
        return lambda piece: tokenizer.encode(
            piece.decode("utf-8", "replace"), add_special_tokens=False
        ).ids


class SentencePieceVocabulary(Vocabulary):
    """A SentencePiece model that adds a prefix space, does no other normalization, and has no multi-word tokens."""

    @staticmethod
    def pre_tokens(column: pa.Array) -> Words:
        """Split at the first space after a word. The space is dropped because the model prepends one to each piece."""
        texts = TextBatch.of(column)
        is_split = _ends_visible_character(texts.data)[:-1] & (texts.data[1:] == SPACE)
        return _split_at_offsets(texts, np.flatnonzero(is_split) + 1, skipped=1)

    def cuts_safely(self) -> bool:
        model = SentencePieceProcessor(model_proto=self.content)
        has_multiword_tokens = any(
            "▁" in model.id_to_piece(token_id).lstrip("▁")
            for token_id in range(len(model))
        )
        return not has_multiword_tokens and model.normalize("A  ﬁ\t ") == "▁A▁▁ﬁ\t▁"

    def load(self) -> EncodeFn:
        return SentencePieceProcessor(model_proto=self.content).encode


def _load_tokenizer(content: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _has_plain_special_tokens(config: dict) -> bool:
    """Return whether all special tokens survive pre-tokenization intact and match regardless of adjacent text."""
    return all(
        re.fullmatch(r"<\|[A-Za-z0-9]+\|>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )


def _is_punctuation_after_word(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[1:]`` of the ASCII punctuation that follows a letter or digit."""
    ends_word = is_alphanumeric(data)
    # Exclude the pipe character, which follows a word inside special tokens.
    is_punctuation = in_char_range(data, "!", "~") & ~ends_word & (data != ord("|"))
    # Characters with lead byte 0xC3 are accented letters, except for the multiplication and division signs.
    ends_word[1:] |= (
        (data[:-1] == 0xC3)
        & in_char_range(data[1:], "\x80", "\xbf")
        & (data[1:] | 0x20 != 0xB7)
    )
    return ends_word[:-1] & is_punctuation[1:]


def _ends_visible_character(data: np.ndarray) -> np.ndarray:
    """Flag characters that are definitely neither whitespace nor SentencePiece's space marker.

    The mask is only meaningful at the last byte of each character.
    """
    is_visible = in_char_range(data, "!", "~") | (data >= 0x80)
    # The space marker and all non-ASCII whitespace start with one of these four lead bytes.
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= ~in_char_range(data[:-2], "\xe1", "\xe3")
    return is_visible


def _split_at_offsets(texts: TextBatch, offsets: np.ndarray, skipped: int) -> Words:
    """Split texts at byte offsets, dropping ``skipped`` bytes at each. Ignore splits that leave an empty last piece."""
    text_spans = texts.whole()
    offsets = offsets[
        offsets + skipped < text_spans.ends[np.searchsorted(text_spans.ends, offsets)]
    ]
    non_empty = text_spans.lengths > 0
    starts = np.append(text_spans.starts[non_empty], offsets + skipped)
    ends = np.append(text_spans.ends[non_empty], offsets)
    return Words(texts, np.sort(starts, kind="stable"), np.sort(ends, kind="stable"))
