"""Encode texts into packed token IDs with a ``tokenizers`` definition, caching results per word."""

import json
import re
import string
import struct
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spotband.llm.words import WordCache

# Maximum number of words cached per Python worker, at about 30 bytes each.
WORD_CACHE_SIZE = 1_500_000

# Normaliser and pre-tokenizer steps that never cross whitespace, keep a run of letters as a single
# pre-token, and transform each letter independently.
WORD_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin, Greek and Cyrillic letters that do not compose with adjacent letters under NFC.
PLAIN_LETTERS = [
    letter
    for letter in map(chr, range(0x530))
    if letter.isalpha() and unicodedata.is_normalized("NFC", letter)
]


class TextEncoder:
    """Produces the same IDs as ``tokenizers``, with a fast path if words tokenize independently.

    The fast path caches token IDs per word. The library spends most of its time tracking offsets
    during normalisation and pre-tokenization, so the result of those steps is precomputed for each
    letter in ``PLAIN_LETTERS``, and words made of those letters are passed directly to the model.
    """

    def __init__(self, definition: str, token_type: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_type = np.dtype(token_type)
        self.end = self._pack([end_id])
        self.by_word = _tokenizes_words_independently(json.loads(definition))
        if self.by_word:
            self.spellings = _build_letter_map(self.tokenizer)
            self.is_plain = re.compile(
                f"[{''.join(map(chr, self.spellings))}]+"
            ).fullmatch
            self.memory = WordCache(self._encode_words, WORD_CACHE_SIZE)

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """Return each text's packed token IDs, without special tokens, followed by ``end_id``."""
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            ids = pa.ListArray.from_arrays(
                words.offsets, self.memory.look_up(words.values)
            )
            packed = pc.binary_join(ids, b"")
        else:
            packed = pa.array(map(self._encode_whole, texts.to_pylist()), pa.binary())
        return pc.binary_join_element_wise(packed, self.end, b"")

    def _encode_words(self, words: pa.StringArray) -> pa.BinaryArray:
        tokenize = self.tokenizer.model.tokenize
        encode_punctuation = lru_cache(self._encode_whole)

        def encode_word(word: str) -> bytes:
            if not self.is_plain(letters := word.rstrip(string.punctuation)):
                return self._encode_whole(word)
            tokens = tokenize(letters.translate(self.spellings))
            return self._pack([token.id for token in tokens]) + encode_punctuation(
                word[len(letters) :]
            )

        return pa.array(
            [encode_word(word) for word in words.to_numpy(zero_copy_only=False)],
            pa.binary(),
        )

    def _encode_whole(self, text: str) -> bytes:
        return self._pack(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.token_type.char}", *ids)


def _build_letter_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each plain letter to its normalised pre-token, skipping letters that do not yield exactly one."""
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    pre_tokens = {
        letter: pre_tokenize(tokenizer.normalizer.normalize_str(letter))
        for letter in PLAIN_LETTERS
    }
    return {
        ord(letter): splits[0][0]
        for letter, splits in pre_tokens.items()
        if len(splits) == 1
    }


def _tokenizes_words_independently(definition: dict) -> bool:
    normalisers = (definition["normalizer"] or {}).get("normalizers")
    return (
        bool(normalisers)
        and all(step in WORD_NORMALISERS for step in normalisers)
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == WORD_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in definition["added_tokens"]
        )
    )
