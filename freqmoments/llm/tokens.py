"""Token ids of texts by a BPE vocabulary file that drops white space.

Such a vocabulary encodes a text as the concatenation of its space-separated
parts, so parts are encoded once and remembered: prose repeats most of its words.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

#: Parts remembered by one Python worker before it starts afresh (about 100 MB).
REMEMBERED = 400_000
#: Characters whose parts are looked up together.
BLOCK = 1_000_000
#: A word of Latin letters that lower-case and compose one by one, with nothing but a run of marks after it.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")
#: What a vocabulary must do with a text for `PLAIN` words to be taken apart here: lower-case it,
#: and split runs of letters from the marks between. All others leave every new part to the library.
PLAIN_STEPS = [
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
]
NOTHING = re.compile("(?!)")


@functools.cache
def load(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


class Remembered(dict):
    """The ids of parts; those of a part not met before come from `learn`."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__({"": b""})
        self.learn = learn

    def __missing__(self, part: str) -> bytes:
        ids = self[part] = self.learn(part)
        return ids


class WordEncoder:
    """Encodes texts part by part, with a bounded memory of parts."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        if ids_of(self.tokenizer, " a \n b ") != ids_of(self.tokenizer, "a") + ids_of(self.tokenizer, "b"):
            raise ValueError("the vocabulary must drop white space between words")
        self.model = self.tokenizer.model
        steps = json.loads(self.tokenizer.to_str())
        self.plain = PLAIN if [steps["normalizer"], steps["pre_tokenizer"]] == PLAIN_STEPS else NOTHING
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xDF, 0x100)}
        self.known = Remembered(self._learn)

    def encode(self, text: str) -> bytes:
        """The ids of `text` as little-endian unsigned 32-bit integers."""
        return b"".join(self._block(block) for block in blocks(text))

    def _block(self, text: str) -> bytes:
        ids = b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self.known) > REMEMBERED:
            self.known = Remembered(self._learn)
        return ids

    def _learn(self, part: str) -> bytes:
        plain = self.plain.fullmatch(part)
        if not plain:
            return packed(ids_of(self.tokenizer, part))
        word, mark = plain.groups()
        lower = word.lower()
        if mark or lower != part:
            return self.known[lower] + self.known[mark]
        return packed([t.id for t in self.model.tokenize(part if part.isascii() else part.translate(self.spelling))])


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def blocks(text: str) -> Iterator[str]:
    """`text` in blocks that end at a space, of about `BLOCK` characters."""
    start = 0
    while len(text) - start > BLOCK:
        end = text.find(" ", start + BLOCK)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:] if start else text


@functools.cache
def encoder(path: str) -> WordEncoder:
    """This Python process's encoder for a vocabulary file."""
    return WordEncoder(path)


def encode_text(text: Column, path: str) -> Column:
    """Binary column: the ids of each text (null: empty) as little-endian
    unsigned 32-bit integers, without special tokens added."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        words = encoder(path)
        return pd.Series([words.encode(t) if t else b"" for t in texts], dtype=object)

    return encode(text)
