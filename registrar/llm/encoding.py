"""Splitting texts for byte-level tokenizers, and encoding them with a memo per word.

The split pattern of these tokenizers never joins a space to the character
before it unless that is white space too. A text may therefore be cut before
each space that follows a visible character, and the parts treated one by one.
New parts are cut further where the pattern always cuts: between a letter and
the punctuation or line break after it, and around a single line break. None of
the punctuation cut at follows a letter inside an added token. Words
repeat, so one result per word is kept; a full memo stops growing, and later
new words are worked out anew each time, so memory stays bounded.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Callable

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

MEMO_WORDS = 400_000
BYTE_BPE = "byte_bpe_50k.json"
_CUT = re.compile(r"(?<=\S) ")
_INNER_CUT = re.compile(
    r"""(?<=[A-Za-zÀ-ÖØ-öø-ÿ])(?=[.,:;!?#*$%&()"-])|(?<=\S)(?=\n\S)|(?<=\S\n)(?=\S)"""
)
# Letters below this one (Latin, Greek, Cyrillic) are letters to every Unicode version in use.
_LETTERS_END = "\u0530"
# Byte-level vocabularies write a visible Latin-1 character for its byte, and for
# the other bytes, in ascending order, the characters from U+0100 on.
_UNSEEN = [*range(33), *range(127, 161), 173]
BYTE_SIGNS = {byte: 256 + place for place, byte in enumerate(_UNSEEN)}
SPACE_SIGN = chr(BYTE_SIGNS[ord(" ")])


def tokenizer_path(path: str | None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)


def share_tokenizer(spark: SparkSession, path: str | None) -> Broadcast:
    """The tokenizer's definition, a file of a few MB, for all executors."""
    with open(tokenizer_path(path), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordMemo(dict):
    """The result for a space and a word, by word; None for what cannot stand alone.

    ``work`` gives the result for a stretch of text; results of adjacent
    stretches add up.
    """

    def __init__(self, work: Callable[[str], object]):
        super().__init__()
        self.direct = work
        self.bare = functools.lru_cache(maxsize=MEMO_WORDS // 8)(work)

    def __missing__(self, word: str):
        result = None if not word or word[-1].isspace() else self.work(" " + word)
        # What holds a line break hardly ever comes again.
        if len(self) < MEMO_WORDS and "\n" not in word:
            self[word] = result
        return result

    def work(self, part: str):
        """The result for any stretch that the split pattern treats by itself."""
        if part[1:].isalpha():
            return self.direct(part)
        first, *others = _INNER_CUT.split(part)
        if not others:
            return self.direct(part)
        result = self[first[1:]] if first[0] == " " else self.bare(first)
        for other in others:
            result += self.bare(other)
        return result

    def parts(self, text: str) -> list:
        """The results of all parts of ``text``, in order."""
        first, *words = text.split(" ")
        results = [self.work(first)] if first else []
        results += map(self.__getitem__, words)
        if not first[-1:].isspace() and None not in results:
            return results
        # Runs of white space: cut only where a visible character comes before.
        first, *words = _CUT.split(text)
        results = [self.work(first)] if first else []
        for word in words:
            known = self[word]
            results.append(self.work(" " + word) if known is None else known)
        return results


class TextEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.rewrites = self.tokenizer.normalizer is not None
        self.memo = WordMemo(self._encode)

    def _encode(self, part: str) -> bytes:
        word = part.removeprefix(" ")
        if not word.isalpha() or self.rewrites or max(word) >= _LETTERS_END:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        else:
            # One unit of the split pattern, ready for the model but for its signs for bytes.
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(BYTE_SIGNS)
            unit = SPACE_SIGN + word if part[0] == " " else word
            ids = [token.id for token in self.model.tokenize(unit)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        return b"".join(self.memo.parts(text)) if text else b""


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(definition)
