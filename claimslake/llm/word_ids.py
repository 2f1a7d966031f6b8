"""Token ids of whole texts with a byte-level ``tokenizers`` vocabulary, word by word.

A byte-level vocabulary never merges across the boundary between a visible character and
the single space or line break after it, so a text can be cut there. The words repeat a lot
across a corpus; their ids are remembered, which is several times faster than encoding whole
texts. Texts with runs of white space are encoded whole.
"""

from __future__ import annotations

import functools
import json
import os
import string
import sys

import numpy as np
from tokenizers import Tokenizer

#: Words remembered of each kind before the memory is emptied (about 40 MB). Spark reuses its
#: Python workers, so what one stage remembers is still there in the next.
REMEMBERED_WORDS = 200_000

#: What a text must not hold to be encoded word by word: white space other than spaces and
#: line breaks, and runs of these.
SPACE_RUNS = ("  ", "\n\n", " \n", "\n ", *(
    char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace() and char not in " \n"))


#: Marks that may follow a word's letters; together they are one pre-tokenized unit. An
#: apostrophe is not among them, as it can start a contraction.
CLOSING_MARKS = string.punctuation.replace("'", "")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {
        byte: chr(0x100 + place) for place, byte in enumerate(others)}


class _Words(dict):
    """Ids (little-endian uint32 bytes) of a word with ``before`` before it, on demand."""

    def __init__(self, tokenizer: Tokenizer, before: str):
        self.before = before
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.tokenize = tokenizer.model.tokenize
        self.symbols = byte_symbols()
        self.first_symbol = before.translate(self.symbols)
        self.id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def _ids(self, symbols: str) -> bytes:
        return b"".join([self.id_bytes[token.id] for token in self.tokenize(symbols)])

    def __missing__(self, word: str) -> bytes:
        body = word.rstrip(CLOSING_MARKS)
        if not body.isalpha():
            ids = b"".join([self._ids(symbols) for symbols, _ in self.split(self.before + word)])
        elif len(body) < len(word):
            ids = self[body] + self._ids(word[len(body):])
        elif word.isascii():  # letters stand for themselves
            ids = self._ids(self.first_symbol + word)
        else:
            ids = self._ids((self.before + word).encode().decode("latin-1").translate(self.symbols))
        self[word] = ids
        return ids


class WordTokenizer:
    """Encodes whole texts, special tokens' strings being ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)
        before = steps.get("pre_tokenizer") or {}
        self.by_word = (steps.get("normalizer") is None and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space"))
        if self.by_word:
            self.first, self.later = _Words(self.tokenizer, ""), _Words(self.tokenizer, " ")
            self.line_break = self._whole("\n")

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for NULL."""
        if not text:
            return b""
        if not self.by_word or any(map(text.__contains__, SPACE_RUNS)):
            return self._whole(text)
        for words in (self.first, self.later):
            if len(words) > REMEMBERED_WORDS:
                words.clear()
        lines = []
        for line in text.split("\n"):
            first, *later = line.split(" ")
            lines.append(self.first[first] + b"".join(map(self.later.__getitem__, later)))
        return self.line_break.join(lines)

    def _whole(self, text: str) -> bytes:
        if not text:
            return b""
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)
