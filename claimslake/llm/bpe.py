"""Byte-level BPE with the tiktoken library and a local rank file.

Very long texts are cut before encoding, only where no match of the split pattern can cross:
before a space or line break that follows a visible character. The ids are those of the text
encoded at once, while each call works on a piece of bounded length.
"""

from __future__ import annotations

import base64
import functools
import re

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimslake.llm.texts import map_rows

#: How the rank files' vocabularies split a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: Characters encoded in one call, up to the next safe boundary.
PIECE_CHARS = 100_000

_boundary = re.compile(r"(?<=\S)(?=[ \n])")


@functools.lru_cache(maxsize=2)
def load_encoding(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank per line), without special tokens;
    loaded once per Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, piece_chars: int = PIECE_CHARS):
    """The text in pieces that can be encoded separately, each at least ``piece_chars`` long
    and ending at the next safe boundary (a text without one stays whole)."""
    start = 0
    while len(text) - start > piece_chars:
        found = _boundary.search(text, start + piece_chars)
        if found is None:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """The ids of a whole text; none for NULL."""
    ids: list[int] = []
    for piece in safe_pieces(text or ""):
        ids += encoding.encode_ordinary(piece)
    return ids


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) for every whole text; NULL and empty texts have
    no ids. ``rank_file`` is a path on every executor. Only ``doc_id`` and ``text`` are read;
    repeated rows stay."""
    def prepare():
        encoding = load_encoding(rank_file)
        return lambda text: (encode(encoding, text),)

    return map_rows(docs, ["text"], "ids array<int>", prepare)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """The table with ``bytes`` added: the raw bytes that ``ids`` stand for. They are valid
    UTF-8 when the ids are a whole text's; NULL ids give no bytes."""
    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        encoding = load_encoding(rank_file)
        return ids.map(lambda own: b"" if own is None else encoding.decode_bytes(own.tolist()))

    return encoded.withColumn("bytes", decode("ids"))
