"""Tokenizing, token files, packing and byte-level BPE: exact round trips."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimslake.llm import bpe, packing, token_files
from claimslake.llm.texts import shared_folder
from claimslake.llm.word_ids import word_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, RANKS = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/byte_bpe_50k.tiktoken"
TEXTS = [None, "", "One two. Three\nfour's 12th!", " lead", "trail ", "a  b\t c\n\nd", "é ü Ñandú 漢字 🙂",
         "it's 's x's\x1c y", "<|endoftext|> stays text", "word" * 3000, "one two three " * 2000,
         "One two. Three\nfour's 12th!"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * n, text, "x") for n, text in enumerate(TEXTS)],
                                 "doc_id long, text string, ids string").repartition(3)


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return {7 * n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            for n, text in enumerate(TEXTS)}


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_by_word_ids_equal_whole_text_ids():
    rng, tokenizer = random.Random(8), word_tokenizer(VOCABULARY)
    parts = ["the", "Word", "é", "'s", "'", "12", "\n", " ", " ", " ", ".", ",!", "\t", "$$", "ß", "\x85", "²"]
    for text in TEXTS[1:] + ["".join(rng.choices(parts, k=30)) for _ in range(3000)]:
        assert tokenizer.encode(text) == tokenizer._whole(text), text


def test_token_files_hold_every_document(spark, docs, expected):
    parts = token_files.write_token_files(docs, VOCABULARY, shared_folder(spark, "ids"), partitions=4)
    start, rows = 0, {row.doc_id: row for row in token_files.read_token_files(spark, parts).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, ids in sorted(expected.items()):
        row = rows[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), checksum(ids))
        start += len(ids)
    path = parts.orderBy("part").first().path
    ids, doc_ids, offsets = token_files.open_ids(path)
    assert ids.dtype == np.uint16 and ids[:offsets[1]].tolist() == expected[int(doc_ids[0])]
    empty = token_files.write_token_files(docs.limit(0), VOCABULARY, shared_folder(spark, "ids"))
    assert token_files.read_token_files(spark, empty).count() == 0


def test_packing_places_every_id_once(docs, expected):
    pieces = packing.pack_documents(docs, VOCABULARY, size=64).collect()
    by_doc, by_sequence = {}, {}
    for piece in pieces:
        by_doc.setdefault(piece.doc_id, []).append(piece)
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    for doc_id, ids in expected.items():
        own = sorted(by_doc[doc_id], key=lambda piece: piece.start)
        assert b"".join(piece.ids for piece in own) == np.array(ids, "<u4").tobytes()
        assert {piece.doc_tokens for piece in own} == {len(ids)}
    for own in by_sequence.values():
        at = 0
        for piece in sorted(own, key=lambda piece: piece.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 64
    assert packing.pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_best_fit_equals_a_linear_search():
    rng = random.Random(6)
    for _ in range(50):
        lengths = [rng.randint(1, 32) for _ in range(60)]
        rooms, windows = [], {}
        for item in sorted(range(60), key=lambda i: -lengths[i]):
            fitting = [room for room in rooms if room >= lengths[item]]
            room = min(fitting) if fitting else 32
            if fitting:
                rooms.remove(room)
            rooms.append(room - lengths[item])
        for (window, offset), length in zip(packing.best_fit_decreasing(lengths, 32), lengths):
            windows.setdefault(window, []).append((offset, length))
        for own in windows.values():
            own.sort()
            assert all(a + b == c for (a, b), (c, _) in zip(own, own[1:]))
        assert sorted(rooms) == sorted(32 - sum(n for _, n in own) for own in windows.values())


def test_bpe_round_trip_and_safe_boundaries(docs):
    encoding = bpe.load_encoding(RANKS)
    rows = bpe.decode_documents(bpe.encode_documents(docs, RANKS), RANKS).collect()
    for row in rows:
        text = TEXTS[row.doc_id // 7] or ""
        assert row.ids == encoding.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    rng = random.Random(9)
    for _ in range(500):
        text = "".join(rng.choices(["a", "B", " ", " ", "\n", "\t", "'s", "1", "!", "é"], k=80))
        pieces = list(bpe.safe_pieces(text, 10))
        assert "".join(pieces) == text
        assert [i for piece in pieces for i in encoding.encode_ordinary(piece)] == encoding.encode_ordinary(text)
