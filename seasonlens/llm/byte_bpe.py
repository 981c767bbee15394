"""Byte-level BPE with a local rank file: whole texts to token ids and back.

Long texts are cut where the split pattern ends a match in any case, between a
character and the blank or line break after it, so the ids are those of the text
in one piece.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# Split pattern that belongs to the public byte-level rank files of 50,256 tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 16
_SAFE_CUT = re.compile(r"(?<=\S)[ \n]")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """The text in pieces of about ``size`` characters that can be encoded apart; longer where no safe cut exists."""
    pieces, start = [], 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        pieces.append(text[start : cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def _binary(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())


def encoded(text: Column, ranks: bytes) -> Column:
    """Token ids of a text column as little-endian unsigned 32-bit integers; null counts as empty.

    ``ranks`` is the content of the rank file.  No special tokens are known, so
    their strings are ordinary text.
    """

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return _binary([b"".join(encoding.encode_to_numpy(p).astype("<u4").tobytes() for p in safe_pieces(t.as_py() or "")) for t in column])

    return encode(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The bytes that token ids stand for, which need not be whole characters; null stays null."""

    @F.arrow_udf("binary")
    def decode(column: pa.Array) -> pa.Array:
        encoding = _encoding(ranks)
        return _binary([None if v.as_py() is None else encoding.decode_bytes(np.frombuffer(v.as_buffer(), "<u4").tolist()) for v in column])

    return decode(ids)
