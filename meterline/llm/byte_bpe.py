"""Byte-level BPE encoding and decoding with a sentencepiece model built from ranks.

A rank file lists every token's bytes with its merge rank. ``model_bytes``
writes them as a sentencepiece BPE model: each byte becomes one printable
character, the piece scores are the negative ranks, so the best merge is that of
the lowest rank, and the normaliser is the identity. No tokenizer is trained.

Texts are cut into pre-tokens by the vocabulary's split pattern, and each
pre-token is encoded on its own. Frequent pre-tokens are encoded once per task.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Unicode defines it. The split pattern names it explicitly,
# because regex engines differ on the separators 28 to 31.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
SPACE_RUN = re.compile(f" [{SPACE}]")
# Words whose ids a task remembers.
REMEMBERED = 300_000
# Rows that are encoded before their results are handed on.
ROWS_AT_A_TIME = 256


def parse_ranks(lines: bytes) -> list[bytes]:
    """Token bytes in rank order from lines of a base64 token and its rank."""
    ranked = [line.split() for line in lines.splitlines() if line.strip()]
    tokens = [b""] * len(ranked)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def byte_characters() -> dict[int, str]:
    """A printable character for each byte: itself where printable, else one from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + k) for k, b in enumerate(rest)}


def _varint(value: int) -> bytes:
    out = bytearray()
    value &= (1 << 64) - 1
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol buffer field: a varint, a 32-bit float or a byte string."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def model_bytes(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    letters = byte_characters()
    spell = {b: letters[b].encode() for b in range(256)}
    pieces = [
        _field(1, _field(1, b"".join(spell[b] for b in token)) + _field(2, -float(rank)))
        for rank, token in enumerate(tokens)
    ]
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    trainer += b"".join(_field(number, -1) for number in (41, 42, 43))  # no start, end or padding piece
    normalizer = _field(1, b"identity") + b"".join(_field(number, 0) for number in (3, 4, 5))
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, normalizer)


class PieceEncoder(dict):
    """Encodes with a sentencepiece model built from the ranks.

    As a mapping, it holds the packed ids of words after a space. A space before
    a character that isn't white space always opens a pre-token, so texts can be
    cut there and frequent words encoded once. Texts in which white space
    follows a space are encoded whole.
    """

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self._letters = byte_characters()
        self._whole = {token.decode(): struct.pack("<I", rank) for rank, token in enumerate(tokens) if _is_text(token)}

    def _spelled(self, piece: str) -> str:
        if piece.isascii() and piece.isprintable():
            return piece.replace(" ", self._letters[32])
        return piece.encode().decode("latin-1").translate(self._letters)

    def _pack(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as unsigned 32-bit little-endian integers."""
        cut = [SPLIT.findall(text) for text in texts]
        rare = [piece for piece in {piece for pieces in cut for piece in pieces} if piece not in self._whole]
        ids = self._model.encode([self._spelled(piece) for piece in rare], num_threads=1)
        packed = {piece: struct.pack(f"<{len(x)}I", *x) for piece, x in zip(rare, ids, strict=True)}
        whole = self._whole
        return [b"".join([whole.get(piece) or packed[piece] for piece in pieces]) for pieces in cut]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; null is empty."""
        cut = [[] if not t or SPACE_RUN.search(t) else t.split(" ") for t in texts]
        known = {word for words in cut for word in words[1:]}
        missing = [word for word in known if word not in self]
        if len(self) + len(missing) > REMEMBERED:
            self.clear()
            missing = list(known)
        self.update(zip(missing, self._pack([" " + word for word in missing]), strict=True))
        firsts = self._pack([words[0] if words else text or "" for words, text in zip(cut, texts, strict=True)])
        packed = (
            first + b"".join(map(self.__getitem__, words[1:])) for first, words in zip(firsts, cut, strict=True)
        )
        return [np.frombuffer(ids, "<u4") for ids in packed]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


class RankEncoder:
    """Encodes with tiktoken over the same ranks, for callers that need ids alone."""

    def __init__(self, tokens: list[bytes]):
        self.lengths = np.array([len(token) for token in tokens])
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts; null is empty."""
        return [np.array(self._encoding.encode_ordinary(text or ""), "<u4") for text in texts]


def _is_text(token: bytes) -> bool:
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


@lru_cache(maxsize=2)
def _encoder(kind: type[PieceEncoder | RankEncoder], rank_lines: bytes) -> PieceEncoder | RankEncoder:
    return kind(parse_ranks(rank_lines))


class SharedEncoder:
    """An encoder that each task builds from a rank file read once by the caller."""

    def __init__(self, frame: DataFrame, rank_file: str, kind: type[PieceEncoder | RankEncoder]):
        with open(rank_file, "rb") as lines:
            self._lines = frame.sparkSession.sparkContext.broadcast(lines.read())
        self._kind = kind

    def get(self) -> PieceEncoder | RankEncoder:
        return _encoder(self._kind, self._lines.value)


def encode_and_decode(docs: DataFrame, rank_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, then decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian) and
    ``decoded`` (the bytes that the ids stand for). Null and empty texts have no
    ids. Repeated rows give repeated results.
    """
    shared = SharedEncoder(docs, rank_file, PieceEncoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.get()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(start, ROWS_AT_A_TIME)
                ids = encoder.encode(rows.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(x) for x in ids], pa.int64()),
                        pa.array([x.tobytes() for x in ids], pa.binary()),
                        pa.array([encoder.decode(x) for x in ids], pa.binary()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("decoded", T.BinaryType()),
        ]
    )
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
