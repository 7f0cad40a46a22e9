"""BPE encoding with a queue of merges over linked symbols, and decoding, by a tokenizer file.

A pre-token starts as one symbol per byte, each linked to its neighbours. All
neighbouring pairs that the vocabulary can merge wait in a priority queue, lowest
rank first and leftmost among equals. A merge joins two symbols, relinks their
neighbours and queues the two new pairs. Entries whose symbols have changed in
the meantime are stale and skipped when their turn comes. Decoding concatenates
the vocabulary's strings.

Ids equal those of the ``tokenizers`` library with the same file, also for
special tokens spelled out in a text. Each distinct pre-token is merged once as
long as its task remembers it.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterline.llm.byte_bpe import ROWS_AT_A_TIME, SPLIT, byte_characters

# Pre-tokens whose ids a task remembers.
REMEMBERED = 400_000


class MergeEncoder(dict):
    """Encodes and decodes by the text of a tokenizer file; as a mapping, packed ids by pre-token."""

    def __init__(self, tokenizer_file: str):
        settings = json.loads(tokenizer_file)
        model, before = settings["model"], settings["pre_tokenizer"]
        if model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"]:
            raise ValueError("the tokenizer file must hold byte-level BPE without a prefix space")
        vocabulary = model["vocab"]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self._left = [vocabulary[left] for left, _ in merges]
        self._right = [vocabulary[right] for _, right in merges]
        self._joined = [vocabulary[left + right] for left, right in merges]
        self._ranks = {pair: rank for rank, pair in enumerate(zip(self._left, self._right, strict=True))}
        letters = byte_characters()
        self._first = [vocabulary[letters[byte]] for byte in range(256)]
        bytes_of = {letter: byte for byte, letter in letters.items()}
        self._strings = {number: bytes(map(bytes_of.__getitem__, token)) for token, number in vocabulary.items()}
        self._special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self._strings |= {number: token.encode() for token, number in self._special.items()}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None

    def merged(self, symbols: list[int]) -> list[int]:
        """``symbols`` after all merges, lowest rank first."""
        ranks, left, right = self._ranks, self._left, self._right
        count = len(symbols)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        pairs = enumerate(zip(symbols, symbols[1:]))
        queue = [(ranks[pair], k) for k, pair in pairs if pair in ranks]
        heapify(queue)
        while queue:
            rank, k = heappop(queue)
            follower = after[k]
            if follower == count or symbols[k] != left[rank] or symbols[follower] != right[rank]:
                continue
            symbols[k], symbols[follower] = self._joined[rank], -1
            after[k] = behind = after[follower]
            if behind < count:
                before[behind] = k
                if (pair := (symbols[k], symbols[behind])) in ranks:
                    heappush(queue, (ranks[pair], k))
            if (ahead := before[k]) >= 0 and (pair := (symbols[ahead], symbols[k])) in ranks:
                heappush(queue, (ranks[pair], ahead))
        return [symbol for symbol in symbols if symbol >= 0]

    def __missing__(self, piece: str) -> bytes:
        ids = self.merged([self._first[byte] for byte in piece.encode()])
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= REMEMBERED:
            self.clear()
        self[piece] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers; null is empty."""
        if not text:
            return b""
        parts = self._cut.split(text) if self._cut else [text]
        return b"".join(
            struct.pack("<I", self._special[part]) if k % 2 else b"".join(map(self.__getitem__, SPLIT.findall(part)))
            for k, part in enumerate(parts)
        )

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become replacement characters."""
        numbers = memoryview(ids).cast("I")
        return b"".join(map(self._strings.__getitem__, numbers)).decode(errors="replace")


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> MergeEncoder:
    return MergeEncoder(tokenizer_file)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, then decode its ids again.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (unsigned 32-bit little-endian) and
    ``decoded`` (the text that the ids stand for). Null and empty texts have no
    ids and decode to an empty text. Repeated rows give repeated results.
    """
    with open(tokenizer_file, encoding="utf-8") as lines:
        shared = docs.sparkSession.sparkContext.broadcast(lines.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_A_TIME):
                rows = batch.slice(start, ROWS_AT_A_TIME)
                ids = [encoder.encode(text) for text in rows.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([encoder.decode(x) for x in ids], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema[doc_id].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("decoded", T.StringType()),
        ]
    )
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, schema)
