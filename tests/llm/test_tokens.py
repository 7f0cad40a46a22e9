"""Encoding, token counts and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from meterline.llm import byte_bpe, packing, token_counts


def expected_ids(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_ids_match_and_decode_to_the_text(docs, rank_file):
    texts = [r.text for r in docs.collect()]
    coded = byte_bpe.encode_and_decode(docs, rank_file).collect()
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in coded] == expected_ids(texts)
    assert [r.decoded.decode() for r in coded] == [text or "" for text in texts]


def test_white_space_and_special_strings(rank_file):
    texts = ["a  b", " ", "\n a \n\n b", "\x1c\x85x \xa0y", "<|endoftext|> it's", "1 2\t3 "]
    with open(rank_file, "rb") as lines:
        tokens = byte_bpe.parse_ranks(lines.read())
    for encoder in (byte_bpe.PieceEncoder(tokens), byte_bpe.RankEncoder(tokens)):
        assert [ids.tolist() for ids in encoder.encode(texts)] == expected_ids(texts)


def test_line_counts_add_up(docs, rank_file):
    total = defaultdict(int)
    for r in token_counts.line_token_counts(docs, rank_file).collect():
        total[r.doc_id] += r.n_tokens
    expected = defaultdict(int)
    for row, ids in zip(docs.collect(), expected_ids([r.text for r in docs.collect()]), strict=True):
        expected[row.doc_id] += len(ids)
    assert total == expected


def test_boundary_tokens_go_to_the_larger_part_and_ties_to_the_earlier():
    section, crossing = token_counts.attribute(np.array([0, 2, 4]), np.array([2, 4, 9]), np.array([0, 3, 5]))
    assert section.tolist() == [0, 0, 2]
    assert crossing.tolist() == [False, True, True]


def test_packing_places_every_id_once(docs, no_docs, rank_file):
    length = 64
    pieces = packing.pack(docs, rank_file, length=length).collect()
    expected = [[*ids, 0] for ids in expected_ids([r.text for r in docs.collect()])]
    cut = [
        (len(ids), start, zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()))
        for ids in expected
        for start in range(0, len(ids), length)
    ]
    assert sorted((p.doc_tokens, p.start, p.ids_crc32) for p in pieces) == sorted(cut)
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for placed in sequences.values():
        placed.sort()
        assert [o for o, _ in placed] == np.cumsum([0, *(n for _, n in placed[:-1])]).tolist()
        assert sum(n for _, n in placed) <= length
    assert packing.pack(no_docs, rank_file).count() == 0


def test_tightest_sequence_is_found():
    opened = packing.OpenSequences(100)
    for sequence, room in enumerate((50, 30, 70)):
        opened.put(sequence, room)
    assert opened.take(31) == (0, 50)
    assert opened.take(30) == (1, 30)
    assert opened.take(71) is None
    assert opened.take(1) == (2, 70)
    assert opened.take(1) is None
