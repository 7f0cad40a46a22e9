"""Merge-queue encoding and decoding against the tokenizers library, and its query's digests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterline.llm import merge_queue_bpe, queries


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> merge_queue_bpe.MergeEncoder:
    with open(queries.tokenizer_file(), encoding="utf-8") as lines:
        return merge_queue_bpe.MergeEncoder(lines.read())


def test_rows_match_the_library(docs, tokenizer):
    texts = [r.text or "" for r in docs.collect()]
    coded = merge_queue_bpe.encode_and_decode(docs, queries.tokenizer_file()).collect()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in coded] == expected
    assert [r.n_tokens for r in coded] == [len(ids) for ids in expected]
    assert [r.decoded for r in coded] == texts


def test_special_tokens_spelled_out_in_a_text(encoder, tokenizer):
    for text in ("<|endoftext|>", "a<|endoftext|><|endoftext|> b", "<|endoftext", " \n<|endoftext|>\n\n"):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids
        assert encoder.decode(encoder.encode(text)) == tokenizer.decode(ids, skip_special_tokens=False)


def test_random_pieces_with_many_stale_entries(encoder, tokenizer):
    rng = random.Random(8)
    for alphabet in ("ab", "aehinrst", "éß😀字", "= -"):
        for _ in range(200):
            text = "".join(rng.choices(alphabet, k=rng.randint(1, 60)))
            assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text).ids


def test_cut_characters_decode_to_replacements(encoder, tokenizer):
    ids = tokenizer.encode("字", add_special_tokens=False).ids[:1]
    assert encoder.decode(np.array(ids, "<u4").tobytes()) == tokenizer.decode(ids)


def test_no_rows(no_docs):
    assert merge_queue_bpe.encode_and_decode(no_docs, queries.tokenizer_file()).count() == 0


def test_query_digests(spark, small, tokenizer):
    rows = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").collect()
    found = {r.doc_id: tuple(r)[1:] for r in queries.merge_queue_round_trip(spark, small).collect()}
    assert len(found) == len(rows)
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(data).hexdigest() for data in (np.array(ids, "<u4").tobytes(), (text or "").encode())]
        assert found[doc_id] == (len(ids), *digests)
