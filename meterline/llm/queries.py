"""The operators of this package over the tables of a folder: one function per result.

Each function takes the session and a folder that holds ``documents.parquet`` and,
where needed, ``labels.parquet`` or ``pages.parquet``. Vocabulary files are found
in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import configure, run_folder
from meterline.llm import (
    byte_bpe,
    fingerprints,
    katz,
    merge_queue_bpe,
    neighbours,
    ngram_join,
    packing,
    quality_classifier,
    quality_rules,
    secrets,
    token_counts,
    warc,
)
from meterline.sources.raw import read_table


def rank_file() -> str:
    """The byte-level vocabulary with its merge ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def tokenizer_file() -> str:
    """The same vocabulary as a file of the tokenizers library."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(configure(spark), folder, "documents")


def _fold(parts: int) -> Column:
    """A document's part of a fixed split by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    groups = ngram_join.near_duplicate_groups(_documents(spark, folder))
    return groups.select("doc_id", "n_shingles", "component_id")


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from three of four parts of the labels."""
    docs, labels = _documents(spark, folder), read_table(spark, folder, "labels")
    scored = quality_classifier.score_quality(docs, labels, _fold(4) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "score", "predicted")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    coded = byte_bpe.encode_and_decode(_documents(spark, folder), rank_file())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def merge_queue_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document by the merge queue and the text they decode to, as digests."""
    coded = merge_queue_bpe.encode_and_decode(_documents(spark, folder), tokenizer_file())
    return coded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokens_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, from one encoding of the whole text."""
    return token_counts.line_token_counts(_documents(spark, folder), rank_file())


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(_documents(spark, folder), rank_file())


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a model trained on six of seven parts."""
    scored = katz.score(_documents(spark, folder), _fold(7) != 2)
    return scored.withColumn("held_out", ~F.col("training")).drop("training")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the web pages after writing them to WARC archives and reading those."""
    pages = read_table(configure(spark), folder, "pages")
    kind = pages.schema["page_id"].dataType
    fields = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    records = warc.round_trip(
        pages.select("page_id", "url", F.col("html").cast("binary").alias("payload")),
        run_folder(spark, "archived_pages"),
        columns=fields,
    )
    return records.withColumns({name: F.col(name).cast(kind) for name in ("page_id", "refers_to")})


def document_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Form statistics of each document and whether fixed and learned rules keep it."""
    judged = quality_rules.apply_rules(_documents(spark, folder), read_table(spark, folder, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each document, plain and encoded."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    found = secrets.scan(_documents(spark, folder)).select("doc_id", "secrets")
    plain = F.filter("secrets", lambda s: s["plain"])
    return found.select(
        "doc_id",
        *(number(plain, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and of an edited copy, and how alike they are.

    The edited copy ends with the beginning of the next document in place of its
    own last quarter.
    """
    docs = _documents(spark, folder)
    ranks = fingerprints.corpus_ranks(docs)

    def compare(rows: list[tuple[int | None, str]]) -> pa.RecordBatch:
        """Results for all ``rows`` but the last, which only follows."""
        edited = []
        for (_, text), (_, after) in zip(rows[:-1], rows[1:], strict=True):
            quarter = len(text) // 4
            edited.append((text[: len(text) - quarter] + after[:quarter]).encode())
        own = fingerprints.digests([text.encode() for _, text in rows], ranks)
        changed = fingerprints.digests(edited, ranks)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([doc_id for doc_id, _ in rows[:-1]], pa.int64()),
                pa.array([len(text) for _, text in rows[:-1]], pa.int64()),
                pa.array([hashlib.sha256(text).hexdigest() for text in edited]),
                pa.array([fingerprints.spelled(d) for d in own[:-1]]),
                pa.array([fingerprints.spelled(d) for d in changed]),
                pa.array([fingerprints.likeness(a, b) for a, b in zip(own[:-1], changed, strict=True)]),
                pa.array([fingerprints.likeness(a, b) for a, b in zip(own[:-1], own[1:], strict=True)]),
            ],
            names,
        )

    def run(rows: Iterator[tuple[int | None, str, bool]]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for doc_id, text, _ in rows:
            held.append((doc_id, text))
            size += len(text)
            if size > fingerprints.TEXT_BYTES and len(held) > 1:
                yield compare(held)
                held, size = held[-1:], len(text)
        if len(held) > 1:
            yield compare(held)

    kinds = {
        "doc_id": "long",
        "n_chars": "long",
        "edited_sha256": "string",
        "fingerprint": "string",
        "edited_fingerprint": "string",
        "near_edited": "double",
        "near_next": "double",
    }
    names = list(kinds)
    return neighbours.map_with_next(docs, run, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))
