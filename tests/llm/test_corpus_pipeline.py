"""The pipeline from documents to packed sequences, with columns whose names clash with inner ones."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterline.llm import ngram_join, packing, quality_classifier, quality_rules
from meterline.llm.queries import rank_file


@pytest.fixture(scope="module")
def folder(spark, small, scratch) -> str:
    path = os.path.join(scratch, f"corpus-{uuid.uuid4().hex[:8]}")
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    clashing = {name: F.lit("clash") for name in ("row_key", "n_words", "set_id", "first_key", "secrets", "quality")}
    docs = docs.withColumns(clashing)
    # One document twice as a whole, and odd ones.
    odd = docs.limit(1).drop("text").withColumn("text", F.explode(F.array(F.lit(None), F.lit(""), F.lit("few words"))))
    docs.union(docs.limit(1)).unionByName(odd.select(docs.columns)).write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(os.path.join(small, "labels.parquet")).write.parquet(f"{path}/labels.parquet")
    return path


def ids(df) -> list:
    return sorted(r[0] for r in df.select("doc_id").collect())


def test_filters_keep_what_the_operators_decide(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    good = corpus_pipeline.classify_quality(spark, docs, folder)
    assert good.schema == docs.schema
    scored = quality_classifier.score_quality(docs, labels, F.lit(True))
    assert ids(good) == ids(scored.filter("predicted = 1"))
    ruled = corpus_pipeline.apply_quality_rules(spark, docs, folder)
    assert ruled.schema == docs.schema
    assert ids(ruled) == ids(quality_rules.apply_rules(docs, labels).filter("kept"))
    assert 0 < ruled.count() < docs.count()


def test_one_row_of_each_group_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    groups = ngram_join.near_duplicate_groups(docs)
    worded = groups.filter("group_key is not null")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    wanted = worded.groupBy("group_key").agg(F.min("doc_id").alias("doc_id")).union(groups.filter("group_key is null").select("group_key", "doc_id"))
    assert ids(kept) == ids(wanted)
    assert kept.columns == docs.columns


def test_whole_run(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert kept and kept < {r.doc_id for r in docs.collect()}
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0
    assert pieces.columns == packing.pack(docs.limit(0), rank_file()).columns
