"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns documents of
the same columns, but for the last, which returns the packed pieces. Between
stages the documents are written as Parquet below the cluster's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.config import configure, run_folder
from meterline.llm import ngram_join, packing, quality_classifier, quality_rules, secrets
from meterline.llm.components import stored
from meterline.llm.queries import rank_file
from meterline.sources.raw import read_table


# Whole documents travel through every stage. Fewer rows at a time keep the memory
# of a task small when texts are long.
DOCUMENT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}


def _configured(spark: SparkSession) -> SparkSession:
    configure(spark)
    for name, value in DOCUMENT_BATCHES.items():
        spark.conf.set(name, value)
    return spark


def classify_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_classifier.keep_good(docs, read_table(_configured(spark), folder, "labels"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no fixed or learned rule rejects.

    Rules are learned from all labelled documents of the folder, since few bad ones are left in ``docs``.
    """
    examples = read_table(_configured(spark), folder, "documents")
    return quality_rules.keep_by_rules(docs, read_table(spark, folder, "labels"), examples)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return ngram_join.keep_one_per_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and lengths brought up to date."""
    masked = secrets.redact(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), F.col("n_chars")))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents, placed in training sequences."""
    return packing.pack(docs, rank_file())


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_table(_configured(spark), folder, "documents")
    kept = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), kept, f"stage-{number}")
    return docs
