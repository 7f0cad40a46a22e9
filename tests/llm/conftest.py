"""Small made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, node long"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeiorst", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(count: int) -> str:
        return " ".join(rng.choice(vocabulary) for _ in range(count)).capitalize() + "."

    texts = [prose(rng.randint(20, 200)) for _ in range(40)]
    for text in texts[:10]:
        words = text.split()
        words[len(words) // 2] = "edited"
        texts += [" ".join(words), text, text.upper()]
    texts += [None, "", "   \n\t", "word", "Word", "a\nb\na\n\nb ", "é ß　字 " * 30, prose(6000), "x" * 50_000]
    rows = [(k, text) for k, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4]), (None, None), (7, texts[8])]
    return [(k, text, "en", None, len(text or ""), "clash", 1) for k, text in rows]


@pytest.fixture(scope="session")
def docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(made_up_rows(), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
