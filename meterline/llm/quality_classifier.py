"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class of labelled documents gets a normal distribution of transformed
statistics.
A class covariance is shrunk towards its diagonal and the diagonal towards its
mean, so it stays invertible with few documents or constant statistics. The
score is the logistic function of the difference in log density, each from the
Mahalanobis distance by the class's Cholesky factor, which is computed once.

Means and covariances are sums over all labelled documents, made by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import run_folder
from meterline.llm.components import stored
from meterline.llm.statistics import with_counts, with_rows_and_counts

SHRINK_TO_DIAGONAL, SHRINK_TO_MEAN = 0.1, 0.02
# A document is kept from this score on.
KEEP_SCORE = 0.7
# Log odds are divided by this, since neighbouring statistics repeat evidence.
TEMPERATURE = 4.0


def features() -> list[Column]:
    """The transformed statistics: logarithms of smoothed proportions.

    The constants stand for a short piece of ordinary text that is added to every
    document, so that a single capital or figure in a short one weighs little.
    Repeated lines are left out: headers and footers repeat in good documents.
    """

    def log_ratio(part: str, whole: str, added: float, size: float) -> Column:
        return F.log((F.col(part) + added) / (F.col(whole) + size))

    kinds = ("n_symbols", "n_exclaims", "n_upper", "n_digits")
    return [
        *(log_ratio(kind, "word_chars", 3.0, 150.0) for kind in kinds),
        log_ratio("n_distinct_words", "n_words", 20.0, 25.0),
        log_ratio("word_chars", "n_words", 125.0, 25.0),
    ]


class Density(NamedTuple):
    """One class: mean, inverse Cholesky factor of the covariance, and log normaliser."""

    mean: np.ndarray
    whiten: np.ndarray
    constant: float

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        return self.constant - 0.5 * np.square((rows - self.mean) @ self.whiten.T).sum(axis=1)


def density(count: float, total: np.ndarray, squares: np.ndarray) -> Density:
    """A class from its number of rows, their sum and the sum of their outer products."""
    mean = total / count
    covariance = squares / count - np.outer(mean, mean)
    diagonal = np.diag(covariance)
    diagonal = (1 - SHRINK_TO_MEAN) * diagonal + SHRINK_TO_MEAN * max(diagonal.mean(), 1e-6)
    shrunk = (1 - SHRINK_TO_DIAGONAL) * covariance
    np.fill_diagonal(shrunk, diagonal)
    factor = np.linalg.cholesky(shrunk)
    return Density(mean, np.linalg.inv(factor), -float(np.log(np.diag(factor)).sum()))


def fit(labelled: DataFrame) -> tuple[Density, Density] | None:
    """Densities of class 0 and 1 from rows with ``quality`` and an array ``features``.

    None if a class has no rows.
    """
    size = len(features())

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            rows = np.array(batch.column("features").to_pylist(), float).reshape(-1, size)
            rows = np.column_stack([np.ones(len(rows)), rows])
            quality = batch.column("quality").to_numpy(zero_copy_only=False)
            for k in (0, 1):
                found[k] += rows[quality == k].T @ rows[quality == k]
        yield pa.RecordBatch.from_pydict({"cell": np.arange(found.size), "value": found.ravel()})

    summed = labelled.mapInArrow(sums, "cell long, value double").groupBy("cell").agg(F.sum("value"))
    cells = np.zeros(2 * (size + 1) ** 2)
    for cell, value in summed.collect():
        cells[cell] = value
    good = cells.reshape(2, size + 1, size + 1)
    if not good[:, 0, 0].all():
        return None
    bad, good = (density(m[0, 0], m[0, 1:], m[1:, 1:]) for m in good)
    return bad, good


def score_quality(
    docs: DataFrame, labels: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score every row of ``docs``; learn from rows with a label for which ``training`` holds.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad; others are left
    out). Returns ``doc_id``, ``row_key`` (hash of id and text), ``training``,
    ``score`` from 0 to 1, and ``predicted``, 1 from ``KEEP_SCORE`` on. A null or
    empty text is scored as one without characters. If a class has no labelled
    row, nothing can be told apart and every score is 1.
    """
    columns = {
        "doc_id": F.col(doc_id),
        "row_key": F.xxhash64(doc_id, text),
        "training": F.coalesce(training, F.lit(True)),
    }
    counted = with_counts(docs, columns, text).select(*columns, F.array(*features()).alias("features"))
    counted = stored(counted, run_folder(docs.sparkSession, "quality"), "features")
    known = labels.select(F.col(doc_id).alias("doc_id"), "quality").filter("quality in (0, 1)").distinct()
    model = fit(counted.filter("training").join(known, "doc_id").select("quality", "features"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch.column("features").to_pylist(), float).reshape(batch.num_rows, -1)
            if model is None:
                scores = np.ones(len(rows))
            else:
                bad, good = model
                odds = (good.log_density(rows) - bad.log_density(rows)) / TEMPERATURE
                scores = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
            predicted = pa.array((scores >= KEEP_SCORE).astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores), predicted], names)

    names = [*columns, "score", "predicted"]
    schema = counted.select(*columns, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema
    return counted.mapInArrow(run, schema)


def log_density_expression(model: Density, values: list[Column]) -> Column:
    """The log density of a row's ``values`` as a Spark expression."""
    centred = [value - float(mean) for value, mean in zip(values, model.mean, strict=True)]
    whitened = [
        sum((x * float(w) for x, w in zip(centred, row, strict=True) if w), F.lit(0.0)) for row in model.whiten
    ]
    return F.lit(model.constant) - 0.5 * sum((w * w for w in whitened), F.lit(0.0))


def keep_good(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``KEEP_SCORE``, learned from all rows with a label.

    ``labels`` is as for ``score_quality``. Documents are read twice, first for the
    narrow statistics of the labelled ones, and never shuffled. Columns stay as they are.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), "quality").filter("quality in (0, 1)").distinct()
    narrow = with_counts(docs, {"doc_id": F.col(doc_id)}, text).select("doc_id", F.array(*features()).alias("features"))
    model = fit(narrow.join(known, "doc_id").select("quality", "features"))
    if model is None:
        return docs
    bad, good = (log_density_expression(part, features()) for part in model)
    least = TEMPERATURE * float(np.log(KEEP_SCORE / (1 - KEEP_SCORE)))
    counted = with_rows_and_counts(docs, text)
    return counted.filter(good - bad >= least).select("whole_row.*")
