"""Learned decision lists: readable rejection rules over document statistics.

Sequential covering learns one rule at a time on labelled documents. A rule
grows by the threshold that gains most information about bad documents until it
covers no good ones, and is then pruned on documents it hasn't seen. Documents
that it covers are set aside and the next rule is learned from the rest, until a
new rule is no longer precise enough.

The result is an ordered list of threshold conjunctions, which ``verdict`` turns
into one Spark conditional expression: the first rule that holds rejects the
document, and a document without one is kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.config import run_folder
from meterline.llm.components import stored
from meterline.llm.statistics import COUNTS, shares, with_counts, with_rows_and_counts

# Labelled documents that rules are learned from at most, chosen by hash.
TRAINING_ROWS = 20_000
MAX_CONDITIONS, MAX_RULES, MAX_THRESHOLDS = 4, 20, 64
LEAST_PRECISION, LEAST_COVERED = 0.9, 5

LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30


class Condition(NamedTuple):
    """``name >= threshold`` if ``above``, else ``name <= threshold``."""

    name: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.name]
        return values >= self.threshold if self.above else values <= self.threshold

    def expression(self) -> Column:
        value = shares()[self.name]
        return value >= self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.name} {'>=' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    covered = np.ones(len(next(iter(table.values()))), bool)
    for condition in rule:
        covered &= condition.holds(table)
    return covered


def _candidates(table: dict[str, np.ndarray], inside: np.ndarray) -> list[Condition]:
    """Thresholds midway between neighbouring values, at evenly spread ranks."""
    found = []
    for name, values in table.items():
        distinct = np.unique(values[inside])
        middles = (distinct[1:] + distinct[:-1]) / 2
        if len(middles) > MAX_THRESHOLDS:
            middles = middles[np.linspace(0, len(middles) - 1, MAX_THRESHOLDS).astype(int)]
        found += [Condition(name, above, float(m)) for m in middles for above in (True, False)]
    return found


def grow(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good document is covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (inside & ~bad).any():
        share = np.log2((inside & bad).sum() / inside.sum())
        best, gain = None, 1e-9
        for condition in _candidates(table, inside):
            covered = inside & condition.holds(table)
            hits = (covered & bad).sum()
            if hits and hits * (np.log2(hits / covered.sum()) - share) > gain:
                best, gain = condition, hits * (np.log2(hits / covered.sum()) - share)
        if best is None:
            break
        rule, inside = (*rule, best), inside & best.holds(table)
    return rule


def prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The beginning of ``rule`` that best separates bad from good documents held back."""

    def worth(length: int) -> float:
        covered = covers(rule[:length], table)
        hits, misses = (covered & bad).sum(), (covered & ~bad).sum()
        return (hits - misses) / max(1, hits + misses)

    return rule[: max(range(1, len(rule) + 1), key=lambda n: (round(worth(n), 6), -n))] if rule else rule


def learn(table: dict[str, np.ndarray], bad: np.ndarray, seed: int = 0) -> list[Rule]:
    """An ordered list of rules for the documents marked ``bad``."""
    rules, left = [], np.ones(len(bad), bool)
    held_back = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    while (left & ~held_back & bad).any() and len(rules) < MAX_RULES:
        parts = [{name: v[left & side] for name, v in table.items()} for side in (~held_back, held_back)]
        rule = prune(grow(parts[0], bad[left & ~held_back]), parts[1], bad[left & held_back])
        covered = left & covers(rule, table)
        precise = covered.any() and (covered & bad).sum() >= LEAST_PRECISION * covered.sum()
        if not rule or not precise or (covered & bad).sum() < LEAST_COVERED:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a document, from 1; null if none does."""
    chain = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        holds = F.lit(True)
        for condition in rules[number - 1]:
            holds &= condition.expression()
        chain = F.when(holds, F.lit(number)).otherwise(chain)
    return chain


def fails_base(
    least_words: int = LEAST_WORDS, most_repeated_percent: int = MOST_REPEATED_PERCENT
) -> Column:
    """Fixed rules that come first: too few words, or too many in repeated passages."""
    return (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words")
    )


def learn_from_labels(counted: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> list[Rule]:
    """Rules from the labelled rows of ``counted`` (``doc_id``, ``row_key`` and the ``COUNTS``).

    At most ``TRAINING_ROWS`` of them are used. Without labels for both classes no rule is learned.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), "quality").filter("quality in (0, 1)").distinct()
    # Drawing about as many as are wanted before sorting keeps what tasks send small.
    drawn = F.pmod(F.xxhash64("row_key"), F.lit(1 << 30))
    most = (1 << 30) * min(1.0, 1.2 * TRAINING_ROWS / max(1, known.count()))
    sample = (
        counted.filter(~fails_base())
        .join(known, "doc_id")
        .select("quality", *(share.alias(name) for name, share in shares().items()), "row_key")
        .filter(drawn <= most)
        .orderBy(drawn, "row_key", "quality")
        .limit(TRAINING_ROWS)
        .toPandas()
    )
    bad = sample["quality"].to_numpy() == 0
    table = {name: sample[name].to_numpy(float) for name in shares()}
    return learn(table, bad) if bad.any() and not bad.all() else []


def apply_rules(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn rules from the labelled rows of ``docs`` and apply them to every row.

    ``labels`` has the id column and ``quality`` (1 good, 0 bad). Returns
    ``doc_id``, ``row_key`` (hash of id and text), the ``COUNTS`` of the text,
    ``base_failed``, ``rule`` (the learned rule that rejects the document, else
    null) and ``kept``. A null or empty text has no words and fails the fixed
    rules.
    """
    columns = {"doc_id": F.col(doc_id), "row_key": F.xxhash64(doc_id, text)}
    counted = stored(with_counts(docs, columns, text), run_folder(docs.sparkSession, "rules"), "counts")
    rules = learn_from_labels(counted, labels, doc_id)
    return counted.select(
        "doc_id", "row_key", *COUNTS, fails_base().alias("base_failed"), verdict(rules).alias("rule")
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_by_rules(
    docs: DataFrame, labels: DataFrame, examples: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that neither the fixed rules nor those learned from ``examples`` reject.

    ``examples`` are all documents with a label, also bad ones that ``docs`` no longer
    has. Only counts are joined to the labels; texts are never shuffled. Columns of
    ``docs`` stay as they are.
    """
    columns = {"doc_id": F.col(doc_id), "row_key": F.xxhash64(doc_id, text)}
    rules = learn_from_labels(with_counts(examples, columns, text), labels, doc_id)
    counted = with_rows_and_counts(docs, text)
    return counted.filter(~fails_base() & verdict(rules).isNull()).select("whole_row.*")
