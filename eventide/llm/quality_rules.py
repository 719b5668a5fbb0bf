"""Quality rules learned as a decision list of threshold conjunctions.

Sequential covering finds one rule after the other.  A rule grows on two thirds
of the labelled documents, condition by condition, towards the bad documents
that earlier rules missed; it is pruned on the last third, and kept if it is
precise there.  The list becomes one ordered Spark ``CASE WHEN`` over the
countable traits of a text, readable as it stands.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_stats import COUNTS, SHARES, labelled_sample, text_counts
from eventide.session import ship_package
from eventide.sources.tables import read_table

SAMPLE_ROWS = 20_000


class Condition(NamedTuple):
    trait: int
    above: bool
    threshold: float

    def holds(self, traits: np.ndarray) -> np.ndarray:
        column = traits[:, self.trait]
        return column >= self.threshold if self.above else column < self.threshold

    def sql(self) -> str:
        return f"{list(SHARES.values())[self.trait]} {'>=' if self.above else '<'} {self.threshold!r}D"


Rule = list[Condition]


def _covered(rule: Rule, traits: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(traits) for c in rule]) if rule else np.ones(len(traits), bool)


def _grow(traits: np.ndarray, bad: np.ndarray, longest: int, cuts: int) -> Rule:
    rule: Rule = []
    for _ in range(longest):
        inside = _covered(rule, traits)
        p0, n0 = (inside & bad).sum(), (inside & ~bad).sum()
        if not p0 or not n0:
            break
        best, chosen = 1e-9, None
        for t in range(traits.shape[1]):
            column = traits[inside, t]
            for threshold in np.unique(np.quantile(column, np.linspace(0, 1, cuts), method="nearest")):
                for above in (True, False):
                    held = column >= threshold if above else column < threshold
                    p, n = (held & bad[inside]).sum(), (held & ~bad[inside]).sum()
                    # Information gained about the bad documents that stay covered.
                    gain = p * (np.log2(p / (p + n)) - np.log2(p0 / (p0 + n0))) if p else 0
                    if gain > best:
                        best, chosen = gain, Condition(t, above, float(threshold))
        if chosen is None:
            break
        rule.append(chosen)
    return rule


def _prune(rule: Rule, traits: np.ndarray, bad: np.ndarray) -> Rule:
    def worth(r: Rule) -> float:
        inside = _covered(r, traits)
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        return (p - n) / (p + n) if p + n else -1.0

    return max((rule[:i] for i in range(len(rule), 0, -1)), key=worth)


def learn_rules(traits: np.ndarray, bad: np.ndarray, precision: float = 0.95, least: int = 3,
                longest: int = 4, cuts: int = 40, most_rules: int = 12) -> list[Rule]:
    """Ordered rules, each of which marks documents as bad.

    A rule must hold for ``least`` bad documents and reach ``precision`` on the
    documents it was not grown on.  Without bad or without good documents there
    is no rule.
    """
    rules: list[Rule] = []
    third = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), bool)
    while len(rules) < most_rules:
        grow, test = left & ~third, left & third
        if not bad[grow].any() or bad[grow].all():
            break
        rule = _grow(traits[grow], bad[grow], longest, cuts)
        if not rule:
            break
        rule = _prune(rule, traits[test], bad[test])
        inside = _covered(rule, traits)
        tested = inside & test
        if (inside & left & bad).sum() < least or not tested.any() or bad[tested].mean() < precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The decision list as one Spark expression over the trait counts: true for bad documents."""
    if not rules:
        return F.lit(False)
    cases = " ".join(f"WHEN {' AND '.join(c.sql() for c in rule)} THEN true" for rule in rules)
    return F.expr(f"CASE {cases} ELSE false END")


def fit_quality_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn rules from ``labels.quality`` (0 is bad) on at most ``sample_rows`` labelled documents."""
    ship_package(docs.sparkSession)
    traits, quality = labelled_sample(docs, labels, "quality", sample_rows)
    return learn_rules(traits, quality == 0)


def judge_quality(docs: DataFrame, rules: list[Rule], text: str = "text", into: str = "_quality") -> DataFrame:
    """``docs`` with a struct ``into``: the trait counts, ``base_failed`` and ``kept``.

    Texts under 50 words, and texts whose repeated three-word runs hold over half
    of their words, fail in any case; the learned rules decide on the others.
    Null and empty texts have no words and so fail.
    """
    ship_package(docs.sparkSession)
    # The rules read the counts as plain columns, so the other columns wait in a struct.
    counted = docs.select(F.struct("*").alias("_row"), text_counts(text).alias("_n")).select("_row", "_n.*")
    base = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    judged = counted.select("_row", F.struct(*COUNTS, base.alias("base_failed"),
                                             (~base & ~rejected(rules)).alias("kept")).alias(into))
    return judged.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != into], into)


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the counts behind the rules and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    rules = fit_quality_rules(docs, read_table(spark, base_dir, "labels"))
    return judge_quality(docs, rules).select("doc_id", *[F.col("_quality")[c].alias(c) for c in (*COUNTS[:5], "base_failed", "kept")])
