"""Text quality from a sparse ensemble of rules.

Shallow trees over text statistics give candidate rules: each path from a root is
a conjunction of thresholds.  A logistic model with an L1 penalty weighs the rules
and drops most of them.  What is left compiles to one Spark column expression.
All labelled rows take part in the fit, which runs on the cluster.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradedocs.llm.common import add_columns, raw_texts
from tradedocs.session import stash

STATISTICS = (
    "n_words", "word_bytes", "distinct_words", "repeated_lines", "line_words", "capitals",
    "digits", "symbols", "bars", "exclamations", "full_stops", "marked_words",
)
TREES, DEPTH, PENALTY, STEPS = 12, 3, 0.0005, 40

#: Byte classes: the symbols that machine text scatters, and the letters of words.
_SYMBOLS = np.frombuffer(b"#*$%&<>{}[]~^=_\\", np.uint8)


def statistics(raw: bytes) -> tuple[float, ...]:
    """The values of STATISTICS for one text; all 0 for a text without words."""
    words = raw.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    count = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    capitals, letters = int(count[65:91].sum()), int(count[65:91].sum() + count[97:123].sum())
    solid, n = sum(map(len, words)), len(words)
    return (
        float(n),
        solid / n,
        len(set(words)) / n,
        1 - len(set(lines)) / len(lines),
        n / len(lines),
        capitals / max(letters, 1),
        int(count[48:58].sum()) / solid,
        int(count[_SYMBOLS].sum()) / solid,
        int(count[124]) / n,
        int(count[33]) / n,
        int(count[46]) / n,
        sum(not w[-1:].isalnum() and w[-1] < 128 for w in words) / n,
    )


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column for each of STATISTICS, over whole texts; a null text is empty."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        rows = np.array([statistics(raw) for raw in raw_texts(batch.column(text))])
        return [pa.array(rows[:, i]) for i in range(len(STATISTICS))]

    return add_columns(docs, [(s, T.DoubleType()) for s in STATISTICS], compute)


@dataclass(frozen=True)
class Rule:
    """All of some thresholds: (statistic, whether it must lie above, bound)."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(
            lambda a, b: a & b, [F.col(s) > bound if above else F.col(s) <= bound for s, above, bound in self.terms]
        )


def tree_rules(description: str) -> list[Rule]:
    """The conjunction at each node below the root, read from a tree's description."""
    found, path = [], []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [x for x in path if x[0] < depth]
            path.append((depth, (STATISTICS[int(m[2])], m[3] == ">", float(m[4]))))
            found.append(Rule(tuple(term for _, term in path)))
    return found


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1, over the columns of STATISTICS."""
        total = reduce(
            lambda a, b: a + b,
            [F.when(rule.column(), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights],
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-total))


def fit(labelled: DataFrame, label: str, seed: int = 7) -> RuleEnsemble:
    """Fit on rows with STATISTICS and a 0/1 label; rows with a null label are left out.

    With one kind of label only, without rows, or if no statistic tells the labels apart,
    the score is the same for every text; in the last case it is the share of label 1.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(label).cast("double").alias("label"), *STATISTICS)
    seen = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return RuleEnsemble(4.0 if 1.0 in seen else -4.0 if seen else 0.0, ())
    vectors = rows.select("label", array_to_vector(F.array(*STATISTICS)).alias("features"), *STATISTICS).persist()
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)))
    if not rules:
        vectors.unpersist()
        return RuleEnsemble(math.log(seen[1.0] / seen[0.0]), ())
    hits = vectors.select("label", array_to_vector(F.array(*[r.column().cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(
        elasticNetParam=1.0, regParam=PENALTY, maxIter=STEPS, standardization=False
    ).fit(hits)
    vectors.unpersist()
    return RuleEnsemble(
        float(model.intercept), tuple((r, float(w)) for r, w in zip(rules, model.coefficients) if abs(w) > 1e-6)
    )


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` (without its text) with a quality ``score`` from 0 to 1, learnt from ``labels``.

    ``labels`` holds ``doc_id`` and ``label``; ids without a document are ignored.
    Empty and null texts get a score as well.
    """
    spark = docs.sparkSession
    measured = stash(spark, with_statistics(docs, text).drop(text), "text-statistics")
    known = measured.select(doc_id, *STATISTICS).join(labels.select(doc_id, label), doc_id)
    return measured.withColumn("score", fit(known, label).score())
