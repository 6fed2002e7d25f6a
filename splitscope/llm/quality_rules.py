"""Text quality as a sparse ensemble of rules over statistics of the text.

Shallow trees are grown on labelled documents; every path from a root to a node is a rule,
a conjunction of bounds on statistics. A logistic regression with a lasso penalty weighs
the rules and drops most of them. What remains compiles into one Spark column, so scoring
is a plain projection over the documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from splitscope.llm.staging import SPACES, documents, staged

#: Labelled documents the ensemble is fitted on at most, drawn by a hash of their id.
SAMPLE = 20_000


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text; 0 where a text is too short to have them."""
    kept = lambda pattern: F.char_length(F.regexp_replace(text, pattern, ""))
    size = F.char_length(text)
    words = F.regexp_extract_all(text, F.lit(f"[^{SPACES}]+"), F.lit(0))
    letters = kept(r"\P{L}+")
    share = lambda part, whole: F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))
    return {
        "words": F.size(words).cast("double"),
        "word_length": share(kept(f"[{SPACES}]+"), F.size(words)),
        "letters": share(letters, size),
        "capitals": share(kept(r"\P{Lu}+"), letters),
        "digits": share(kept(r"\P{N}+"), size),
        "signs": share(kept(rf"[\p{{L}}\p{{N}}{SPACES}]+"), size),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "line_length": share(size, F.regexp_count(text, F.lit("\n")) + 1),
    }


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics, each (name, lower, upper) for lower < value <= upper."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        parts = []
        for name, lower, upper in self.bounds:
            if lower > -math.inf:
                parts.append(F.col(name) > lower)
            if upper < math.inf:
                parts.append(F.col(name) <= upper)
        return reduce(Column.__and__, parts)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; the score is the logistic function of the sum of those that hold."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Probability of label 1, over the columns that :func:`statistics` names."""
        total = reduce(lambda a, b: a + b, (F.when(r.column(), w).otherwise(0.0) for r, w in self.weights), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def tree_rules(tree: str, names: list[str]) -> set[Rule]:
    """A rule for every node below the root of a tree, read from Spark's description of it."""
    rules: set[Rule] = set()
    path: list[tuple[str, float, float]] = []
    for line in tree.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth, value = len(found[1]), float(found[4])
        bound = (names[int(found[2])], value, math.inf) if found[3] == ">" else (names[int(found[2])], -math.inf, value)
        path = [*path[: depth - 2], bound]
        merged: dict[str, tuple[float, float]] = {}
        for name, lower, upper in path:
            a, b = merged.get(name, (-math.inf, math.inf))
            merged[name] = (max(a, lower), min(b, upper))
        rules.add(Rule(tuple((n, *merged[n]) for n in sorted(merged))))
    return rules


def fit(labelled: DataFrame, label_col: str, trees: int = 12, depth: int = 3, penalty: float = 0.0005, seed: int = 7) -> RuleEnsemble:
    """Fits the ensemble on rows of statistics and a label of 0 or 1.

    With labels of one kind only, or none, the ensemble has no rules and scores their
    share, 0.5 without any.
    """
    names = [c for c in labelled.columns if c != label_col]
    counts = {r[label_col]: r["count"] for r in labelled.groupBy(label_col).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble(0.0 if not counts else 5.0 if 1 in counts else -5.0, ())
    vector = lambda columns: array_to_vector(F.array(*columns))
    data = labelled.select(F.col(label_col).cast("double").alias("label"), *names)
    features = data.withColumn("features", vector([F.col(n).cast("double") for n in names]))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(features)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)), key=lambda r: r.bounds)
    if not rules:
        return RuleEnsemble(math.log(counts[1] / counts[0]), ())
    held = data.select("label", vector([r.column().cast("double") for r in rules]).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(held)
    weights = tuple((r, float(w)) for r, w in zip(rules, model.coefficients) if w)
    return RuleEnsemble(float(model.intercept), weights)


def fit_on_documents(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE) -> RuleEnsemble:
    """Fits on at most ``sample`` of the labelled documents; rows without a label are left out."""
    usable = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("quality_label"))
    drawn = staged(usable.orderBy(F.xxhash64(id_col), id_col).limit(sample), "labelled-sample")
    texts = documents(docs, id_col, text_col).join(drawn, id_col)
    table = texts.select("quality_label", *(c.alias(n) for n, c in statistics(F.col(text_col)).items()))
    return fit(staged(table.repartition(4), "labelled-statistics"), "quality_label")


def quality_scores(docs: DataFrame, ensemble: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``score``, 0 to 1, of every document; null texts score as empty ones.

    Repeated rows are scored each; other columns are ignored.
    """
    texts = documents(docs, id_col, text_col)
    measured = texts.select(id_col, *(c.alias(n) for n, c in statistics(F.col(text_col)).items()))
    return measured.select(id_col, ensemble.score().alias("score"))


def good_documents(docs: DataFrame, ensemble: RuleEnsemble, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, all columns unchanged; each row is judged by its own text.

    Scores are written, with the documents, before they are compared: a filter straight on
    them would work out the statistics of a text anew for every rule.
    """
    measured = docs.select(F.struct(*docs.columns).alias("document"), *(c.alias(n) for n, c in statistics(F.coalesce(text_col, F.lit(""))).items()))
    scored = staged(measured.select("document", ensemble.score().alias("score")), "scored-documents")
    return scored.where(F.col("score") >= least).select("document.*")
