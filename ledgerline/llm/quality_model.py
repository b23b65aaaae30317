"""Quality classifier: a sparse ensemble of conjunctive rules.

Shallow trees propose rules, each the path to one of their nodes. A lasso
logistic regression weighs the rules and drops most. What is left compiles to
one Spark column expression over the text measures.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statistics the rules speak of, as expressions over the measures of a text.
STATISTICS: dict[str, str] = {
    "words": "n_words",
    "chars_a_word": "word_chars / greatest(n_words, 1)",
    "symbols_a_word": "n_symbols / greatest(n_words, 1)",
    "marks_a_word": "n_marks / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(n_capitals + n_small, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "doubled_share": "n_doubled_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
}
Condition = tuple[str, str, float]           # statistic, "<=" or ">", threshold
Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; ``score`` is the probability of label 1."""

    intercept: float
    weights: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: Rule) -> Column:
    """A rule as a boolean column over the measures."""
    return F.expr(" AND ".join(f"{STATISTICS[name]} {sign} {threshold!r}D" for name, sign, threshold in rule))


def tree_rules(tree: str, names: list[str]) -> set[Rule]:
    """Paths to all nodes of a tree, from its printed form; a path keeps its tightest bounds."""
    found, path = set(), []
    for line in tree.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            path = [x for x in path if x[0] < len(m[1])] + [(len(m[1]), names[int(m[2])], m[3], float(m[4]))]
            tight: dict[tuple[str, str], float] = {}
            for _, name, sign, threshold in path:
                old = tight.get((name, sign), threshold)
                tight[name, sign] = min(old, threshold) if sign == "<=" else max(old, threshold)
            found.add(tuple(sorted((n, s, t) for (n, s), t in tight.items())))
    return found


def fit_rules(labelled: DataFrame, label_col: str = "label", max_rows: int = 50_000, trees: int = 8,
              depth: int = 3, lasso: float = 0.002, seed: int = 7) -> RuleModel:
    """Learn rules from measured texts with a 0/1 label.

    At most about ``max_rows`` labelled rows are used, sampled evenly if there
    are more; scoring covers every text regardless. Without rows of both labels
    the model is the smoothed share of label 1.
    """
    rows = labelled.where(F.col(label_col).isin(0, 1))
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum(label_col), F.lit(0))).first()
    if ones in (0, n):
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
    if n > max_rows:
        rows = rows.sample(max_rows / n, seed)
    names = list(STATISTICS)
    label = F.col(label_col).cast("double").alias("label")
    data = rows.select("*", label.alias("_label")).select(
        F.col("_label").alias("label"), *[c for c in rows.columns if c != "label"],
        array_to_vector(F.array(*[F.expr(f"cast({x} as double)") for x in STATISTICS.values()])).alias("features")).cache()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.6").fit(data)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in forest.trees)))
    if not rules:
        data.unpersist()
        return RuleModel(math.log((ones + 1) / (n - ones + 1)), ())
    marks = data.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60).fit(marks)
    data.unpersist()
    weights = [(r, float(w)) for r, w in zip(rules, fitted.coefficients.toArray()) if w]
    return RuleModel(float(fitted.intercept), tuple(weights))
