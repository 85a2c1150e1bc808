"""Text quality by a sparse ensemble of rules over statistics of a text.

Shallow trees fitted on a labelled sample propose conditions that work together; every path from a root
becomes one rule, such as "few distinct words and many signs". A logistic regression with a lasso penalty
keeps the rules that add something and weighs them. The result is a plain column expression over the
statistics, which Spark compiles with the rest of a query.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionlens.llm.samples import first_by_hash
from mentionlens.llm.stored import unused_name

#: Labelled documents of each class that the rules are fitted on at most.
SAMPLE = 10_000
TREES, DEPTH = 20, 3
#: Strength of the penalty on rule weights.
PENALTY = 0.002


def with_statistics(docs: DataFrame, text: str = "text") -> tuple[DataFrame, list[str]]:
    """Adds statistics of each whole text, and returns their names; NULL counts as empty."""
    whole, in_words, in_lines = (unused_name(docs, name) for name in ("_text", "_words", "_lines"))
    words, lines = F.col(in_words), F.col(in_lines)
    chars = F.greatest(F.lit(1), F.length(whole))

    def share(pattern: str) -> Column:
        return F.regexp_count(whole, F.lit(pattern)) / chars

    statistics = {
        "chars": F.length(whole),
        "words": F.size(words),
        "chars_per_word": F.length(whole) / F.size(words),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words),
        "words_per_line": F.size(words) / F.size(lines),
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "signs": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"),
        "sentence_ends": share(r"[.!?]"),
        "digits": share(r"\p{N}"),
        "capitals": share(r"\p{Lu}"),
        "commas": share(","),
    }
    prefixed = {f"_stat_{name}": value.cast("double") for name, value in statistics.items()}
    split = docs.withColumn(whole, F.coalesce(text, F.lit(""))).withColumns(
        {in_words: F.split(whole, r"\s+"), in_lines: F.split(whole, "\n")})
    return split.withColumns(prefixed).drop(whole, in_words, in_lines), list(prefixed)


def tree_rules(description: str) -> set[frozenset[tuple[int, str, float]]]:
    """All paths of a tree, as sets of conditions (statistic, comparison, threshold), from its printed form."""
    rules, path = set(), []
    for indent, statistic, comparison, threshold in re.findall(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M):
        path[len(indent) - 2 :] = [(int(statistic), comparison, float(threshold))]
        rules.add(frozenset(path))
    return rules


def rule_column(rule: frozenset[tuple[int, str, float]], names: list[str]) -> Column:
    met = F.lit(True)
    for statistic, comparison, threshold in sorted(rule):
        met = met & (F.col(names[statistic]) <= threshold if comparison == "<=" else F.col(names[statistic]) > threshold)
    return met.cast("double")


def fit_rules(statistics: DataFrame, names: list[str], label: str, doc_id: str = "doc_id") -> tuple[float, list[tuple[float, frozenset]]]:
    """Intercept and weighted rules, from rows of statistics with a ``label`` of 0 or 1.

    At most ``SAMPLE`` rows of each label count, the same ones on every run. With one label only, or none,
    there are no rules and the intercept gives that label, or even odds.
    """
    known = first_by_hash(statistics.where(F.col(label).isNotNull()), label, doc_id, SAMPLE)
    sample = VectorAssembler(inputCols=names, outputCol="_all").transform(known).select(F.col(label).cast("double").alias("_label"), "_all", *names).coalesce(4).cache()
    labels = [row[0] for row in sample.select("_label").distinct().collect()]
    if len(labels) < 2:
        return (6.0 if labels[0] else -6.0) if labels else 0.0, []
    forest = RandomForestClassifier(labelCol="_label", featuresCol="_all", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="0.5", seed=7).fit(sample)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)), key=sorted)
    met = sample.select("_label", *(rule_column(rule, names).alias(f"r{i}") for i, rule in enumerate(rules)))
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="_rules").transform(met).select("_label", "_rules").cache()
    lasso = LogisticRegression(labelCol="_label", featuresCol="_rules", elasticNetParam=1.0, regParam=PENALTY, maxIter=60).fit(met)
    sample.unpersist()
    met.unpersist()
    return lasso.intercept, [(float(w), rule) for w, rule in zip(lasso.coefficients, rules) if abs(w) > 1e-6]


def rule_score(model: tuple[float, list[tuple[float, frozenset]]], names: list[str]) -> Column:
    """The ensemble as one column expression: the probability of label 1."""
    total = F.lit(float(model[0]))
    for weight, rule in model[1]:
        total = total + F.lit(weight) * rule_column(rule, names)
    return 1 / (1 + F.exp(-total))
