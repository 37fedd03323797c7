"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on statistics of labelled texts, every path from a root
becomes a rule (a conjunction of thresholds), and a lasso logistic regression
keeps the few rules that matter. The result compiles into one Spark column
expression, so scoring is a projection without Python.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import corpus_table, stored

THRESHOLD = 0.3
TREES, DEPTH = 16, 3
LASSO = 0.0005
#: At most about this many labelled rows are used for fitting, drawn by a hash of their id.
MAX_TRAINING_ROWS = 500_000
#: Statistics of a text. Shares are per character or per word; an empty text has zeros.
STATISTICS = ["chars", "spaces", "capitals", "digits", "stops", "symbols", "distinct_words", "distinct_lines"]


def text_statistics(text: Column) -> list[Column]:
    """The columns named in STATISTICS, over the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1)).cast("double")

    def share(characters: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / n

    def distinct(separator: str) -> Column:
        parts = F.split(text, separator)
        return F.size(F.array_distinct(parts)) / F.size(parts).cast("double")

    values = [F.length(text).cast("double"), share(" \t\r\n"), share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), share("0123456789"),
              share(".,;:?"), share("!#$%&*|<>{}[]\\^~=_+@"), distinct(" "), distinct("\n")]
    return [v.alias(name) for v, name in zip(values, STATISTICS)]


@dataclass(frozen=True)
class RuleModel:
    """Log-odds of quality: an intercept plus the weight of every rule that holds.

    A rule is a tuple of (statistic, "<=" or ">", threshold).
    """

    intercept: float
    rules: list[tuple[tuple[tuple[str, str, float], ...], float]] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of good quality, from the columns named in STATISTICS."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    out = F.lit(True)
    for name, sign, limit in rule:
        out = out & (F.col(name) <= limit if sign == "<=" else F.col(name) > limit)
    return out


def tree_rules(description: str) -> list[tuple[tuple[str, str, float], ...]]:
    """Every path of the described trees that begins at a root, each once, without its redundant thresholds."""
    rules, path = {}, []
    for line in description.splitlines():
        if found := re.match(r"(\s*)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            depth, at, sign, limit = len(found[1]), int(found[2]), found[3], float(found[4])
            path = [p for p in path if p[0] < depth] + [(depth, STATISTICS[at], sign, limit)]
            tightest: dict[tuple[str, str], float] = {}
            for _, name, s, value in path:
                pick = min if s == "<=" else max
                tightest[name, s] = pick(value, tightest.get((name, s), value))
            rules[tuple(sorted((n, s, v) for (n, s), v in tightest.items()))] = None
        elif line.strip().startswith("Tree"):
            path = []
    return list(rules)


def fit_rules(rows: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleModel:
    """Fit on rows with the STATISTICS columns, doc_id and label (0 or 1).

    Rows whose label is null or another number are ignored. Without both labels
    the model is a constant: the smoothed share of label 1.
    """
    rows = rows.where("label in (0, 1)")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if n > max_rows:
        rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_rows // n)
    prior = float((good + 1) / (n + 2))
    if good in (0, n):
        return RuleModel(_log_odds(prior))
    data = stored(rows.select(*STATISTICS, F.col("label").cast("double").alias("label"),
                              array_to_vector(F.array(*STATISTICS)).alias("features")), "quality-training")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=64, subsamplingRate=0.6, seed=7).fit(data)
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(_log_odds(prior))
    facts = data.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60).fit(facts)
    return RuleModel(float(lasso.intercept), [(r, float(w)) for r, w in zip(rules, lasso.coefficients) if w])


def _log_odds(p: float) -> float:
    return math.log(p / (1 - p))


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_quality(statistics: DataFrame, labels: DataFrame) -> RuleModel:
    """Fit on the labelled documents outside the held-out fifth."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return fit_rules(statistics.join(known, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from a score of 0.3 on)."""
    docs = corpus_table(spark, folder, "documents")
    statistics = stored(docs.select("doc_id", *text_statistics(F.col("text"))), "text-statistics")
    model = learn_quality(statistics, corpus_table(spark, folder, "labels"))
    return statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that the classifier, learned from ``labels`` among them, doesn't reject.

    Of repeated doc_ids one rejected text rejects all; rows with a null doc_id stay.
    """
    statistics = stored(docs.select("doc_id", *text_statistics(F.col("text"))), "text-statistics")
    model = learn_quality(statistics, labels)
    rejected = statistics.where(model.score() < threshold).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)
