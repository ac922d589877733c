"""Tree ensembles trained with MLlib and compiled to SQL expressions, so that scoring works inside any query."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.llm.staging import checkpoint_stage

# The number of training partitions is fixed, because MLlib's random sampling depends on it.
_FITTING_TASKS = 4

# Classes with fewer rows are oversampled, so that they appear in every tree's bootstrap sample.
_MIN_CLASS_ROWS = 20

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Split:
    """An internal decision tree node. Each child is either another split or a leaf value."""

    feature: str
    threshold: float
    at_most: Split | float
    above: Split | float


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble whose leaf values sum to the probability of label 1, or to its log-odds."""

    trees: tuple[Split | float, ...]
    in_log_odds: bool = False

    def sql(self, prefix: str = "") -> str:
        """Return a SQL expression for the probability, with ``prefix`` prepended to each feature name."""
        total = " + ".join(_tree_to_sql(tree, prefix) for tree in self.trees)
        return (
            f"1 / (1 + exp(-({total})))" if self.in_log_odds else f"least({total}, 1D)"
        )


def fit_forest(
    sample: DataFrame, features: Sequence[str], n_trees: int, depth: int
) -> Ensemble:
    """Fit a random forest on a bounded sample with a 0/1 ``label``. Its score is the fraction of trees voting 1."""
    train_df, class_counts = _weighted_vectors(sample, features)
    if len(class_counts) < 2:
        return Ensemble((float(1 in class_counts),))
    model = RandomForestClassifier(
        numTrees=n_trees, maxDepth=depth, weightCol="weight", seed=1
    ).fit(train_df)
    return Ensemble(
        _parse_trees(model.toDebugString, features, [1 / n_trees] * n_trees)
    )


def fit_boosted(
    sample: DataFrame, features: Sequence[str], n_trees: int, depth: int
) -> Ensemble:
    """Fit gradient-boosted trees with logistic loss on a bounded sample with a 0/1 ``label``."""
    train_df, class_counts = _weighted_vectors(sample, features)
    if len(class_counts) < 2:
        return Ensemble((float(1 in class_counts),))
    model = GBTClassifier(
        maxIter=n_trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=1
    ).fit(train_df)
    # MLlib's margin is half the log-odds.
    return Ensemble(
        _parse_trees(
            model.toDebugString, features, [2 * weight for weight in model.treeWeights]
        ),
        True,
    )


def _weighted_vectors(
    sample: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, Mapping[int, int]]:
    """Return deterministically ordered feature vectors with balanced class weights, and the row count per label."""
    hashed_df = sample.select(
        F.xxhash64("*").alias("draw"),
        "label",
        *(F.col(c).cast("double") for c in features),
    )
    sorted_df = checkpoint_stage(
        hashed_df.repartition(_FITTING_TASKS, "draw").sortWithinPartitions("draw")
    )
    counts = dict(sorted_df.coalesce(1).groupBy("label").count().collect())

    size = F.when(F.col("label") == 1, counts.get(1, 1)).otherwise(counts.get(0, 1))
    copies = F.ceil(_MIN_CLASS_ROWS / size).cast("int")
    train_df = sorted_df.withColumn(
        "weight",
        F.explode(F.array_repeat(sum(counts.values()) / size / copies, copies)),
    )
    return (
        VectorAssembler(inputCols=list(features), outputCol="features").transform(
            train_df
        ),
        counts,
    )


def _parse_trees(
    debug_string: str, features: Sequence[str], weights: Sequence[float]
) -> tuple[Split | float, ...]:
    """Parse the trees from MLlib's pre-order debug string, scaling leaf values by each tree's weight."""

    def parse_node(nodes: Iterator[re.Match], weight: float) -> Split | float:
        feature, threshold, value = next(nodes).groups()
        if value is not None:
            return weight * float(value)
        return Split(
            features[int(feature)],
            float(threshold),
            parse_node(nodes, weight),
            parse_node(nodes, weight),
        )

    nodes = _NODE_PATTERN.finditer(debug_string)
    return tuple(parse_node(nodes, weight) for weight in weights)


def _tree_to_sql(tree: Split | float, prefix: str) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.at_most, prefix)
    right_sql = _tree_to_sql(tree.above, prefix)
    return f"if({prefix}{tree.feature} <= {tree.threshold!r}D, {left_sql}, {right_sql})"
