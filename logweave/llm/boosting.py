"""Gradient-boosted trees for binary classification, trained with aggregations and scored in SQL.

Each tree level runs one aggregation that sums gradients per node, feature and bin. Only these
histograms are collected to the driver: at most `2 ** depth * features * bins` rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, percentile_approx, posexplode


class _Split(NamedTuple):
    gain: float
    feature: int
    limit: float
    left_value: float
    right_value: float


@dataclass(frozen=True)
class Tree:
    """A decision tree. Node `n` routes to `2n` if feature <= threshold, and otherwise to `2n + 1`."""

    splits: dict[int, tuple[int, float]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_sql: Callable[[int], str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_sql(node)
        feature, threshold = self.splits[node]
        left = self.sql(leaf_sql, 2 * node)
        right = self.sql(leaf_sql, 2 * node + 1)
        return f"if(features[{feature}] <= {threshold!r}D, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: Sequence[Tree] = ()

    def chance(self) -> Column:
        """Return the positive-class probability for rows with a `features` array column."""
        tree_exprs = [
            tree.sql(lambda node: f"{tree.values[node]!r}D") for tree in self.trees
        ]
        return expr(f"1 / (1 + exp(-({' + '.join([f'{self.base!r}D', *tree_exprs])})))")


@dataclass(frozen=True)
class BoostingTrainer:
    """Newton boosting with logistic loss. `least_gain` is the minimum gain required to split."""

    trees: int = 10
    depth: int = 3
    bins: int = 32
    learning_rate: float = 0.5
    ridge: float = 1.0
    least_gain: float = 1.0

    def fit(self, examples: DataFrame) -> BoostedTrees:
        """Train on rows with `features` (non-null doubles) and a boolean `label`.

        Empty input produces a model that always predicts 0.5.
        """
        train_df = examples.select("features", "label").cache()
        num_rows, num_positive = train_df.agg(count("*"), count_if("label")).first()
        model = BoostedTrees(
            math.log((num_positive + 1) / (num_rows - num_positive + 1))
        )
        if num_rows:
            binned_df = self._binned(train_df).cache()
            while (
                len(model.trees) < self.trees
                and (tree := self._grow(binned_df, model)).splits
            ):
                model = replace(model, trees=(*model.trees, tree))
            binned_df.unpersist()
        train_df.unpersist()
        return model

    def _binned(self, train_df: DataFrame) -> DataFrame:
        """Round each feature value up to its quantile bin edge, then count identical rows."""
        quantiles = [(i + 1) / self.bins for i in range(self.bins)]
        values_df = train_df.select(posexplode("features").alias("feature", "value"))
        bin_edges = (
            values_df.groupBy("feature")
            .agg(percentile_approx("value", quantiles))
            .collect()
        )
        bin_exprs = [
            f"array_min(filter(array({', '.join(f'{edge!r}D' for edge in set(edges))}),"
            f" edge -> edge >= features[{feature}]))"
            for feature, edges in sorted(bin_edges)
        ]
        features = expr(f"array({', '.join(bin_exprs)}) AS features")
        return train_df.select(features, "label").groupBy("features", "label").count()

    def _grow(self, binned_df: DataFrame, model: BoostedTrees) -> Tree:
        gradients_df = binned_df.withColumn("chance", model.chance()).selectExpr(
            "features",
            "count * (int(label) - chance) AS slope",
            "count * chance * (1 - chance) AS curvature",
        )
        tree = Tree()
        for level in range(self.depth):
            level_df = gradients_df.selectExpr("*", f"{tree.sql(str)} AS node").filter(
                f"node >= {2**level}"
            )
            exploded_df = level_df.select(
                "*", posexplode("features").alias("feature", "value")
            )
            histogram_df = exploded_df.groupBy("node", "feature", "value").sum(
                "slope", "curvature"
            )
            histograms: dict[int, dict[int, list]] = defaultdict(
                lambda: defaultdict(list)
            )
            for node, feature, *bin_stats in sorted(histogram_df.collect()):
                histograms[node][feature].append(bin_stats)
            prev_num_splits = len(tree.splits)
            for node, features in histograms.items():
                splits = [
                    split for item in features.items() for split in self._splits(*item)
                ]
                if splits and (best := max(splits)).gain >= self.least_gain:
                    tree.splits[node] = best.feature, best.limit
                    tree.values.update(
                        {2 * node: best.left_value, 2 * node + 1: best.right_value}
                    )
            if len(tree.splits) == prev_num_splits:
                break
        return tree

    def _splits(
        self, feature: int, histogram: Sequence[Sequence[float]]
    ) -> list[_Split]:
        """Return a candidate split at each bin boundary, with its gain and Newton leaf values."""
        total_grad, total_hess = (
            sum(bin_stats[i] for bin_stats in histogram) for i in (1, 2)
        )
        parent_score = total_grad**2 / (total_hess + self.ridge)
        splits, left_grad, left_hess = [], 0.0, 0.0
        for threshold, grad, hess in histogram[:-1]:
            left_grad = left_grad + grad
            left_hess = left_hess + hess
            left_weight = left_grad / (left_hess + self.ridge)
            right_weight = (total_grad - left_grad) / (
                total_hess - left_hess + self.ridge
            )
            gain = (
                left_weight * left_grad
                + right_weight * (total_grad - left_grad)
                - parent_score
            )
            leaf_values = (
                self.learning_rate * left_weight,
                self.learning_rate * right_weight,
            )
            splits.append(_Split(round(gain, 6), feature, threshold, *leaf_values))
        return splits
