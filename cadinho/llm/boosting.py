"""Gradient-boosted trees for binary classification, trained on DataFrame histograms and scored as SQL expressions."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, struct

from cadinho.llm.frames import bucketize, number_sql
from cadinho.session import cached

# Sum gradients as fixed-point integers at this scale so that training does not depend on row order.
_FIXED_POINT = 1e9


class SplitCondition(NamedTuple):
    """A condition on a root-to-leaf path: `feature > threshold` if `above`, otherwise `feature <= threshold`."""

    feature: str
    threshold: float
    above: bool

    def sql(self, features_col: str) -> str:
        return f"{features_col}.{self.feature} {'>' if self.above else '<='} {number_sql(self.threshold)}"


Path = tuple[SplitCondition, ...]
Tree = Mapping[Path, float]


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters: number of trees, maximum depth, learning rate, L2 leaf penalty and bins per feature."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    bins: int = 128


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble: the prior log-odds, and trees that map each leaf's path to its log-odds contribution."""

    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self, features_col: str) -> Column:
        """Return the predicted probability of label 1, given the name of the features struct column."""
        return logistic(
            [
                number_sql(self.prior),
                *(_tree_to_sql(tree, features_col) for tree in self.trees),
            ]
        )


class _HistogramBin(NamedTuple):
    lowest: float
    highest: float
    gradient: float
    hessian: float


def logistic(terms: Sequence[str]) -> Column:
    """Sum the SQL log-odds `terms` and convert the result to a probability."""
    return expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def fit_boosted_trees(
    train_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Fit boosted trees using Newton steps on log loss.

    `train_df` must be a bounded sample with a `label` column and a `features` struct of non-null doubles. Each tree
    level runs one aggregation and collects only its histograms. Unless both classes are present, the model just
    predicts the smoothed positive rate.
    """
    feature_names = train_df.schema["features"].dataType.names
    quantiles = f"array({', '.join(number_sql(i / config.bins) for i in range(1, config.bins + 1))})"
    # The sample is small and scanned dozens of times, so use a single partition to aggregate without a shuffle.
    sample_df = train_df.coalesce(1)
    num_rows, num_positives, *bin_edges = sample_df.selectExpr(
        "count(*)",
        "count_if(label = 1)",
        *(f"percentile(features.{name}, {quantiles})" for name in feature_names),
    ).first()
    model = BoostedTrees(
        math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5))
    )
    if num_positives in (0, num_rows):
        return model
    cols = [F.col(f"features.{name}") for name in feature_names]
    bins = [
        struct(_assign_bin(edges, col).alias("bin"), col.alias("value"))
        for edges, col in zip(bin_edges, cols)
    ]
    with cached(
        sample_df.select("label", "features", array(*bins).alias("cells"))
    ) as binned_df:
        for _ in range(config.trees):
            predictions_df = binned_df.coalesce(1).withColumn(
                "chance", model.probability("features")
            )
            if not (tree := _grow_tree(predictions_df, feature_names, config)):
                break
            model = BoostedTrees(model.prior, (*model.trees, tree))
    return model


def _assign_bin(quantiles: list[float], value: Column) -> Column:
    """Return the quantile bin index of `value`. A value that spans several quantiles gets its own bin."""
    tie_edges = {
        math.nextafter(edge, math.inf)
        for edge, next_edge in pairwise(quantiles)
        if edge == next_edge
    }
    return bucketize(sorted({*quantiles, *tie_edges}), value)


def _grow_tree(
    predictions_df: DataFrame, features: Sequence[str], config: BoostingConfig
) -> Tree | None:
    """Grow a tree level by level using each leaf's highest-gain split. Return None if the root cannot be split."""
    leaves: dict[Path, float] = {(): 0.0}
    for _ in range(config.depth):
        paths = list(leaves)
        histograms = _build_histograms(predictions_df, paths)
        for leaf, path in enumerate(paths):
            splits = [
                (*_find_best_split(histograms[leaf, i], config.penalty), name)
                for i, name in enumerate(features)
            ]
            gain, threshold, leaf_weights, name = max(
                splits, key=lambda split: split[0]
            )
            if gain > 0:
                del leaves[path]
                for above, weight in zip((False, True), leaf_weights):
                    leaves[(*path, SplitCondition(name, threshold, above))] = (
                        config.learning_rate * weight
                    )
        if len(leaves) == len(paths):
            break
    return leaves if len(leaves) > 1 else None


def _build_histograms(
    predictions_df: DataFrame, paths: Sequence[Path]
) -> dict[tuple[int, int], list[_HistogramBin]]:
    """Return the gradient and Hessian histogram for each (leaf, feature), with bins in ascending order."""
    bin_stats_df = (
        predictions_df.selectExpr(
            f"{_tree_to_sql({path: leaf for leaf, path in enumerate(paths)}, 'features')} AS leaf",
            f"bigint((label - chance) * {_FIXED_POINT}D) AS gradient",
            f"bigint(chance * (1 - chance) * {_FIXED_POINT}D) AS hessian",
            "cells",
        )
        .selectExpr(
            "leaf", "gradient", "hessian", "posexplode(cells) AS (feature, cell)"
        )
        .groupBy("leaf", "feature", "cell.bin")
        .agg(
            expr(
                "struct(min(cell.value), max(cell.value), sum(gradient), sum(hessian))"
            )
        )
    )
    histograms = defaultdict(list)
    for leaf, feature, _, (min_value, max_value, grad, hess) in sorted(
        bin_stats_df.collect()
    ):
        histograms[leaf, feature].append(
            _HistogramBin(
                min_value, max_value, grad / _FIXED_POINT, hess / _FIXED_POINT
            )
        )
    return histograms


def _find_best_split(
    bins: Sequence[_HistogramBin], penalty: float
) -> tuple[float, float, tuple[float, float]]:
    """Return the best split's gain, threshold (midway between two bins) and left and right weights (Newton steps)."""
    total_grad = sum(b.gradient for b in bins)
    total_hess = sum(b.hessian for b in bins)
    best_split = (0.0, 0.0, (0.0, 0.0))
    left_grad = 0.0
    left_hess = 0.0
    for left_bin, right_bin in pairwise(bins):
        left_grad = left_grad + left_bin.gradient
        left_hess = left_hess + left_bin.hessian
        weights = left_grad / (left_hess + penalty), (total_grad - left_grad) / (
            total_hess - left_hess + penalty
        )
        gain = (
            left_grad * weights[0]
            + (total_grad - left_grad) * weights[1]
            - total_grad**2 / (total_hess + penalty)
        )
        if gain > best_split[0]:
            best_split = gain, (left_bin.highest + right_bin.lowest) / 2, weights
    return best_split


def _tree_to_sql(leaves: Tree, features_col: str, depth: int = 0) -> str:
    if len(leaves) == 1:
        return number_sql(*leaves.values())
    right = {path: value for path, value in leaves.items() if path[depth].above}
    left = {path: value for path, value in leaves.items() if not path[depth].above}
    cond = next(iter(right))[depth].sql(features_col)
    return f"if({cond}, {_tree_to_sql(right, features_col, depth + 1)}, {_tree_to_sql(left, features_col, depth + 1)})"
