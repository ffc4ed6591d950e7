"""Boosted trees that draw their rows and features once per tree.

MLlib's own boosting draws features anew at every split, and fits one model at
a time. Here several models grow side by side: each Spark job finds the next
level of splits for the current tree of every model, from sums over binned
features. The trees form ordinary ``GBTClassificationModel``s, which score, save
and load like any other.
"""

from __future__ import annotations

import random
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import islice

import numpy as np
from py4j.java_gateway import JavaClass
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keeps targets finite for rows whose probability is all but certain.
LEAST_PROBABILITY = 1e-6
#: Ranges of about equally many rows that a feature's values are cut into; trees split between them.
BINS = 32
#: Equal cells of a feature's range in which its values are counted to find those cuts.
CELLS = 10_000
BLOCK_ROWS = 4096
#: After so many rounds the rows are scored anew by all trees, so a lost executor never costs more than these.
ROUNDS_KEPT = 10


@dataclass(frozen=True)
class Tree:
    """A binary tree as arrays: node ``n`` has the children ``2n + 1`` and ``2n + 2``.

    Rows whose bin of ``feature`` is at most ``cut`` go left; a leaf has the
    feature -1. ``stats`` holds each node's summed curvature, gradient and
    squared gradient over curvature.
    """

    feature: np.ndarray
    cut: np.ndarray
    stats: np.ndarray

    @staticmethod
    def of_depth(depth: int) -> Tree:
        nodes = 2 ** (depth + 1) - 1
        return Tree(np.full(nodes, -1), np.zeros(nodes, int), np.zeros((nodes, 3)))

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The node in which each row ends."""
        at, rows = np.zeros(len(bins), int), np.arange(len(bins))
        while len(rows := rows[self.feature[at[rows]] >= 0]):
            node = at[rows]
            at[rows] = 2 * node + 1 + (bins[rows, self.feature[node]] > self.cut[node])
        return at

    def values(self) -> np.ndarray:
        """Each node's Newton step."""
        return np.divide(self.stats[:, 1], self.stats[:, 0], out=np.zeros(len(self.stats)), where=self.stats[:, 0] > 0)


@dataclass(frozen=True)
class Block:
    """Some training rows; ``odds`` has a column of log-odds for each model."""

    number: tuple[int, int]
    bins: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class StochasticBoosting:
    """Gradient boosting of the logistic loss, with one sample of rows and one of features per tree.

    A leaf holds the Newton step of its rows: their summed gradient over their
    summed curvature. Equal rows in equal partitions give equal models.
    """

    features_col: str
    label_col: str
    weight_col: str
    rounds: int
    max_depth: int
    learning_rate: float
    row_sample: float
    column_sample: float
    seed: int

    def fit(self, train: DataFrame) -> GBTClassificationModel:
        """Needs at least one row; labels are 0 or 1."""
        width = len(train.select(self.features_col).first()[0])
        return fit_side_by_side([(self, width)], train)[0]

    def drawn_features(self, width: int) -> list[np.ndarray]:
        """For each round the features that its tree may split on."""
        draw = random.Random(self.seed)
        return [np.array(sorted(draw.sample(range(width), max(1, int(self.column_sample * width))))) for _ in range(self.rounds)]

    def gradients(self, block: Block, model: int, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rows drawn for a round, with their gradients and curvatures."""
        drawn = np.flatnonzero(np.random.default_rng([self.seed, number, *block.number]).random(len(block.label)) < self.row_sample)
        p = np.clip(1 / (1 + np.exp(-block.odds[drawn, model])), LEAST_PROBABILITY, 1 - LEAST_PROBABILITY)
        weight = block.weight[drawn]
        return drawn, weight * (block.label[drawn] - p), weight * p * (1 - p)


def fit_side_by_side(models: Sequence[tuple[StochasticBoosting, int]], train: DataFrame) -> list[GBTClassificationModel]:
    """Fits several models to the same rows, each on as many leading features as it is given.

    All must name the same columns. A job serves every model, so their number
    adds to the work of its tasks but not to the number of jobs.
    """
    first = models[0][0]
    columns = [vector_to_array(first.features_col), F.col(first.label_col).cast("double"), F.col(first.weight_col).cast("double")]
    raw = train.select(*columns).rdd.mapPartitionsWithIndex(lambda part, rows: blocks(part, rows, len(models))).persist(StorageLevel.MEMORY_AND_DISK)
    cuts = feature_cuts(raw)
    binned = raw.map(lambda block: Block(block.number, bins_of(block.bins, cuts), block.label, block.weight, block.odds)).persist(StorageLevel.MEMORY_AND_DISK)
    drawn = [settings.drawn_features(width) for settings, width in models]
    trees: list[list[Tree]] = [[] for _ in models]
    scored = binned
    for number in range(max(settings.rounds for settings, _ in models)):
        earlier = scored
        if number:
            anew = number % ROUNDS_KEPT == 0
            added = [(grown if anew else grown[-1:]) if number < settings.rounds else [] for grown, (settings, _) in zip(trees, models)]
            scored = with_trees(binned if anew else earlier, added, [settings.learning_rate for settings, _ in models]).persist(StorageLevel.MEMORY_AND_DISK)
        growing = {at: (settings, drawn[at][number], Tree.of_depth(settings.max_depth)) for at, (settings, _) in enumerate(models) if number < settings.rounds}
        grow(scored, growing, number)
        for at, (_, _, tree) in growing.items():
            trees[at].append(tree)
        if number == 0:
            raw.unpersist()
        elif earlier is not binned:
            earlier.unpersist()
    scored.unpersist()
    binned.unpersist()
    # Each node is made by calls to the JVM, which mostly wait.
    with ThreadPoolExecutor(len(models)) as pool:
        return list(pool.map(lambda grown, model: ensemble(grown, cuts, model[0].learning_rate, model[1]), trees, models))


def blocks(part: int, rows: Iterable, models: int) -> Iterator[Block]:
    """Deals a partition's rows of features, label and weight to blocks, in their order."""
    rows = iter(rows)
    number = 0
    while some := list(islice(rows, BLOCK_ROWS)):
        features, label, weight = zip(*some)
        yield Block((part, number), np.array(features), np.array(label), np.array(weight), np.zeros((len(some), models)))
        number += 1


def feature_cuts(raw: RDD) -> list[np.ndarray]:
    """For each feature the ascending values that part its bins; none for a constant one."""
    low, high = raw.map(lambda block: (block.bins.min(axis=0), block.bins.max(axis=0))).reduce(lambda a, b: (np.minimum(a[0], b[0]), np.maximum(a[1], b[1])))
    step = np.where(high > low, high - low, 1.0) / CELLS

    def counted(part: Iterable[Block]) -> Iterator[np.ndarray]:
        counts = np.zeros((len(low), CELLS + 1), int)
        for block in part:
            cells = ((block.bins - low) / step).astype(int)
            np.add.at(counts, (np.arange(len(low)), cells), 1)
        yield counts

    cuts = []
    for counts, start, width in zip(raw.mapPartitions(counted).treeReduce(np.add), low, step):
        filled = np.flatnonzero(counts)
        between = (filled[:-1] + 1 + filled[1:]) / 2
        if len(filled) > BINS:
            place = (np.cumsum(counts[filled]) - counts[filled]) * BINS // counts.sum()
            between = between[np.diff(place) > 0]
        cuts.append(start + between * width)
    return cuts


def bins_of(features: np.ndarray, cuts: Sequence[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.searchsorted(at, values) for at, values in zip(cuts, features.T)]).astype(np.uint8)


def with_trees(rows: RDD, added: Sequence[Sequence[Tree]], rates: Sequence[float]) -> RDD:
    """The same rows after some more trees of each model."""

    def score(block: Block) -> Block:
        odds = block.odds.copy()
        for model, (trees, rate) in enumerate(zip(added, rates)):
            for tree in trees:
                odds[:, model] += rate * tree.values()[tree.leaves(block.bins)]
        return Block(block.number, block.bins, block.label, block.weight, odds)

    return rows.map(score)


def grow(rows: RDD, growing: dict[int, tuple[StochasticBoosting, np.ndarray, Tree]], number: int) -> None:
    """Splits the trees of a round level by level, with one job a level."""
    for level in range(max(settings.max_depth for settings, _, _ in growing.values())):
        open_trees = {at: g for at, g in growing.items() if level < g[0].max_depth and (level == 0 or (g[2].feature[2 ** (level - 1) - 1 : 2**level - 1] >= 0).any())}
        if not open_trees:
            return

        def summed(part: Iterable[Block], level: int = level, open_trees: dict = open_trees) -> Iterator[tuple[int, np.ndarray]]:
            sums = {}
            for block in part:
                for at, (settings, drawn, tree) in open_trees.items():
                    found = level_sums(block, level, tree, drawn, *settings.gradients(block, at, number))
                    sums[at] = sums[at] + found if at in sums else found
            yield from sums.items()

        for at, splits in rows.mapPartitions(summed).reduceByKey(np.add).mapValues(best_splits).collect():
            _, drawn, tree = open_trees[at]
            for node, (whole, split) in enumerate(splits, 2**level - 1):
                if level == 0:
                    tree.stats[0] = whole
                if split:
                    feature, tree.cut[node], tree.stats[2 * node + 1], tree.stats[2 * node + 2] = split
                    tree.feature[node] = drawn[feature]


def level_sums(block: Block, level: int, tree: Tree, drawn: np.ndarray, rows: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Curvature, gradient and squared gradient over curvature, summed by node of a level, feature and bin."""
    bins = block.bins[rows]
    node = tree.leaves(bins) - (2**level - 1)
    here = node >= 0  # the others ended in a leaf further up
    spot = (node[here, None] * len(drawn) + np.arange(len(drawn))) * BINS + bins[here][:, drawn]
    shape = (2**level, len(drawn), BINS)
    sums = [np.bincount(spot.ravel(), np.repeat(x[here], len(drawn)), np.prod(shape)) for x in (curvature, gradient, gradient**2 / curvature)]
    return np.stack(sums, axis=-1).reshape(*shape, 3)


def best_splits(sums: np.ndarray) -> list[tuple]:
    """For each node its sums and its best split: feature, last bin on the left, sums of both sides; None where no split gains."""
    left = np.cumsum(sums, axis=2)[:, :, :-1]
    right = np.cumsum(sums[:, :, ::-1], axis=2)[:, :, ::-1][:, :, 1:]
    whole = sums[:, 0].sum(axis=1)
    usable = (left[..., 0] > 0) & (right[..., 0] > 0)
    gain = np.full(usable.shape, -np.inf)
    gain[usable] = left[usable, 1] ** 2 / left[usable, 0] + right[usable, 1] ** 2 / right[usable, 0]
    out = []
    for node, best in enumerate(gain.reshape(len(gain), -1).argmax(axis=1)):
        feature, cut = divmod(int(best), gain.shape[2])
        weight, gradient, _ = whole[node]
        gains = weight > 0 and gain[node, feature, cut] > gradient**2 / weight + 1e-12 * weight
        out.append((whole[node], (feature, cut, left[node, feature, cut], right[node, feature, cut]) if gains else None))
    return out


def ensemble(trees: Sequence[Tree], cuts: Sequence[np.ndarray], learning_rate: float, width: int) -> GBTClassificationModel:
    """The classifier whose log-odds are the trees' summed predictions times the learning rate."""
    context = SparkContext._active_spark_context
    gateway = context._gateway

    def java_class(name: str) -> JavaClass:
        # By its full name: a dotted path would be looked up part by part.
        return JavaClass(name, gateway._gateway_client)

    ml = "org.apache.spark.ml"
    tree_class, model_class = java_class(f"{ml}.regression.DecisionTreeRegressionModel"), java_class(f"{ml}.classification.GBTClassificationModel")
    leaf_class, inner_class, split_class = (java_class(f"{ml}.tree.{name}") for name in ("LeafNode", "InternalNode", "ContinuousSplit"))
    calculator, part_of = java_class("org.apache.spark.mllib.tree.impurity.VarianceCalculator"), java_class("java.util.Arrays").copyOfRange

    def node(tree: Tree, stats, at: int):
        """A node with all below it."""
        weight, gradient, squares = tree.stats[at].tolist()
        value = gradient / weight
        impurity = max(squares / weight - value**2, 0.0)
        summed = calculator(part_of(stats, 3 * at, 3 * at + 3), 0)
        if tree.feature[at] < 0:
            return leaf_class(value, impurity, summed)
        feature, sides = int(tree.feature[at]), (2 * at + 1, 2 * at + 2)
        gain = (sum(tree.stats[n, 1] ** 2 / tree.stats[n, 0] for n in sides) - gradient**2 / weight) / weight
        split = split_class(feature, float(cuts[feature][tree.cut[at]]))
        return inner_class(value, impurity, float(gain), *(node(tree, stats, n) for n in sides), split, summed)

    members = gateway.new_array(tree_class, len(trees))
    weights = gateway.new_array(gateway.jvm.double, len(trees))
    for at, tree in enumerate(trees):
        stats = _py2java(context, Vectors.dense(tree.stats.ravel())).values()
        members[at] = tree_class(node(tree, stats, 0), width)
        weights[at] = learning_rate / 2  # MLlib's boosted classifiers sum up to half the log-odds
    return GBTClassificationModel(model_class(f"GBTClassifier_{uuid.uuid4().hex[:12]}", members, weights, width, 2))
