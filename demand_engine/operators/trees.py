"""Boosted trees and random forests on an hourly series, many models in one Spark job.

An hourly series has one row per hour of its span, however many trips it sums up, so the
rows of a model fit in one task; what is heavy is the number of trees. Each boosted model is
therefore grown by a task of its own, as its trees follow one another, and a forest is shared
out among tasks in batches of trees. The result is a table of tree nodes, from which any
number of rows is scored.

Trees are grown level by level on binned inputs: the sums of all bins of all open nodes come
from one pass over the rows, and each node takes the cut that lowers the squared error most.

``BoostedRegressor`` makes a boosted model a stage of an ML pipeline, which is saved, loaded
and applied like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Distinct cuts of an input, at most.
CUTS = 255
#: Trees of a forest that one task grows.
FOREST_BATCH = 10
#: Nodes that are visited at once when a boosted model scores rows, so that they stay in the processor's cache.
VISITS = 2**16
NODES = "model string, tree int, node int, feature int, threshold double, low int, value double, gain double"


@dataclass(frozen=True)
class Boosting:
    """Trees that each correct the ones before; rows and inputs are sampled anew for every tree."""

    rounds: int
    depth: int
    rate: float
    sampling: float = 0.9
    penalty: float = 1.0
    log_target: bool = False
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """The mean of trees on bootstrap samples."""

    trees: int = 300
    depth: int = 30
    least_rows: int = 2
    seed: int = 0
    log_target: bool = False


@dataclass
class Binned:
    """Inputs as bins: ``cell[f, row]`` counts on over all inputs, whose bins begin at ``first[f]``."""

    cell: np.ndarray
    first: np.ndarray
    cuts: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray) -> "Binned":
        cells, first, cuts = [], [0], []
        for column in x:
            values = np.unique(column)
            if len(values) > CUTS + 1:
                values = np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 1), method="nearest"))
            middle = (values[1:] + values[:-1]) / 2
            cells.append(np.searchsorted(middle, column) + first[-1])
            cuts.append(np.append(middle, np.inf))
            first.append(first[-1] + len(values))
        return cls(np.array(cells), np.array(first), np.concatenate(cuts))


def grow(data: Binned, y: np.ndarray, weight: np.ndarray, inputs: np.ndarray, depth: int, least: float, penalty: float,
         gains: list[np.ndarray] | None = None):
    """One tree for ``y``: arrays feature (-1: leaf), threshold, low (the high child follows it), value; and each row's leaf.

    Rows of weight 0 don't shape the tree, but get a leaf as well. ``gains`` takes up by how much
    each node's cut lowers the error (0 for leaves), in the order of the nodes.
    """
    gains = [] if gains is None else gains
    width = int(data.first[-1])
    owner = np.repeat(np.arange(len(data.first) - 1), np.diff(data.first))
    barred = ~np.isin(owner, inputs)
    barred[data.first[1:] - 1] = True
    feature, threshold, low, value = [np.array([-1])], [np.zeros(1)], [np.zeros(1, np.int64)], []
    leaf = np.zeros(len(y), np.int64)
    rows, node = np.arange(len(y)), np.zeros(len(y), np.int64)
    first_node, count = 0, 1
    for level in range(depth + 1):
        used = weight[rows] > 0
        own, w = node[used], weight[rows[used]]
        total = np.bincount(own, w * y[rows[used]], count)
        size = np.bincount(own, w, count)
        value.append(np.divide(total, size + penalty, out=np.zeros(count), where=size > 0))
        gains.append(np.zeros(count))
        if level == depth or not len(rows):
            break
        cells = (data.cell[:, rows[used]] + own * width).ravel()
        sums = np.bincount(cells, np.tile(w * y[rows[used]], len(data.cell)), count * width).reshape(count, width).cumsum(1)
        sizes = np.bincount(cells, np.tile(w, len(data.cell)), count * width).reshape(count, width).cumsum(1)
        # Every input's bins add up to the node's total, so earlier inputs are taken off as a whole.
        sums -= owner * total[:, None]
        sizes -= owner * size[:, None]
        others = size[:, None] - sizes
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = sums**2 / (sizes + penalty) + (total[:, None] - sums) ** 2 / (others + penalty)
        gain[(sizes < least - 1e-9) | (others < least - 1e-9) | barred] = -np.inf
        best = gain.argmax(1)
        whole = np.divide(total**2, size + penalty, out=np.zeros(count), where=size > 0)
        split = gain[np.arange(count), best] > whole + 1e-9 * (1 + whole)
        gains[-1][split] = (gain[np.arange(count), best] - whole)[split]
        place = np.cumsum(split) - split
        next_node = first_node + count
        feature[-1] = np.where(split, owner[best], -1)
        threshold[-1] = np.where(split, data.cuts[best], 0.0)
        low[-1] = np.where(split, next_node + 2 * place, 0)
        goes_on = split[node]
        rows, node = rows[goes_on], node[goes_on]
        node = 2 * place[node] + (data.cell[owner[best[node]], rows] > best[node])
        first_node, count = next_node, 2 * int(split.sum())
        if not count:
            break
        leaf[rows] = first_node + node
        feature.append(np.full(count, -1))
        threshold.append(np.zeros(count))
        low.append(np.zeros(count, np.int64))
    return tuple(map(np.concatenate, (feature, threshold, low, value))), leaf


def boosted_trees(x: np.ndarray, y: np.ndarray, how: Boosting, gains: list[np.ndarray] | None = None) -> Iterator[tuple]:
    """The trees of a boosted model, the first being the mean of ``y``."""
    draw, data = np.random.default_rng(how.seed), Binned.of(x)
    mean, gains = y.mean(), [] if gains is None else gains
    gains.append(np.zeros(1))
    yield np.array([-1]), np.zeros(1), np.zeros(1, np.int64), np.array([mean])
    left = y - mean
    kept_inputs = max(1, round(how.sampling * len(x)))
    for _ in range(how.rounds):
        weight = (draw.random(len(y)) < how.sampling).astype(float)
        inputs = draw.choice(len(x), kept_inputs, replace=False)
        (feature, threshold, low, value), leaf = grow(data, left, weight, inputs, how.depth, 1, how.penalty, gains)
        value = value * how.rate
        left = left - value[leaf]
        yield feature, threshold, low, value


def forest_trees(x: np.ndarray, y: np.ndarray, how: Forest, numbers: range, gains: list[np.ndarray] | None = None) -> Iterator[tuple]:
    """The trees of a forest with these numbers; their values sum up to the forest's mean."""
    data, every = Binned.of(x), np.arange(len(x))
    for number in numbers:
        draw = np.random.default_rng([how.seed, number])
        weight = np.bincount(draw.integers(0, len(y), len(y)), minlength=len(y)).astype(float)
        (feature, threshold, low, value), _ = grow(data, y, weight, every, how.depth, how.least_rows, 0.0, gains)
        yield feature, threshold, low, value / how.trees


def fit_trees(train: DataFrame, inputs: dict[str, Column], target: str, models: dict[str, Boosting | Forest]) -> DataFrame:
    """Grow all ``models`` on ``train`` side by side; returns their nodes (``NODES``).

    ``inputs`` are numbers without nulls. ``train`` is one hourly series: a model's rows are
    held by one task. Rows are put in the order of their values first, so the same data give
    the same model however they were stored.
    """
    parts = {}
    for name, how in models.items():
        batches = range(0, how.trees, FOREST_BATCH) if isinstance(how, Forest) else [0]
        parts |= {f"{name}/{start}": (name, how, start) for start in batches}
    names = [f"x{i}" for i in range(len(inputs))]

    def fit(key: tuple, table: pa.Table) -> pa.Table:
        name, how, start = parts[key[0].as_py()]
        columns = np.array([table.column(c).to_numpy() for c in [*names, "y"]])
        columns = columns[:, np.lexsort(columns)]
        x, y = columns[:-1], np.log1p(columns[-1]) if how.log_target else columns[-1]
        gains: list[np.ndarray] = []
        if isinstance(how, Forest):
            trees = forest_trees(x, y, how, range(start, min(start + FOREST_BATCH, how.trees)), gains)
        else:
            trees = boosted_trees(x, y, how, gains)
        found = list(trees)
        sizes = [len(t[0]) for t in found]
        number = np.repeat(np.arange(start, start + len(found)), sizes)
        node = np.concatenate([np.arange(n) for n in sizes])
        feature, threshold, low, value = (np.concatenate(c) for c in zip(*found))
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.int32(), pa.float64(), pa.float64()]
        columns = [[name] * len(node), number, node, feature, threshold, low, value, np.concatenate(gains)]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in NODES.split(", ")])

    rows = train.select(*[c.cast("double").alias(n) for n, c in zip(names, inputs.values())], F.col(target).cast("double").alias("y"))
    each = rows.withColumn("part", F.explode(F.array(*map(F.lit, parts))))
    # A fixed number of ranges, as small partitions would be put together and grown one after another.
    return each.repartitionByRange(len(parts), "part").groupBy("part").applyInArrow(fit, NODES)


def predict_trees(rows: DataFrame, inputs: dict[str, Column], nodes: DataFrame, models: dict[str, Boosting | Forest]) -> DataFrame:
    """Add a column with the prediction of each of ``models``, all in one pass over ``rows``.

    The nodes, bounded by the models' settings, go to every task.
    """
    table = nodes.orderBy("model", "tree", "node").toArrow()
    label = table.column("model").to_numpy()
    arrays = [table.column(c).to_numpy() for c in ("feature", "threshold", "low", "value", "node")]
    forests = {name: [a[label == name] for a in arrays] for name in models}
    logged = {name for name, how in models.items() if how.log_target}
    sent, width = rows.sparkSession.sparkContext.broadcast(forests), len(inputs)
    schema = StructType([*rows.schema, *[StructField(name, DoubleType()) for name in models]])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([c.to_numpy() for c in batch.columns[:width]])
            found = []
            for name, (feature, threshold, low, value, node) in sent.value.items():
                total = np.zeros(batch.num_rows)
                for root in np.flatnonzero(node == 0):
                    at, open_rows = np.full(batch.num_rows, root), np.arange(batch.num_rows)
                    while len(open_rows := open_rows[feature[at[open_rows]] >= 0]):
                        here = at[open_rows]
                        at[open_rows] = root + low[here] + (x[feature[here], open_rows] > threshold[here])
                    total += value[at]
                found.append(pa.array(np.expm1(total) if name in logged else total))
            yield pa.RecordBatch.from_arrays([*batch.columns[width:], *found], schema.fieldNames())

    return rows.select(*[c.cast("double").alias(f"_x{i}") for i, c in enumerate(inputs.values())], *rows.columns).mapInArrow(score, schema)


@dataclass
class Ensemble:
    """All trees of a model in common arrays; a leaf leads to itself, so every tree is walked ``depth`` steps."""

    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The sum of all trees for each row of ``x``."""
        total, at_once = np.empty(len(x)), max(1, VISITS // len(self.root))
        for start in range(0, len(x), at_once):
            rows = x[start : start + at_once]
            values, first = rows.ravel(), np.arange(len(rows))[:, None] * rows.shape[1]
            at = np.repeat(self.root[None], len(rows), 0)
            for _ in range(self.depth):
                high = values.take(first + self.feature.take(at)) > self.threshold.take(at)
                at = self.low.take(at) + high
            total[start : start + at_once] = self.value.take(at).sum(1)
        return total


class BoostedModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """A boosted model grown by ``BoostedRegressor``; its trees are saved with it as parameters."""

    depth = Param(Params._dummy(), "depth", "most cuts between a root and a leaf", TypeConverters.toInt)
    root = Param(Params._dummy(), "root", "first node of each tree", TypeConverters.toListInt)
    feature = Param(Params._dummy(), "feature", "input that a node cuts, -1 for a leaf", TypeConverters.toListInt)
    threshold = Param(Params._dummy(), "threshold", "largest value that goes to a node's low child", TypeConverters.toListFloat)
    low = Param(Params._dummy(), "low", "low child of a node within its tree, followed by the high one", TypeConverters.toListInt)
    value = Param(Params._dummy(), "value", "what a leaf adds to the prediction", TypeConverters.toListFloat)
    importance = Param(Params._dummy(), "importance", "share of each input in the error taken off by all cuts", TypeConverters.toListFloat)

    def __init__(self) -> None:
        super().__init__()
        self._ensemble: Ensemble | None = None

    @property
    def numFeatures(self) -> int:
        return len(self.getOrDefault("importance"))

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("importance"))

    def ensemble(self) -> Ensemble:
        """The trees as arrays, made once."""
        if self._ensemble is None:
            self._ensemble = self._arrays()
        return self._ensemble

    def _arrays(self) -> Ensemble:
        root, feature, threshold, low, value = (np.array(self.getOrDefault(p)) for p in ("root", "feature", "threshold", "low", "value"))
        nodes, leaf = np.arange(len(feature)), feature < 0
        low = low + np.repeat(root, np.diff(root, append=len(nodes)))
        return Ensemble(
            root, np.where(leaf, 0, feature), np.where(leaf, np.inf, threshold), np.where(leaf, nodes, low), value, self.getOrDefault("depth")
        )

    def predict(self, vector: Vector) -> float:
        return float(self.ensemble().predict(vector.toArray()[None])[0])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, width = self.ensemble(), self.numFeatures

        def score(vectors: pa.Array) -> pa.Array:
            return pa.array(trees.predict(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)))

        predicted = F.arrow_udf(score, "double")(vector_to_array(self.getFeaturesCol()))
        return dataset.withColumn(self.getPredictionCol(), predicted)


class BoostedRegressor(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol):
    """Fits boosted trees to the vectors of one hourly series, all rounds in one Spark job."""

    def __init__(self, how: Boosting):
        super().__init__()
        self.how = how

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        vector = vector_to_array(self.getFeaturesCol())
        first = dataset.select(F.size(vector)).first()
        if first is None:
            raise ValueError("there are no rows to train on")
        inputs = {str(i): vector[i] for i in range(first[0])}
        # The nodes are the model's parameters: the settings bound their number, whatever the rows.
        nodes = fit_trees(dataset, inputs, self.getLabelCol(), {"boosted": self.how}).orderBy("tree", "node").toArrow()
        node, feature, threshold, low, value, gain = (
            nodes.column(c).to_numpy() for c in ("node", "feature", "threshold", "low", "value", "gain")
        )
        gained = np.bincount(feature[feature >= 0], gain[feature >= 0], len(inputs))
        arrays = {
            "root": np.flatnonzero(node == 0),
            "feature": feature,
            "threshold": threshold,
            "low": low,
            "value": value,
            "importance": gained / (gained.sum() or 1.0),
        }
        model = BoostedModel()
        model._set(
            featuresCol=self.getFeaturesCol(),
            predictionCol=self.getPredictionCol(),
            depth=self.how.depth,
            **{name: array.tolist() for name, array in arrays.items()},
        )
        return model
