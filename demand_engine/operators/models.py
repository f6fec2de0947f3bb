"""Feature transformers and models on ``pyspark.ml``.

* The scaler uses the **population** standard deviation of the training rows (a
  zero deviation becomes 1). It is carried by a fitted ``SQLTransformer``, so a
  pipeline holding it saves and loads with stock MLlib.
* Categories are encoded with ``StringIndexer(handleInvalid="keep")`` followed by
  ``OneHotEncoder(dropLast=True)``: one slot per training category, and an unseen
  value gets all zeros.
* Linear models use MLlib's normal-equation solver. Boosted trees and forests are grown by
  ``trees``: a library that starts Spark jobs for every level of every tree takes minutes
  for hundreds of trees, however few the rows.
* Logistic models are fitted on distinct rows, weighted by how often they occur. Those
  are counted by a Spark aggregation, so every step only passes over the distinct rows.
"""

from __future__ import annotations

import hashlib
import json
import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import sigmoid
from demand_engine.operators.trees import CUTS, BoostedRegressor, Boosting

# Inputs of the demand models: calendar, peak and lag features, then the condition.
DEMAND_NUMERIC = [
    "hour",
    "day_of_week",
    "is_weekend",
    "is_holiday",
    "hour_sin",
    "hour_cos",
    "is_peak_hour",
    "lag_1h",
    "lag_168h",
]
DEMAND_CATEGORICAL = "conditions"

# Inputs of the linear baseline: calendar and numeric weather, raw condition labels.
BASELINE_NUMERIC = [
    "hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    "temperature_c",
    "humidity",
    "windspeed_kmh",
]

# Boosted-tree presets: rounds, depth, learning rate.
BOOSTED_PRESETS: dict[str, tuple[int, int, float]] = {
    "default": (600, 6, 0.05),
    "shallow": (400, 4, 0.05),
    "deep": (1200, 8, 0.03),
}
BOOSTED_SAMPLING = 0.9


# --------------------------------------------------------------------------- scaler


@dataclass
class ScalerParams:
    """Per-feature training mean, population deviation and the scale used."""

    features: list[str]
    mean: list[float]
    std: list[float]

    @property
    def scale(self) -> list[float]:
        return [s if s and s > 0 else 1.0 for s in self.std]

    def columns(self, suffix: str = "") -> dict[str, Column]:
        return {
            f"{c}{suffix}": (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
            for c, m, s in zip(self.features, self.mean, self.scale)
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = list(zip(self.features, self.mean, self.std, self.scale))
        return spark.createDataFrame(rows, "feature string, mean double, std double, scale double")

    def transformer(self, suffix: str = "_scaled") -> SQLTransformer:
        parts = [
            f"(CAST(`{c}` AS DOUBLE) - ({m!r})) / ({s!r}) AS `{c}{suffix}`"
            for c, m, s in zip(self.features, self.mean, self.scale)
        ]
        return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def fit_scaler(train: DataFrame, features: list[str]) -> ScalerParams:
    """Training mean and population standard deviation of each feature (one pass)."""
    row = train.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in features],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in features],
    ).first()
    return ScalerParams(
        features,
        [row[f"m_{c}"] for c in features],
        [row[f"s_{c}"] for c in features],
    )


# -------------------------------------------------------------------- categories


def training_categories(train: DataFrame, col: str) -> list[str]:
    """Distinct non-null values of ``col`` in training rows, ascending.

    A category list is a model parameter: one entry per label seen in training.
    """
    return [r[0] for r in train.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col).collect()]


def one_hot_columns(col: str, categories: list[str]) -> dict[str, Column]:
    """``<col>_<category>`` = 1 when ``col`` equals the category, else 0."""
    return {
        f"{col}_{c}": F.coalesce((F.col(col) == F.lit(c)).cast("int"), F.lit(0))
        for c in categories
    }


def category_encoder(col: str) -> list:
    """Stages that one-hot encode ``col``: a slot per training value, unseen → zeros."""
    return [
        StringIndexer(
            inputCol=col,
            outputCol=f"{col}_index",
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCol=f"{col}_index", outputCol=f"{col}_vector", dropLast=True),
    ]


# --------------------------------------------------------------------- regressors


@dataclass
class RegressionSpec:
    """What to fit: inputs, scaling, target transform and the estimator."""

    name: str
    numeric: list[str]
    categorical: str | None = DEMAND_CATEGORICAL
    scale: bool = False
    log_target: bool = False
    estimator: str = "ridge"
    params: dict = field(default_factory=dict)

    def key(self) -> str:
        body = json.dumps(
            {
                "numeric": self.numeric,
                "categorical": self.categorical,
                "scale": self.scale,
                "log_target": self.log_target,
                "estimator": self.estimator,
                "params": self.params,
                "cuts": CUTS,
                "sampling": BOOSTED_SAMPLING,
            },
            sort_keys=True,
        )
        return hashlib.sha256(body.encode()).hexdigest()[:16]

    def describe(self) -> str:
        return json.dumps(
            {"model": self.name, "estimator": self.estimator, "log_target": self.log_target, **self.params},
            sort_keys=True,
        )


def with_label(df: DataFrame, target: str, log_target: bool) -> DataFrame:
    y = F.col(target).cast("double")
    return df.withColumn("label", F.log1p(y) if log_target else y)


def _estimator(spec: RegressionSpec, train: DataFrame):
    p = spec.params
    if spec.estimator in ("ridge", "ols"):
        alpha = float(p.get("alpha", 0.0))
        reg = 0.0
        if alpha > 0:
            # MLlib's normal solver scales the penalty by the label's deviation:
            # regParam = alpha * std_pop(label) / n reproduces sum of squares + alpha*|w|^2.
            row = train.agg(F.stddev_pop("label").alias("s"), F.count(F.lit(1)).alias("n")).first()
            if row["n"] and row["s"]:
                reg = alpha * row["s"] / row["n"]
        return LinearRegression(
            featuresCol="features",
            labelCol="label",
            solver="normal",
            regParam=reg,
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
        )
    if spec.estimator == "boosted":
        return BoostedRegressor(
            Boosting(int(p["rounds"]), int(p["depth"]), float(p["rate"]), BOOSTED_SAMPLING, seed=int(p.get("seed", 0)))
        )
    raise ValueError(f"unknown estimator {spec.estimator!r}")


def boosted_spec(preset: str = "default", log_target: bool = True) -> RegressionSpec:
    rounds, depth, rate = BOOSTED_PRESETS[preset]
    return RegressionSpec(
        name=f"boosted_{preset}" + ("_log" if log_target else ""),
        numeric=DEMAND_NUMERIC,
        log_target=log_target,
        estimator="boosted",
        params={"rounds": rounds, "depth": depth, "rate": rate, "preset": preset},
    )


def ridge_spec(log_target: bool = False, alpha: float = 1.0) -> RegressionSpec:
    return RegressionSpec(
        name="ridge_log" if log_target else "ridge",
        numeric=DEMAND_NUMERIC,
        scale=True,
        log_target=log_target,
        estimator="ridge",
        params={"alpha": alpha},
    )


def baseline_spec() -> RegressionSpec:
    return RegressionSpec(name="ols_baseline", numeric=BASELINE_NUMERIC, estimator="ols")


def fit_regression(train: DataFrame, spec: RegressionSpec, target: str = "total_count") -> PipelineModel:
    """Fit ``spec`` on ``train``; the returned pipeline maps raw inputs to ``prediction``.

    The pipeline holds the scaler, the encoder, the assembler, the regressor and, for a
    log target, the ``expm1`` step, so one saved object scores raw feature rows.
    """
    labelled = with_label(train, target, spec.log_target)
    stages: list = []
    inputs = list(spec.numeric)
    if spec.scale:
        scaler = fit_scaler(labelled, spec.numeric)
        stages.append(scaler.transformer("_scaled"))
        inputs = [f"{c}_scaled" for c in spec.numeric]
    if spec.categorical:
        stages += category_encoder(spec.categorical)
        inputs.append(f"{spec.categorical}_vector")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    stages.append(_estimator(spec, labelled))
    if spec.log_target:
        stages.append(
            SQLTransformer(statement="SELECT *, expm1(prediction) AS prediction_raw FROM __THIS__")
        )
    return Pipeline(stages=stages).fit(labelled)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline; ``prediction`` is on the target's raw scale."""
    out = model.transform(df)
    if "prediction_raw" in out.columns:
        out = out.withColumn("prediction", F.col("prediction_raw")).drop("prediction_raw")
    helper = [c for c in out.columns if c.endswith(("_scaled", "_index", "_vector")) or c in ("features",)]
    return out.drop(*helper)


def feature_names(model: PipelineModel) -> list[str]:
    """Names of the assembled model inputs, indicator slots as ``<col>_<category>``."""
    names: list[str] = []
    for st in model.stages:
        if isinstance(st, VectorAssembler):
            for c in st.getInputCols():
                if c.endswith("_vector"):
                    base = c[: -len("_vector")]
                    indexer = next(
                        s for s in model.stages if hasattr(s, "labels") and s.getOutputCol() == f"{base}_index"
                    )
                    names += [f"{base}_{lab}" for lab in indexer.labels]
                elif c.endswith("_scaled"):
                    names.append(c[: -len("_scaled")])
                else:
                    names.append(c)
    return names


def regressor(model: PipelineModel):
    return next(s for s in model.stages if hasattr(s, "predictionCol") and hasattr(s, "numFeatures"))


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Named coefficients of a fitted linear pipeline, plus ``(intercept)``."""
    lin = regressor(model)
    names = feature_names(model)
    rows = [(n, float(w)) for n, w in zip(names, lin.coefficients.toArray())]
    rows.append(("(intercept)", float(lin.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def importances(spark: SparkSession, model: PipelineModel, k: int = 10) -> DataFrame:
    """Top-``k`` inputs by normalized total gain, ranked (ties by name)."""
    tree = regressor(model)
    names = feature_names(model)
    vals = tree.featureImportances.toArray()
    ranked = sorted(zip(names, vals), key=lambda t: (-t[1], t[0]))[:k]
    rows = [(n, float(v), i + 1) for i, (n, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


# ----------------------------------------------------------------------- logistic


@dataclass
class LogisticWeights:
    features: list[str]
    weights: list[float]
    bias: float
    steps: int = 0
    final_loss: float | None = None
    losses: list[float] = field(default_factory=list)

    def margin(self) -> Column:
        """``x.w + b`` over columns that already hold the model's inputs."""
        z = F.lit(self.bias)
        for c, w in zip(self.features, self.weights):
            z = z + F.lit(w) * F.col(c).cast("double")
        return z

    def margin_from(self, scaler: "ScalerParams") -> Column:
        """``x.w + b`` over raw columns, standardized on the fly with ``scaler``."""
        scaled = scaler.columns()
        z = F.lit(self.bias)
        for c, w in zip(self.features, self.weights):
            z = z + F.lit(w) * scaled[c]
        return z


def weighted_rows(train: DataFrame, features: list[str], label: str) -> DataFrame:
    """The distinct rows of ``features`` and ``label`` (as ``_y``), with how often each occurs (``_n``)."""
    return train.groupBy(
        *[F.col(c).cast("double").alias(c) for c in features], F.col(label).cast("double").alias("_y")
    ).agg(F.count(F.lit(1)).cast("double").alias("_n"))


def fit_logistic(train: DataFrame, features: list[str], label: str, C: float | None = 1.0,
                 max_iter: int = 1000) -> LogisticWeights:
    """Library logistic regression with intercept.

    Minimizes the summed log loss + ``1 / (2C)`` times the squared weights (the
    intercept is not penalized); ``C=None`` fits without a penalty.
    """
    n = train.count()
    reg = 0.0 if C is None else 1.0 / (C * n)
    va = VectorAssembler(inputCols=features, outputCol="features")
    data = va.transform(weighted_rows(train, features, label)).select("features", F.col("_y").alias("label"), F.col("_n").alias("weight"))
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=1e-12,
    )
    m = lr.fit(data)
    return LogisticWeights(features, [float(x) for x in m.coefficients.toArray()], float(m.intercept))


def _descent_step(block, theta, eps):
    """Loss sum, gradient sums and bias-gradient sum of one block of weighted rows."""
    import numpy as np

    x, y, n = block
    z = x @ theta[:-1] + theta[-1]
    p = np.where(z >= 0, 1.0 / (1.0 + np.exp(-np.abs(z))), np.exp(-np.abs(z)) / (1.0 + np.exp(-np.abs(z))))
    pc = np.clip(p, eps, 1 - eps)
    loss = float(np.sum(-(y * np.log(pc) + (1 - y) * np.log(1 - pc)) * n))
    r = (p - y) * n
    return np.concatenate([[loss], x.T @ r, [r.sum()]])


def fit_logistic_gd(
    train: DataFrame,
    features: list[str],
    label: str,
    lr: float = 0.1,
    max_iter: int = 1000,
    tol: float = 1e-6,
    eps: float = 1e-15,
) -> LogisticWeights:
    """Full-batch gradient descent from zero, without a penalty.

    Step i: record the mean log loss (probabilities clipped to ``[eps, 1 - eps]``),
    then update ``w -= lr * X'(p - y) / n`` and ``b -= lr * mean(p - y)``, then stop if
    ``i > 0`` and the loss moved by less than ``tol``. The returned weights are one
    update past the last recorded loss.

    Each step is a reduction over cached NumPy blocks of the weighted distinct rows.
    """
    import numpy as np

    d = len(features)

    def to_block(rows):
        a = np.array([tuple(r) for r in rows], dtype=float).reshape(-1, d + 2)
        if len(a):
            yield (a[:, :d], a[:, d], a[:, d + 1])

    blocks = weighted_rows(train, features, label).rdd.mapPartitions(to_block).cache()
    n_rows = float(blocks.map(lambda b: b[2].sum()).sum())

    def sums(theta):
        return blocks.map(lambda b: _descent_step(b, theta, eps)).treeReduce(lambda a, b: a + b)

    try:
        theta = np.zeros(d + 1)
        losses: list[float] = []
        steps = 0
        for i in range(max_iter):
            s = sums(theta)
            losses.append(s[0] / n_rows)
            theta = theta - lr * s[1:] / n_rows
            steps += 1
            if i > 0 and abs(losses[-1] - losses[-2]) < tol:
                break
        return LogisticWeights(
            features, [float(v) for v in theta[:d]], float(theta[d]), steps, float(losses[-1]) if losses else None, [float(v) for v in losses]
        )
    finally:
        blocks.unpersist()


def predict_with_margin(df: DataFrame, z: Column, threshold: float = 0.5) -> DataFrame:
    """Add ``probability`` = sigmoid(z) and ``predicted`` = 1 iff probability >= threshold."""
    return df.withColumn("probability", sigmoid(z)).withColumn(
        "predicted", (F.col("probability") >= threshold).cast("int")
    )


def predict_logistic(df: DataFrame, weights: LogisticWeights, threshold: float = 0.5) -> DataFrame:
    """Score columns that already hold the model's (scaled) inputs."""
    return predict_with_margin(df, weights.margin(), threshold)


DESCENT_MODEL = "features array<string>, weights array<double>, bias double, steps int, final_loss double"
LOGISTIC_MODEL = "position int, feature string, mean double, std double, weight double"


def save_logistic(spark: SparkSession, scaler: ScalerParams, weights: LogisticWeights, path: str) -> None:
    """Save scaler and weights together as one small table, replacing the previous one; the bias comes last."""
    rows = [(i, *row) for i, row in enumerate(zip(weights.features, scaler.mean, scaler.std, weights.weights))]
    rows.append((len(rows), None, None, None, weights.bias))
    spark.createDataFrame(rows, LOGISTIC_MODEL).coalesce(1).write.mode("overwrite").parquet(path)


def load_logistic(spark: SparkSession, path: str) -> tuple[ScalerParams, LogisticWeights]:
    """The scaler and weights saved at ``path``."""
    *inputs, bias = spark.read.schema(LOGISTIC_MODEL).parquet(path).orderBy("position").collect()
    names = [r["feature"] for r in inputs]
    scaler = ScalerParams(names, [r["mean"] for r in inputs], [r["std"] for r in inputs])
    return scaler, LogisticWeights(names, [r["weight"] for r in inputs], bias["weight"])
