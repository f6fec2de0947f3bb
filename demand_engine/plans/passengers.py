"""Named jobs of the passenger survival classifier, each a function of (spark, data_dir).

Profile the raw table, clean it (de-duplicate once, first), split it with exact seeded
quotas, standardize with training statistics, fit logistic models (library and
full-batch gradient descent) and evaluate them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.functions.columns import below, floor_int
from demand_engine.operators import evaluate as E
from demand_engine.operators import models as M
from demand_engine.operators import profile as P
from demand_engine.operators import quality as Q
from demand_engine.operators.splits import seeded_split
from demand_engine.session import run_folder, workspace
from demand_engine.sources import io
from demand_engine.sources.published import publish, publish_paths, published_path
from demand_engine.sources.tables import read_table

BINARY_COLUMNS = ["sex", "first_class", "second_class", "third_class", "survived"]
CLASS_INDICATORS = ["first_class", "second_class", "third_class"]
NUMERIC_COLUMNS = ["age", "fare", "family_size"]
CLEAN_COLUMNS = ["sex", "age", "first_class", "second_class", "survived", "family_size_lt4"]
FEATURES = ["sex", "age", "first_class", "second_class", "family_size_lt4"]
LABEL = "survived"
SPLIT_SEED = 42
TEST_SHARE = 0.2


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def clean(raw: DataFrame) -> DataFrame:
    """De-duplicate whole rows once, then floor ages, flag small families, drop columns.

    Rows that become equal after flooring all stay: de-duplicating after the
    projection would merge distinct passengers.
    """
    return (
        raw.dropDuplicates()
        .withColumns({"age": floor_int("age"), "family_size_lt4": below("family_size", 4)})
        .select(*CLEAN_COLUMNS)
    )


def split_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(passengers(spark, data_dir)).dropna("any", subset=CLEAN_COLUMNS)


def build_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeded_split(split_input(spark, data_dir), label=LABEL, test=TEST_SHARE, seed=SPLIT_SEED)


# ----------------------------------------------------------------------- profiles


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.null_profile(passengers(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_stats(passengers(spark, data_dir))


def binary_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.domain_check(passengers(spark, data_dir), BINARY_COLUMNS)


def one_hot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.one_hot_check(passengers(spark, data_dir), CLASS_INDICATORS)


def numeric_domain_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.domain_profile(passengers(spark, data_dir), NUMERIC_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.class_balance(passengers(spark, data_dir), LABEL)


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = passengers(spark, data_dir)
    by_sex = P.rate_by(raw, LABEL, "sex").select(
        F.lit("sex").alias("group_column"),
        F.col("sex").alias("group_value"),
        "rows",
        F.col("rate").alias("survival_rate"),
    )
    by_class = P.rate_by_indicators(raw, LABEL, CLASS_INDICATORS).select(
        F.col("indicator").alias("group_column"),
        F.lit(1).alias("group_value"),
        "rows",
        F.col("rate").alias("survival_rate"),
    )
    return by_sex.unionByName(by_class)


def histogram_by_class(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return P.histogram(passengers(spark, data_dir), "age", bins, by=LABEL).select(
        LABEL, "bin", "lower", "upper", "rows"
    )


def passenger_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(clean(passengers(spark, data_dir)), "passengers_clean")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_stratified(spark, data_dir)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return seeded_split(split_input(spark, data_dir), label=None, test=TEST_SHARE, seed=SPLIT_SEED)


# ------------------------------------------------------------------------- models


class PassengerFit:
    """The stratified split, its training scaler and the two logistic fits, computed once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        path = run_folder(spark, "passenger_split")
        # The split is written once per job so every model and metric sees one split.
        self.split = io.write_table(build_stratified(spark, data_dir), path)
        train = self.split.where(F.col("split") == "train")
        self.scaler = M.fit_scaler(train, FEATURES)
        self.scaled = self.split.withColumns(self.scaler.columns())
        self._gd: M.LogisticWeights | None = None

    def part(self, name: str) -> DataFrame:
        return self.scaled.where(F.col("split") == name)

    def gradient_descent(self) -> M.LogisticWeights:
        """Weights by gradient descent, fitted once per version of the training rows and stored."""
        if self._gd is None:
            version = io.fingerprint_value(self.split.where(F.col("split") == "train"))
            path = workspace(self.spark, "models", "survival_descent", hashlib.sha256(version.encode()).hexdigest()[:16])
            stored = io.read_if_written(self.spark, path, M.DESCENT_MODEL)
            # A save that was interrupted left no row.
            row = stored.first() if stored is not None else None
            if row is None:
                self._gd = M.fit_logistic_gd(self.part("train"), FEATURES, LABEL)
                row = [(self._gd.features, self._gd.weights, self._gd.bias, self._gd.steps, self._gd.final_loss)]
                self.spark.createDataFrame(row, M.DESCENT_MODEL).coalesce(1).write.mode("overwrite").parquet(path)
            else:
                self._gd = M.LogisticWeights(**row.asDict())
        return self._gd

    def library(self, C: float | None = 1.0) -> M.LogisticWeights:
        return M.fit_logistic(self.part("train"), FEATURES, LABEL, C=C)

    def scored_test(self, weights: M.LogisticWeights) -> DataFrame:
        """Test rows with their original (unscaled) columns, probability and class."""
        test = self.split.where(F.col("split") == "test")
        z = weights.margin_from(self.scaler)
        return M.predict_with_margin(test, z).select(*CLEAN_COLUMNS, "probability", "predicted")


def passenger_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regularized logistic model (C = 1) on standardized features; test metrics."""
    fit = PassengerFit(spark, data_dir)
    weights = fit.library(C=1.0)
    M.save_logistic(spark, fit.scaler, weights, run_folder(spark, "passenger_model"))
    scored = fit.scored_test(weights).cache()
    metrics = E.classification_metrics(scored, LABEL, "predicted")
    auc = E.roc_auc(scored, LABEL, "probability").select("auc")
    loss = E.log_loss(scored, LABEL, "probability")
    m = metrics.first()
    a = auc.first()
    lrow = loss.first()
    row = (lrow["rows"], m["accuracy"], m["precision"], m["recall"], m["f1"], a["auc"], lrow["log_loss"])
    return spark.createDataFrame(
        [row],
        "test_rows bigint, accuracy double, precision double, recall double, f1 double, auc double, log_loss double",
    )


def logistic_gradient_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    gd = PassengerFit(spark, data_dir).gradient_descent()
    rows = [(c, float(w)) for c, w in zip(gd.features, gd.weights)] + [("bias", float(gd.bias))]
    return spark.createDataFrame(
        [(f, w, gd.steps, gd.final_loss) for f, w in rows],
        "feature string, weight double, steps int, final_loss double",
    )


def compare_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = PassengerFit(spark, data_dir)
    lib = fit.library(C=None)
    gd = fit.gradient_descent()
    names = [*FEATURES, "bias"]
    lib_w = [*lib.weights, lib.bias]
    gd_w = [*gd.weights, gd.bias]
    return spark.createDataFrame(
        [(n, float(a), float(b), float(b - a)) for n, a, b in zip(names, lib_w, gd_w)],
        "feature string, library_weight double, gd_weight double, difference double",
    )


def compare_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the gradient-descent and the library model, side by side."""
    fit = PassengerFit(spark, data_dir)
    found = []
    for weights in (fit.gradient_descent(), fit.library(C=1.0)):
        scored = io.write_table(fit.scored_test(weights), run_folder(spark, "passenger_scores"))
        metrics = E.classification_metrics(scored, LABEL, "predicted").first().asDict()
        found.append({**metrics, "roc_auc": E.roc_auc(scored, LABEL, "probability").first()["auc"]})
    descent, library = found
    return spark.createDataFrame(
        [(name, descent[name], library[name]) for name in descent], "metric string, gd_value double, library_value double"
    ).withColumn("difference", F.col("gd_value") - F.col("library_value"))


def passenger_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival probabilities of the test rows before the model was saved, and after loading it in a new session."""
    fit = PassengerFit(spark, data_dir)
    weights = fit.library(C=1.0)
    before = fit.scored_test(weights).select(*CLEAN_COLUMNS, F.col("probability").alias("probability_saved"))
    rows = io.write_table(before, run_folder(spark, "passenger_scores"))
    path = run_folder(spark, "passenger_model")
    M.save_logistic(spark, fit.scaler, weights, path)
    run_id = publish_paths(spark, {"passenger_model": path})
    scaler, loaded = M.load_logistic(spark.newSession(), published_path(spark, "passenger_model", run_id))
    return M.predict_with_margin(rows, loaded.margin_from(scaler)).select(
        *CLEAN_COLUMNS, "probability_saved", F.col("probability").alias("probability_loaded")
    )


def predict_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = PassengerFit(spark, data_dir)
    return fit.scored_test(fit.gradient_descent())


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion(predict_passengers(spark, data_dir), LABEL, "predicted")


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_metrics(predict_passengers(spark, data_dir), LABEL, "predicted")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classification_report(predict_passengers(spark, data_dir), LABEL, "predicted")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_auc(predict_passengers(spark, data_dir), LABEL, "probability")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.roc_curve(predict_passengers(spark, data_dir), LABEL, "probability")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_loss(predict_passengers(spark, data_dir), LABEL, "probability")
