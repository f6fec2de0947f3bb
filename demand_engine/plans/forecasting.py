"""Named jobs that split the hourly feature table, fit demand models and evaluate them.

Each function takes (spark, data_dir). The chronological split of the feature table
is written once per job and read back, so every fit and metric of a job sees the
same rows and the lineage to the raw trips is cut. Fitted models are stored under
the shared checkpoint folder keyed by the model's settings and the fingerprint of
the rows it was trained on: the same model on the same data is trained once, and
every job that needs it loads it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demand_engine.functions.columns import hour_cos, hour_sin, is_peak_hour
from demand_engine.operators import demand as D
from demand_engine.operators import evaluate as E
from demand_engine.operators import models as M
from demand_engine.operators import trees as T
from demand_engine.operators.splits import chronological_split as split_rows
from demand_engine.operators.forecasts import fit_series_models
from demand_engine.operators.quality import in_period
from demand_engine.plans.demand import build_features, build_hourly, build_prepared, station_lag_features, table_summary
from demand_engine.session import run_folder, workspace
from demand_engine.sources import io
from demand_engine.sources.published import publish_tables, read_published
from demand_engine.sources.tables import read_table

TARGET = "total_count"
TRAIN_SHARE = 0.8
# Models fitted side by side by the multi-model jobs (Spark runs their jobs concurrently).
PARALLEL_FITS = 4
SHIPPED_MODEL_NAME = "hourly_demand_boosted"


# --------------------------------------------------------------------------- split


def build_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with ``split``: the first 80% in the table's order train."""
    features = build_features(spark, data_dir)
    return split_rows(features, D.series_order(features), TRAIN_SHARE)


def materialized_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The split, written to the shared folder and read back (a lineage cut)."""
    return io.write_table(build_split(spark, data_dir), run_folder(spark, "demand_split"))


class DemandData:
    """One job's split table, its train and test parts and its data version.

    Built from the raw tables of ``data_dir``, or from a given hourly table (as kept
    current by the streaming refresh) enriched with the folder's weather and holidays.
    """

    def __init__(self, spark: SparkSession, data_dir: str, hourly: DataFrame | None = None):
        self.spark = spark
        if hourly is None:
            self.split = materialized_split(spark, data_dir)
        else:
            features = D.engineer(build_prepared(spark, data_dir, hourly))
            table = split_rows(features, D.series_order(features), TRAIN_SHARE)
            self.split = io.write_table(table, run_folder(spark, "demand_split_refresh"))
        self._version: str | None = None

    @property
    def version(self) -> str:
        if self._version is None:
            self._version = io.fingerprint_value(self.split)
        return self._version

    def part(self, name: str) -> DataFrame:
        return self.split.where(F.col("split") == name)


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_split(spark, data_dir).select("datetime", TARGET, "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_split(spark, data_dir).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
        F.avg(TARGET).alias("mean_total_count"),
    )


def _same_hour_last_week(split: DataFrame) -> DataFrame:
    """The 168-rows-back forecast: the prediction is the row's own ``lag_168h``."""
    return split.withColumn("prediction", F.col("lag_168h"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.regression_metrics(_same_hour_last_week(build_split(spark, data_dir)), TARGET, "prediction")


def residuals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _same_hour_last_week(build_split(spark, data_dir)).where(F.col("split") == "test")
    return E.residuals_by(test, TARGET, "prediction", "hour")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    train = build_split(spark, data_dir).where(F.col("split") == "train")
    return M.fit_scaler(train, M.DEMAND_NUMERIC).to_frame(spark)


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    split = materialized_split(spark, data_dir)
    cats = M.training_categories(split.where(F.col("split") == "train"), M.DEMAND_CATEGORICAL)
    return split.select("datetime", "split", "conditions").withColumns(
        M.one_hot_columns(M.DEMAND_CATEGORICAL, cats)
    )


# ---------------------------------------------------------------------- model store


def model_path(spark: SparkSession, spec: M.RegressionSpec, version: str) -> str:
    return workspace(spark, "models", spec.name, f"{spec.key()}-{io.text_key(version)}")


def predictions_path(path: str) -> str:
    """Where the test rows lie with the predictions of the model at ``path``, made before it was saved."""
    return f"{path}-before-saving"


def fit_or_load(data: DemandData, spec: M.RegressionSpec, train: DataFrame | None = None,
                version: str | None = None) -> tuple[PipelineModel, str]:
    """The model of ``spec`` on this data: loaded when stored, else fitted and stored."""
    version = version or data.version
    path = model_path(data.spark, spec, version)
    done = f"{path}-complete"
    if io.read_if_written(data.spark, done, "rows long") is not None:
        return PipelineModel.load(path), path
    train = train if train is not None else data.part("train")
    model = M.fit_regression(train, spec, TARGET)
    before = M.predict(model, data.part("test")).select(*data.split.columns, F.col("prediction").alias("prediction_saved"))
    io.write_table(before, predictions_path(path))
    io.save_model(model, path)
    # Written last: a model whose saving was interrupted is fitted again.
    data.spark.range(1).select(F.col("id").alias("rows")).write.mode("overwrite").parquet(done)
    return model, path


def scored(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return M.predict(model, rows)


def split_metrics(model: PipelineModel, data: DemandData) -> DataFrame:
    return E.regression_metrics(scored(model, data.split), TARGET, "prediction")


# ------------------------------------------------------------------- linear models


def _baseline_split(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = build_prepared(spark, data_dir).withColumns(
        {"is_weekend": F.col("is_weekend").cast("int"), "is_holiday": F.col("is_holiday").cast("int")}
    )
    complete = prepared.dropna("any", subset=[TARGET, *M.BASELINE_NUMERIC, "conditions"])
    order = D.series_order(build_prepared(spark, data_dir))
    return split_rows(complete, order, TRAIN_SHARE)


def baseline_linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares on calendar and weather inputs, no lags, raw condition labels."""
    split = io.write_table(_baseline_split(spark, data_dir), run_folder(spark, "baseline_split"))
    model = M.fit_regression(split.where(F.col("split") == "train"), M.baseline_spec(), TARGET)
    return E.regression_metrics(scored(model, split), TARGET, "prediction")


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DemandData(spark, data_dir)
    return split_metrics(fit_or_load(data, M.ridge_spec())[0], data)


def log_target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DemandData(spark, data_dir)
    return split_metrics(fit_or_load(data, M.ridge_spec(log_target=True))[0], data)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DemandData(spark, data_dir)
    return M.coefficients(spark, fit_or_load(data, M.ridge_spec())[0])


def monthly_backtest(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Test errors of monthly retraining: each month is forecast by a ridge model of all earlier hours."""
    features = io.write_table(build_features(spark, data_dir), run_folder(spark, "backtest_features"))
    starts = [dt.datetime(year + m // 12, m % 12 + 1, 1) for m in range(13)]

    def month(first: dt.datetime, end: dt.datetime) -> tuple | None:
        train, test = in_period(features, dt.datetime.min, first), in_period(features, first, end)
        trained = train.count()
        if not trained or test.isEmpty():
            return None
        rows = scored(M.fit_regression(train, M.ridge_spec(), TARGET), test).withColumn("month", F.lit(first.date()))
        model = E.regression_metrics(rows, TARGET, "prediction", "month").first()
        naive = E.regression_metrics(rows, TARGET, "lag_168h", "month").first()
        return first.date(), trained, model["rows"], model["rmse"], model["mae"], naive["rmse"]

    with ThreadPoolExecutor(max_workers=PARALLEL_FITS) as pool:
        found = list(pool.map(month, starts[:-1], starts[1:]))
    return spark.createDataFrame(
        [row for row in found if row],
        "month date, train_rows bigint, test_rows bigint, rmse double, mae double, naive_rmse double",
    )


def station_demand_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ridge model per start station: its test errors beside those of last week's count.

    The table is written with every station's weights, intercept and scaling.
    """
    holidays = read_table(spark, data_dir, "holidays").where(F.col("holiday").isNotNull())
    holiday_dates = holidays.select(F.col("date").alias("_date"), F.lit(1).alias("is_holiday")).distinct()
    rows = (
        station_lag_features(spark, data_dir)
        .where(F.col("lag_168h").isNotNull())
        .transform(D.with_calendar)
        .join(holiday_dates, F.to_date("datetime") == F.col("_date"), "left")
        .withColumns(
            {
                "is_weekend": F.col("is_weekend").cast("int"),
                "is_holiday": F.coalesce("is_holiday", F.lit(0)),
                "hour_sin": hour_sin("hour"),
                "hour_cos": hour_cos("hour"),
                "is_peak_hour": is_peak_hour("hour", "is_weekend"),
            }
        )
    )
    models = fit_series_models(rows, "location_id", M.DEMAND_NUMERIC, TARGET, "lag_168h", TRAIN_SHARE)
    return io.write_table(models, run_folder(spark, "station_models")).select(
        "location_id", "train_rows", "test_rows", "rmse", "mae", "naive_rmse"
    )


# --------------------------------------------------------------------------- trees

BOOSTED_MODELS = {name: T.Boosting(rounds, depth, rate, M.BOOSTED_SAMPLING) for name, (rounds, depth, rate) in M.BOOSTED_PRESETS.items()}
CANDIDATE_TREES = {
    "random_forest": T.Forest(),
    **{f"boosted_{name}": how for name, how in BOOSTED_MODELS.items()},
    **{f"boosted_{name}_log": replace(how, log_target=True) for name, how in BOOSTED_MODELS.items()},
}


def fit_or_load_trees(data: DemandData, models: dict[str, T.Boosting | T.Forest], inputs: dict) -> DataFrame:
    """The nodes of ``models`` on this data; those not stored yet are grown together and stored."""
    spark = data.spark
    paths = {name: workspace(spark, "models", "trees", name, io.text_key(f"{how} {data.version}")) for name, how in models.items()}
    missing = {name: how for name, how in models.items() if io.read_if_written(spark, paths[name], T.NODES) is None}
    if missing:
        grown = io.write_table(T.fit_trees(data.part("train"), inputs, TARGET, missing), run_folder(spark, "grown_trees"))
        for name in missing:
            io.write_table(grown.where(F.col("model") == name).coalesce(1), paths[name])
    return reduce(DataFrame.union, [spark.read.schema(T.NODES).parquet(path) for path in paths.values()])


def tree_metrics(data: DemandData, models: dict[str, T.Boosting | T.Forest]) -> DataFrame:
    """(model, split, rows, rmse, mae, r2) of tree models, all scored in one pass."""
    categories = M.training_categories(data.part("train"), M.DEMAND_CATEGORICAL)
    inputs = {c: F.col(c) for c in M.DEMAND_NUMERIC} | M.one_hot_columns(M.DEMAND_CATEGORICAL, categories)
    rows = data.split.select(*{TARGET, "split", M.DEMAND_CATEGORICAL, *M.DEMAND_NUMERIC})
    predicted = T.predict_trees(rows, inputs, fit_or_load_trees(data, models, inputs), models)
    long = predicted.select("split", TARGET, *models).unpivot(["split", TARGET], list(models), "model", "prediction")
    keyed = long.withColumn("of", F.struct("model", "split"))
    return E.regression_metrics(keyed, TARGET, "prediction", "of").select("of.model", "of.split", "rows", "rmse", "mae", "r2")


def random_forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of a forest of 300 deep trees per split."""
    return tree_metrics(DemandData(spark, data_dir), {"random_forest": CANDIDATE_TREES["random_forest"]}).drop("model")


def boosted_trees_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of boosted trees under every preset, per split."""
    return tree_metrics(DemandData(spark, data_dir), BOOSTED_MODELS).withColumnRenamed("model", "preset")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """All candidate models on one split, ranked by test RMSE (ties by name)."""
    data = DemandData(spark, data_dir)
    found = tree_metrics(data, CANDIDATE_TREES)
    for spec in (M.ridge_spec(), M.ridge_spec(log_target=True)):
        found = found.unionByName(split_metrics(fit_or_load(data, spec)[0], data).withColumn("model", F.lit(spec.name)))
    columns = {f"{s}_{k}": F.round(F.max(F.when(F.col("split") == s, F.col(k))), 3) for s in ("train", "test") for k in ("rmse", "mae", "r2")}
    board = found.groupBy("model").agg(*[c.alias(name) for name, c in columns.items()])
    # One row per model: a handful of rows to rank.
    place = F.row_number().over(Window.orderBy(F.col("test_rmse").asc_nulls_last(), "model"))
    return board.withColumn("rank", place)


# ---------------------------------------------------------------- shipped model


def runs_path(spark: SparkSession) -> str:
    return workspace(spark, "runs")


def _existing_run(spark: SparkSession, version: str, spec: M.RegressionSpec):
    runs = io.read_if_written(spark, runs_path(spark), RUN_SCHEMA)
    if runs is None:
        return None
    return (
        runs.where((F.col("data_fingerprint") == version) & (F.col("params") == spec.describe()))
        .orderBy("run_id")
        .first()
    )


def train_shipped(
    spark: SparkSession, data_dir: str, hourly: DataFrame | None = None
) -> tuple[DemandData, PipelineModel, dict]:
    """Train the shipped model once per data version, recording the run.

    When the data version already has a run, its saved model is loaded instead of
    training again. Returns the data, the model and the run record.
    """
    data = DemandData(spark, data_dir, hourly)
    spec = M.boosted_spec("default", log_target=True)
    run = _existing_run(spark, data.version, spec)
    if run is not None:
        return data, PipelineModel.load(run["model_path"]), run.asDict()
    model, path = fit_or_load(data, spec)
    metrics = {r["split"]: r for r in split_metrics(model, data).collect()}
    record = {
        "run_id": uuid.uuid4().hex,
        "data_fingerprint": data.version,
        "params": spec.describe(),
        "train_rows": int(metrics["train"]["rows"]) if "train" in metrics else 0,
        "test_rows": int(metrics["test"]["rows"]) if "test" in metrics else 0,
        **{
            f"{s}_{k}": (float(metrics[s][k]) if s in metrics and metrics[s][k] is not None else None)
            for s in ("train", "test")
            for k in ("rmse", "mae", "r2")
        },
        "model_path": path,
    }
    io.append_table(spark.createDataFrame([record], RUN_SCHEMA), runs_path(spark))
    return data, model, record


RUN_SCHEMA = (
    "run_id string, data_fingerprint string, params string, train_rows bigint, test_rows bigint, "
    "train_rmse double, train_mae double, train_r2 double, test_rmse double, test_mae double, "
    "test_r2 double, model_path string"
)


def shipped_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, dict]:
    _, model, record = train_shipped(spark, data_dir)
    return model, record


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    data, model, _ = train_shipped(spark, data_dir)
    return split_metrics(model, data)


def run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """All training runs on record, after training the current data version if it is new."""
    train_shipped(spark, data_dir)
    return spark.read.schema(RUN_SCHEMA).parquet(runs_path(spark))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = shipped_model(spark, data_dir)
    return M.importances(spark, model, 10)


def first_week_slice(spark: SparkSession, data_dir: str, rows: int = 168) -> DataFrame:
    data, model, _ = train_shipped(spark, data_dir)
    test = data.part("test")
    first = test.orderBy(*D.series_order(test.drop("split"))).limit(rows)
    return scored(model, first).select("datetime", TARGET, "prediction")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the shipped model before it was saved, and after loading it in a new session.

    The first were written with their input rows when the model was fitted; the loaded
    model scores the same rows.
    """
    _, _, record = train_shipped(spark, data_dir)
    reloaded = PipelineModel.read().session(spark.newSession()).load(record["model_path"])
    rows = spark.read.parquet(predictions_path(record["model_path"]))
    both = scored(reloaded, rows).withColumnRenamed("prediction", "prediction_loaded")
    return both.select("datetime", TARGET, "prediction_saved", "prediction_loaded")


def rebuild_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all derived tables, train on them, and publish tables and model as one run.

    Returns a summary of each table as read back by the run's id. The model is published as
    ``demand_model``, the run with the version of its training data.
    """
    hourly = io.write_table(build_hourly(spark, data_dir), run_folder(spark, "rebuilt_hourly"))
    prepared = io.write_table(build_prepared(spark, data_dir, hourly), run_folder(spark, "rebuilt_prepared"))
    data, _, record = train_shipped(spark, data_dir, hourly)
    tables = {"hourly_demand": hourly, "prepared_dataset": prepared, "engineered_features": D.engineer(prepared)}
    run_id = publish_tables(spark, tables, data_version=data.version, demand_model=record["model_path"])
    parts = [
        table_summary(read_published(spark, name, run_id)).select(F.lit(run_id).alias("run_id"), F.lit(name).alias("table"), "*")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, parts)
