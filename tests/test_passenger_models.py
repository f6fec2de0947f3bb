"""The library's survival model is fitted on distinct weighted rows, whatever the number of passengers."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import LogisticRegression

from demand_engine.plans import passengers
from demand_engine.sources.tables import PASSENGERS


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up passengers, who differ in their fares only but for 16 kinds."""
    path = str(tmp_path_factory.mktemp("passengers"))
    kinds = spark.range(800).selectExpr(
        "id % 2 as sex", "20 + id div 2 % 2 as age", "id div 4 % 2 as first_class", "1 - id div 4 % 2 as second_class",
        "0 as third_class", "id as fare", "2 as family_size", "id div 8 % 2 as survived",
    )
    kinds.select(*[kinds[f.name].cast(f.dataType) for f in PASSENGERS.fields]).write.parquet(f"{path}/passengers.parquet")
    return path


@pytest.mark.parametrize("query", [passengers.compare_classifier_metrics, passengers.compare_logistic_models, passengers.passenger_logistic_regression, passengers.passenger_model_roundtrip])
def test_library_model_passes_over_distinct_rows(spark, folder, monkeypatch, query):
    fit, seen = LogisticRegression.fit, []

    def watched(self, rows, *others):
        seen.append((rows.count(), rows.groupBy().sum("weight").first()[0] if "weight" in rows.columns else None))
        return fit(self, rows, *others)

    monkeypatch.setattr(LogisticRegression, "fit", watched)
    assert query(spark, folder).count()
    ((distinct, passengers_counted),) = seen
    assert distinct <= 16 and passengers_counted == 640
