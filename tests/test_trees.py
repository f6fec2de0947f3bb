"""Tree models against plain versions, on rows made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from demand_engine.operators import models as M
from demand_engine.operators.trees import Binned, Boosting, Forest, boosted_trees, fit_trees, grow, predict_trees
from demand_engine.session import run_folder

def inputs():
    return {c: F.col(c) for c in ("a", "b", "c")}


def made_rows(n: int, seed: int):
    draw = np.random.default_rng(seed)
    x = np.array([draw.integers(0, 24, n), draw.integers(0, 2, n), draw.normal(0, 9, n).round(1)], float)
    return x, np.where(x[1] > 0, 40 + 3 * x[0], 5 * np.abs(x[2])) + draw.normal(0, 1, n)


def best_cut(x, y, penalty):
    """The cut with the least penalized squared error, by trying every one."""
    score = lambda v: v.sum() ** 2 / (len(v) + penalty)
    return max((score(y[column <= t]) + score(y[column > t]), i, t) for i, column in enumerate(x) for t in np.unique(column)[:-1])


def walk(tree, row):
    feature, threshold, low, value = tree
    at = 0
    while feature[at] >= 0:
        at = low[at] + (row[feature[at]] > threshold[at])
    return value[at]


def test_every_node_takes_the_best_cut():
    x, y = made_rows(180, 1)
    tree, leaf = grow(Binned.of(x), y, np.ones(len(y)), np.arange(3), 4, 1, 1.0)
    feature, threshold, low, value = tree
    members = {0: np.arange(len(y))}
    for node in range(len(feature)):
        rows = members[node]
        assert value[node] == pytest.approx(y[rows].sum() / (len(rows) + 1.0))
        if feature[node] < 0:
            continue
        high = x[feature[node], rows] > threshold[node]
        members[low[node]], members[low[node] + 1] = rows[~high], rows[high]
        score = lambda r: y[r].sum() ** 2 / (len(r) + 1.0)
        assert score(rows[~high]) + score(rows[high]) == pytest.approx(best_cut(x[:, rows], y[rows], 1.0)[0])
    assert [value[i] for i in leaf] == [walk(tree, row) for row in x.T]


def test_models_of_one_job_score_like_their_trees(spark):
    x, y = made_rows(400, 2)
    y = np.abs(y).round()
    models = {"raw": Boosting(40, 3, 0.2), "log": Boosting(40, 3, 0.2, log_target=True), "forest": Forest(trees=25)}
    rows = spark.createDataFrame([(*map(float, r), float(v), "kept") for r, v in zip(x.T, y)], "a double, b double, c double, y double, model string")
    nodes = fit_trees(rows.repartition(5), inputs(), "y", models)
    again = fit_trees(rows.orderBy("c").coalesce(1), inputs(), "y", models)
    assert sorted(nodes.collect()) == sorted(again.collect())
    found = predict_trees(rows, inputs(), nodes, models).collect()
    assert {r.model for r in found} == {"kept"}
    order = np.lexsort([*x, y])
    plain = list(boosted_trees(x[:, order], y[order], models["raw"]))
    for r in found[:40]:
        assert r.raw == pytest.approx(sum(walk(t, (r.a, r.b, r.c)) for t in plain))
    for name in models:
        error = np.mean([(r[name] - r.y) ** 2 for r in found])
        assert error < 0.05 * np.var(y), name


def test_constant_rows_and_least_rows(spark):
    one = np.zeros((1, 3))
    tree, _ = grow(Binned.of(one), np.full(3, 7.0), np.ones(3), np.arange(1), 5, 1, 0.0)
    assert tree[0].tolist() == [-1] and tree[3].tolist() == [7.0]
    x = np.array([[1.0, 2.0, 3.0]])
    tree, leaf = grow(Binned.of(x), np.array([0.0, 0.0, 9.0]), np.ones(3), np.arange(1), 5, 2, 0.0)
    assert tree[0].tolist() == [-1] and set(leaf) == {0}


def test_boosted_pipeline_takes_few_jobs_and_scores_like_its_trees(spark):
    x, y = made_rows(400, 3)
    rows = spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x.T, y)], "a double, b double, c double, y double").cache()
    rows.count()
    spec = M.RegressionSpec("t", ["a", "b", "c"], None, estimator="boosted", params={"rounds": 60, "depth": 3, "rate": 0.2})
    spark.sparkContext.setJobGroup("boosted", "fit")
    model = M.fit_regression(rows, spec, "y")
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosted"))
    spark.sparkContext.setJobGroup("other", "rest")
    # Their number does not follow the rounds.
    assert 0 < jobs < 20
    path = run_folder(spark, "test")
    model.write().save(path)
    loaded = PipelineModel.read().session(spark.newSession()).load(path)
    order = np.lexsort([*x, y])
    plain = list(boosted_trees(x[:, order], y[order], Boosting(60, 3, 0.2)))
    for m in (model, loaded):
        for r in M.predict(m, rows).limit(40).collect():
            assert r.prediction == pytest.approx(sum(walk(t, (r.a, r.b, r.c)) for t in plain))
    shares = M.regressor(loaded).featureImportances.toArray()
    assert shares.sum() == pytest.approx(1) and shares.min() > 0


def test_gains_are_what_the_cuts_take_off_the_error():
    x, y = made_rows(180, 4)
    gains = []
    (feature, _, _, value), leaf = grow(Binned.of(x), y, np.ones(len(y)), np.arange(3), 4, 1, 0.0, gains)
    gains = np.concatenate(gains)
    assert (gains[feature < 0] == 0).all() and (gains[feature >= 0] > 0).all()
    assert gains.sum() == pytest.approx(((y - y.mean()) ** 2).sum() - ((y - value[leaf]) ** 2).sum())
