"""Inputs outside the training range, against plain counting."""

from __future__ import annotations

from demand_engine.operators.models import DEMAND_NUMERIC
from demand_engine.plans import audits, forecasting, scoring


def test_rows_outside_the_training_range(spark, sf0001):
    split = forecasting.build_split(spark, sf0001).collect()
    train = [r for r in split if r.split == "train"]
    sources = {"test": [r for r in split if r.split == "test"], "requests": scoring.request_features(spark, sf0001).collect()}
    wanted = set()
    for feature in DEMAND_NUMERIC:
        low, high = min(r[feature] for r in train), max(r[feature] for r in train)
        for source, rows in sources.items():
            values = [r[feature] for r in rows]
            wanted.add((source, feature, len(rows), float(low), float(high), sum(v < low for v in values), sum(v > high for v in values)))
    assert set(map(tuple, audits.input_range_audit(spark, sf0001).collect())) == wanted
