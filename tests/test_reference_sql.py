"""Every job with reference SQL returns the same multiset of rows as DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from compare import as_bag, duck, duck_rows, spark_rows
from demand_engine.plans import audits, demand, forecasting, incremental, passengers, scoring
from demand_engine.plans.reference_sql import REFERENCE_SQL

MODULES = [audits, demand, forecasting, passengers, scoring, incremental]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    df = job(name)(spark, sf001)
    cols = df.columns
    got = as_bag(spark_rows(df, cols))
    want = as_bag(duck_rows(duck(sf001), REFERENCE_SQL[name], cols))
    assert sum(got.values()) == sum(want.values())
    assert got == want
