"""Corrected inputs: changed months are found and recounted, and the model is trained once."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from demand_engine.plans import corrections
from demand_engine.session import table_path
from demand_engine.sources.tables import read_table


@pytest.fixture
def write(spark, sf0001, tmp_path):
    """Write a version of the inputs in which some tables are changed; returns its folder."""

    def version(**changes):
        folder = str(tmp_path / uuid.uuid4().hex)
        for table in corrections.INPUT_TIMES:
            rows = read_table(spark, sf0001, table)
            changes.get(table, lambda df: df)(rows).write.parquet(table_path(folder, table))
        return folder

    return version


def changed(months):
    return {(r["table"], r["month"]) for r in months.where("changed").collect()}


def test_months_join_into_spans():
    spans = str(corrections.within_months([dt.date(2024, 1, 1), dt.date(2023, 12, 1), dt.date(2023, 3, 1)]))
    assert [t in spans for t in ("2023-03-01", "2023-04-01", "2023-12-01", "2024-02-01", "2024-01-01")] == [True] * 4 + [False]
