"""Each query with a reference statement returns the same rows as DuckDB
running that statement over the same landed tables."""

from __future__ import annotations

import os

import pytest

from marketlake.oracle import oracle_queries
from marketlake.plans import batch
from tests.compare import diff, duck, duck_rows, same, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    expected = duck_rows(duck(folder), ORACLES[name])
    got = spark_rows(getattr(batch, name)(spark, folder))
    assert same(got, expected), diff(got, expected)
