"""Every job with a DuckDB statement returns the same rows as DuckDB, on regular and on odd data."""

import os

import pytest

from datadirs import sf_dir
from compare import duck, duck_pdf, same_rows, spark_pdf
from lendscope import jobs
from lendscope.duckdb_sql import DUCKDB_SQL

ROOTS = ["sf0.01", "odd"]


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(DUCKDB_SQL))
def test_matches_duckdb(spark, name, root):
    path = sf_dir(root)
    actual = spark_pdf(getattr(jobs, name)(spark, path))
    expected = duck_pdf(duck(path), DUCKDB_SQL[name])
    same_rows(actual, expected)
