"""Every job that has a reference statement returns exactly the statement's rows.

The statements run in DuckDB over the same Parquet tables; rows are compared as
multisets (order-free), floats to nine significant digits.
"""

from __future__ import annotations

import pytest

from compare import diff, duck_rows
from conftest import table_folder
from tabscore.plans import census, documents, models, scoring, traffic
from tabscore.plans.reference_sql import REFERENCE_SQL
from tabscore.streaming import docs as stream_docs
from tabscore.streaming import requests as stream_requests

JOB_MODULES = [census, documents, models, scoring, traffic, stream_requests, stream_docs]


def job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, name, folder):
    base = table_folder(folder)
    result = job(name)(spark, base)
    rows = result.collect()
    cols, expected = duck_rows(base, REFERENCE_SQL[name])
    assert result.columns == cols
    problem = diff(rows, expected)
    assert not problem, problem
