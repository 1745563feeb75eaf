"""Every job with a reference SQL statement gives the same rows as DuckDB.

The odd tables carry nulls, repeated rows and repeated keys; sf0.01 is a
plain sample of the same shape.
"""

from __future__ import annotations

import pytest
from conftest import data_folder
from reference import compare, duck_connection
from reference_pairs import PAIRS

FAST = [
    "build_silver_cases",
    "build_silver_events",
    "classify_events",
    "build_analytic_mart",
    "build_case_dimension",
    "time_to_grant",
    "court_rank_effect",
    "appeal_windows",
    "relief_standalone",
    "grant_survival_curve",
    "recapture_changes",
    "duplicate_capture_report",
]


@pytest.fixture(scope="module")
def odd_duck():
    return duck_connection(data_folder("odd"))


@pytest.fixture(scope="module")
def sf_duck():
    return duck_connection(data_folder("sf0.01"))


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_on_odd_tables(spark, odd_duck, name):
    job, sql = PAIRS[name]
    problems = compare(job(spark, data_folder("odd")), odd_duck, sql)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", FAST)
def test_matches_reference_on_sample(spark, sf_duck, name):
    job, sql = PAIRS[name]
    problems = compare(job(spark, data_folder("sf0.01")), sf_duck, sql)
    assert not problems, "\n".join(problems)
