"""Plan shape of every read-only job: no Python evaluation in the plan and
no Cartesian product. One-row aggregates may still be joined as 1x1."""

from __future__ import annotations

import contextlib
import io

import pytest
from conftest import data_folder

from casetrail.plans import jobs

# Jobs that write tables or train models are checked elsewhere.
SKIP = {
    "refresh_bronze_to_mart",
    "annotate_columns",
    "build_data_dictionary",
    "ingest_tribunal_batches",
    "upsert_cases_from_backfill",
    "stream_latest_case_state",
    "stream_event_collapse",
    "stream_first_milestones",
    "stream_ingest_hourly_counts",
    "conversion_risk_model",
    "event_category_model",
}

READ_ONLY = sorted(
    name
    for name, fn in vars(jobs).items()
    if callable(fn) and not name.startswith("_") and name not in SKIP and getattr(fn, "__module__", "") == jobs.__name__
    and fn.__code__.co_varnames[:2] == ("spark", "folder")
)


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_folder("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct"):
        assert marker not in plan, marker
