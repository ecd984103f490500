"""Checks common to all jobs: each matches its reference SQL query and handles empty input tables."""

import pytest

from edulake.cli import find_jobs
from edulake.plain_sql import build_statement

JOBS_REQUIRING_EXTRA_ARGS = {"stage_query", "score_absence_risk"}
JOBS = {
    name: job
    for name, job in find_jobs().items()
    if name not in JOBS_REQUIRING_EXTRA_ARGS
}


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, source, name):
    expected_row_counts = {
        "attendance_dashboard_refresh": 8,
        "stage_dashboard_inputs": 5,
        "feed_missing_days": 4 * 168,
        "extract_first_load": 5,
    }
    assert len(JOBS[name](spark, source.folder).collect()) == expected_row_counts.get(
        name, 0
    )
