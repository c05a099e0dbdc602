"""Every job with an expected-result statement returns the statement's rows."""

from __future__ import annotations

import pytest

from deskload.plans import expected_sql, jobs
from deskload.streaming import jobs as stream_jobs

from helpers import assert_same, duck

NAMES = sorted(expected_sql.BY_QUERY)

def _job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement(spark, sf001, con_sf001, name):
    assert_same(_job(name)(spark, sf001), con_sf001, expected_sql.BY_QUERY[name])


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_statement_on_odd_rows(spark, odd, con_odd, name):
    assert_same(_job(name)(spark, odd), con_odd, expected_sql.BY_QUERY[name])
