"""Every query with reference SQL matches it, on the small snapshot and on odd rows."""

import pytest

from shelflife.operators.reference import available, reference_sql
from shelflife.plans import jobs

from helpers import assert_same, duck

JOB_NAMES = {"load_store": "load_store_job", "write_snapshot": "write_snapshot_job"}


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, smoke_dir, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, smoke_dir), duck(smoke_dir), reference_sql(name, **jobs.DEFAULTS))


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(jobs, JOB_NAMES.get(name, name))
    assert_same(job(spark, odd_dir), duck(odd_dir), reference_sql(name, **jobs.DEFAULTS))
