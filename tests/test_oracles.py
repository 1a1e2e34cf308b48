"""Every job that SQL can state, checked against its reference SQL in DuckDB."""

import pytest

from parcelscope.plans.catalog import JOBS
from parcelscope.plans.oracles import oracle_queries
from tests.compare import assert_same_rows, duck
from tests.conftest import data_root

DELIVERIES = ("sf0.001", "odd")


@pytest.mark.parametrize("delivery", DELIVERIES)
@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, name, delivery):
    data_dir = f"{data_root()}/{delivery}"
    result = JOBS[name](spark, data_dir)
    assert_same_rows(result, duck(data_dir), oracle_queries()[name])
