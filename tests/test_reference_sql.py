"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from compare import assert_same
from sample_data import data_dir
from repopulse.plans import jobs, legacy, reporting
from repopulse.plans.reference_sql import all_sql

SQL = {k: v for k, v in all_sql().items() if not k.startswith("stream_")}


def job(name):
    for module in (jobs, legacy, reporting):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, dataset):
    base = data_dir(dataset)
    assert_same(job(name)(spark, base), base, SQL[name])
