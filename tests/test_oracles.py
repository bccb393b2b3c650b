"""Every job with reference SQL returns exactly what the SQL returns, on two table sets."""

import os

import pytest

from tests.oracle import SQL_DIR, assert_same, read_sql
from tickerlake.plans import jobs

NAMES = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), dataset)
    assert_same(getattr(jobs, name)(spark, data_dir), read_sql(name), data_dir)
