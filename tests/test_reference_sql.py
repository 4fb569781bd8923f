"""Every query with reference SQL returns the same multiset of rows as that SQL."""

import pytest

from shareledger.plans import jobs
from shareledger.reference_sql import reference_sql

from .compare import assert_same, duck_rows
from .conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, dataset):
    root = data_dir(dataset) if dataset != "odd" else data_dir("odd")
    result = getattr(jobs, name)(spark, root)
    assert_same(result.collect(), duck_rows(root, SQL[name]))
