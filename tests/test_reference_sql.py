"""Every job with reference SQL returns the same rows as that SQL."""

import pytest

from orderlens import jobs
from orderlens.jobs_sql import REFERENCE_SQL
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck, data_root, folder, name):
    root = f"{data_root}/{folder}"
    result = getattr(jobs, name)(spark, root)
    expected = duck(root).sql(REFERENCE_SQL[name])
    assert result.columns == [c for c in expected.columns], (result.columns, expected.columns)
    assert_same_rows(result.collect(), expected.fetchall())
