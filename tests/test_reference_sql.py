"""Every deterministic query equals its independently written reference SQL,
on the sf0.01 tables and on the small tables with nulls and repeated rows."""

import pytest

from meterline import sql as reference
from meterline.plans import runs
from support import assert_same_rows, sf_dir

# Query name -> job over a data folder, for every query with reference SQL
# (the CSV reader is covered in test_sources).
JOBS = {
    name: getattr(runs, f"run_{name}")
    for name in reference.available()
    if hasattr(runs, f"run_{name}")
}
JOBS["batch_job"] = runs.run_batch_job_tables


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, name, folder):
    data = sf_dir(folder)
    assert_same_rows(JOBS[name](spark, data), data, reference.reference_sql(name))
