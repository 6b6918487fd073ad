"""Every job that DuckDB SQL can state is compared with that SQL, row for row."""

import inspect

import pytest

from metroscope.plans.sql import check_sql
from tests.compare import assert_same
from tests.queries import job

SQL = check_sql()
# Jobs that keep stored state take a store folder; give each run a fresh one.
STATEFUL = {"incremental_panel_upsert", "incremental_price_refresh", "streaming_business_status",
            "streaming_hpi_latest", "streaming_company_intake"}


def _run(name, spark, data_dir, scratch):
    fn = job(name)
    params = inspect.signature(fn).parameters
    if name in STATEFUL:
        return fn(spark, data_dir, store=f"{scratch}/store")
    if "out_dir" in params:
        return fn(spark, data_dir, out_dir=f"{scratch}/out")
    return fn(spark, data_dir)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(name, scale, spark, data_root, scratch):
    data_dir = f"{data_root}/{scale}"
    assert_same(_run(name, spark, data_dir, scratch), data_dir, SQL[name])
