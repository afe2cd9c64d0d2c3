"""Test that every plan with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from forecourt.plans.catalog import all_plans
from forecourt.plans.sql import load_plan_sql
from tests.compare import assert_matches_sql
from tests.rows import write_tables

PLANS = all_plans()
SQL_PLAN_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in files("forecourt.plans.sql").iterdir()
    if path.name.endswith(".sql")
)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    data_dirs = {
        "awkward": awkward_dir,
        "sample": str(data_root / "sf0.001"),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def compare_with_sql(name: str, dataset: str) -> int:
        result_df = PLANS[name](spark, data_dirs[dataset])
        return assert_matches_sql(result_df, load_plan_sql(name), data_dirs[dataset])

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


def test_every_plan_has_docstring():
    assert all(plan.__doc__ for plan in PLANS.values())
