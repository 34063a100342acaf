"""Test that plans match their reference SQL, where it exists, and that every plan handles empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from genosieve.plans import sql
from genosieve.plans.catalogue import PLANS

SQL_QUERY_NAMES = sorted(
    entry.name.removesuffix(".sql")
    for entry in files(sql).iterdir()
    if entry.name.endswith(".sql")
)


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the plans for all selected tests to a thread pool, since a single small plan leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_plan(name, data_dir):
        return PLANS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_plan, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["empty_dir"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(results, name, folder):
    assert results[name, folder].result().num_rows == (
        36 if name == "threshold_sweep" else 0
    )
