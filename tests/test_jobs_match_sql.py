"""Check that each job with a reference SQL query returns the same columns and rows as that query in DuckDB."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from nthwise import settings
from nthwise.cli import discover_jobs
from tests.helpers import assert_rows, configured, run_sql


def get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS = {name: job for name, job in discover_jobs().items() if get_reference_sql(job)}
LARGE_INPUT_CONF = {
    settings.WHOLE_GROUP_ROWS.key: 20,
    settings.MAX_BROADCAST_BYTES.key: 300,
    settings.MAX_INLINE_WEIGHTS.key: 0,
}


@pytest.fixture(scope="module", params=["sample", "hostile"])
def comparisons(request, spark, data_root, hostile_dir):
    """Run the selected comparisons concurrently, since query planning dominates runtime on small tables."""
    data_dir = hostile_dir if request.param == "hostile" else data_root / "sf0.01"
    conf = LARGE_INPUT_CONF if request.param == "hostile" else {}
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def assert_matches_sql(job):
        assert_rows(
            job(spark, str(data_dir)), run_sql(data_dir, get_reference_sql(job))
        )

    with configured(spark, conf), ThreadPoolExecutor(4) as pool:
        job_names = [
            case["name"]
            for case in selected_cases
            if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(assert_matches_sql, JOBS[name]) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(comparisons, name):
    comparisons[name].result()
