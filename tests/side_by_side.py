"""Run parametrised test cases concurrently, since a single small Spark job leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_selected(
    request: pytest.FixtureRequest, run_case: Callable[[str], DataFrame]
) -> dict[str, Future[pa.Table]]:
    """Call ``run_case(name)`` concurrently for every selected test that uses the calling fixture.

    Return completed futures of Arrow tables, keyed by each test's ``name`` parameter.
    """
    dependent_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = dict.fromkeys(test.callspec.params["name"] for test in dependent_tests)
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda case: run_case(case).toArrow(), name)
            for name in names
        }
