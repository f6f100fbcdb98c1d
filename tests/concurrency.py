"""Run parametrized test cases concurrently, since one small Spark job leaves most cores idle."""

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_together(
    request: pytest.FixtureRequest, parameter: str, work: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``work`` to a thread pool and yield the futures, keyed by ``parameter`` value.

    One task is submitted for each selected test that uses the requesting fixture.
    """
    param_values = [
        item.callspec.params[parameter]
        for item in request.session.items
        if request.fixturename in item.fixturenames and request.node in item.listchain()
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {value: pool.submit(work, value) for value in param_values}
    finally:
        pool.shutdown(cancel_futures=True)
