"""Helpers for discovering the library's jobs and running them concurrently."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

import tonnewise.plans
import tonnewise.streaming


def _is_job(name: str, function: Callable) -> bool:
    required_params = [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]
    return required_params == ["spark", "data_dir"] and not name.startswith(
        ("_", "read_")
    )


JOBS = {
    name: function
    for package in (tonnewise.plans, tonnewise.streaming)
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    for name, function in inspect.getmembers(
        importlib.import_module(module.name), inspect.isfunction
    )
    if _is_job(name, function)
}


@contextmanager
def started(
    spark: SparkSession, runs: Mapping[str, tuple]
) -> Iterator[dict[str, Future]]:
    """Submit each ``(job_name, *args)`` run to a thread pool, since one job on tiny tables leaves cores idle."""
    with ThreadPoolExecutor(6) as pool:
        yield {
            key: pool.submit(
                lambda job_name, *args: JOBS[job_name](spark, *args).toArrow(), *run
            )
            for key, run in runs.items()
        }
        pool.shutdown(cancel_futures=True)


def get_selected_runs(
    request: pytest.FixtureRequest, data_dir: str
) -> dict[str, tuple]:
    """Return one run per ``job`` parameter value among the selected tests of the requesting module."""
    job_names = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {job_name: (job_name, data_dir) for job_name in job_names}
