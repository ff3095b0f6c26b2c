"""Helpers for submitting independent Spark jobs concurrently and shipping library code to executors."""

import gc
import pickle
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from operator import call
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# A worker that starts a task with more GC-tracked objects than this has imported additional modules.
_GC_OBJECT_THRESHOLD = 10_000


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Map ``func`` over ``items`` in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps with :func:`parallel_map` and return their results in order."""
    return parallel_map(spark, call, steps)


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value with the tasks that use it, so executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def optimise_for_short_tasks(func: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap ``func`` for use in thousands of short jobs, where fixed overhead would otherwise dominate.

    The function is pickled once instead of once per job. Python workers also run garbage collection after every
    task, which traverses all objects of all imported modules, so those objects are excluded with ``gc.freeze``.
    """
    pickled_func = cloudpickle.dumps(func)

    def run(*args):
        if len(gc.get_objects()) > _GC_OBJECT_THRESHOLD:
            gc.collect()
            gc.freeze()
        return pickle.loads(pickled_func)(*args)

    return run
