"""Memoisation of intermediate results shared by learners that train concurrently on the same training set."""

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame

T = TypeVar("T")

_result_cache: dict[int, dict[Hashable, Future]] = {}


@contextmanager
def sharing(train: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``train`` for which :func:`compute_once` caches results until the context exits."""
    shared_df = train.select("*")
    _result_cache[id(shared_df)] = {}
    try:
        yield shared_df
    finally:
        del _result_cache[id(shared_df)]


def compute_once(train: DataFrame, key: Hashable, compute_fn: Callable[[], T]) -> T:
    """Return the result of ``compute_fn``, cached by ``key`` if ``train`` comes from :func:`sharing`.

    The first caller for a cached key computes the result, and the others block until it is ready.
    """
    future = _result_cache.get(id(train), {}).setdefault(key, new_future := Future())
    if future is new_future:
        try:
            new_future.set_result(compute_fn())
        except BaseException as error:
            new_future.set_exception(error)
    return future.result()
