"""Memoization of large Column expressions.

Building each expression node from Python takes several JVM calls. The file profile expression
needs about a thousand calls, which a streaming query would otherwise repeat in every micro-batch.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Hashable
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql.utils import get_active_spark_context

Built = TypeVar("Built")

_MAX_VARIANTS = 32


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder that takes column names and other hashable arguments.

    Callers must not mutate the result. Results are cached per SparkContext, because a Python UDF
    in an expression is bound to one context.
    """

    @functools.lru_cache(_MAX_VARIANTS)
    def cached_build(
        context: SparkContext, *args: Hashable, **kwargs: Hashable
    ) -> Built:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args: Hashable, **kwargs: Hashable) -> Built:
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper
