"""Building large column expressions only once."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def memoize_columns(build: Callable[..., Built]) -> Callable[..., Built]:
    """Remember, per application, the columns that a function builds from hashable arguments.

    Each operator of an expression is a call into the JVM, so a wide projection takes up to a second to put
    together. Columns hold no data and can be shared by every query and every batch of a stream.
    """
    remembered = lru_cache(maxsize=16)(lambda _context, *arguments: build(*arguments))

    @wraps(build)
    def reuse(*arguments) -> Built:
        return remembered(SparkContext.getOrCreate(), *arguments)

    return reuse
