"""Releases memory and shuffle storage left over from completed steps of a long-running job."""

from __future__ import annotations

import gc
import time
from collections.abc import Callable
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def release_memory() -> None:
    """Release this process's freed memory to the operating system.

    Python, NumPy and Arrow use separate allocators that cannot reuse each other's retained memory.
    Without this, the peak memory usage of successive steps would accumulate.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def returning_memory(step: Callable[..., Any]) -> Callable[..., Any]:
    """Decorate ``step`` to run garbage collection and ``release_memory`` after it returns."""

    @wraps(step)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        result = step(*args, **kwargs)
        gc.collect()
        release_memory()
        return result

    return wrapper


class ShuffleCleaner:
    """Triggers Spark's cleanup of unreferenced shuffle files and broadcasts.

    Spark only detects them after a garbage collection in the driver JVM, which it requests every
    30 minutes. GC pauses scheduling, so it is triggered at most once per ``interval_seconds``.
    """

    def __init__(self, interval_seconds: float = 5.0) -> None:
        self._seconds = interval_seconds
        self._last = time.monotonic()

    def sweep(self, spark: SparkSession) -> None:
        """Run Python and JVM garbage collection if the interval has elapsed."""
        if time.monotonic() - self._last >= self._seconds:
            gc.collect()
            spark._jvm.System.gc()
            self._last = time.monotonic()
