"""Distribute code and lookup tables to Python workers, and cache values between batches."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable
from functools import cache
from pathlib import Path
from typing import Generic, TypeVar
from zipfile import ZipFile

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

from pointsmith.sources.folder import Folder
from pointsmith.sources.scratch import scratch_path

Key = TypeVar("Key", str, bytes)
Value = TypeVar("Value")

_PACKAGE_DIR = Path(__file__).parents[1]
_MAX_CACHE_KEY_LENGTH = 64


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable on the workers, whether or not it is installed there."""
    _distribute_package_once(spark.sparkContext)


def broadcast_object(spark: SparkSession, value: Value) -> Broadcast[Value]:
    """Broadcast an object that depends on this library. Workers reuse their copy across tasks."""
    distribute_package(spark)
    return spark.sparkContext.broadcast(value)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    spark = SparkSession.active()
    folder = Folder(spark, scratch_path(spark, "code"))
    filename = f"{_PACKAGE_DIR.name}-modules.zip"
    folder.create(filename, buffer.getvalue())
    context.addPyFile(folder.child(filename))


class WorkerCache(Generic[Key, Value]):
    """Two-generation cache for short keys, with about ``generation_size`` entries per generation.

    When the young generation is full it replaces the old one, so frequently used keys avoid
    eviction and the cache adapts to vocabulary drift in the corpus.
    """

    def __init__(self, generation_size: int) -> None:
        self._generation = generation_size
        self._young: dict[Key, Value] = {}
        self._old: dict[Key, Value] = {}

    def __len__(self) -> int:
        return len(self._young) + len(self._old)

    def values(
        self, keys: list[Key], compute: Callable[[list[Key]], Iterable[Value]]
    ) -> list[Value]:
        """Return the value for each key, calling ``compute`` once with all cache misses."""
        if len(self._young) >= self._generation:
            self._old, self._young = self._young, {}
        values = list(map(self._young.get, keys))
        miss_indices = [i for i, value in enumerate(values) if value is None]
        resolved = {keys[i]: self._old.get(keys[i]) for i in miss_indices}
        missing_keys = [key for key, value in resolved.items() if value is None]
        resolved.update(zip(missing_keys, compute(missing_keys), strict=True))
        for i in miss_indices:
            key = keys[i]
            values[i] = resolved[key]
            if len(key) <= _MAX_CACHE_KEY_LENGTH:
                self._young[key] = values[i]
        return values
