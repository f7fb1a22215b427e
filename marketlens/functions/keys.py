"""Keys by which rows of larger tables are chosen."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many ids take about 150 MB in each executor.
BROADCAST_KEYS = 1_000_000


@contextmanager
def computed_keys(keys: DataFrame) -> Iterator[DataFrame]:
    """``keys``, computed once for all joins inside the ``with`` block and dropped after it.

    Up to ``BROADCAST_KEYS`` of them are broadcast, so that the tables joined with them aren't shuffled.
    """
    kept = keys.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield F.broadcast(kept) if kept.count() <= BROADCAST_KEYS else kept
    finally:
        kept.unpersist()
