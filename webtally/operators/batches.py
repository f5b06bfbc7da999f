"""Combining results computed or stored in separate batches."""

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates (no shuffle)."""
    if not frames:
        raise ValueError("union_batches needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), frames)
