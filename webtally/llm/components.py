"""Connected components of a graph too large for one machine, by joins alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.sources.workspace import write_parquet


def _checksum(pairs: DataFrame) -> tuple:
    """Number of pairs and sum of their hashes, which tell whether a round changed anything."""
    return pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node (`root`) reachable from each `node` of undirected `edges` (columns `a` and `b`).

    Each round links every node's larger neighbours to its smallest neighbour, then every node's
    smaller neighbours likewise, so that components turn into stars in a few rounds, whatever their
    size or a node's number of neighbours. Rounds are written under `folder` (new). Roots have a row too;
    nodes without edges have none.
    """
    found = write_parquet(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/0"
    )
    state, rounds = _checksum(found), 0
    while True:
        both = found.union(found.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        rounds += 1
        found = write_parquet(small.union(least.select("a", "m")).distinct(), f"{folder}/{rounds}")
        now = _checksum(found)
        if now == state:
            break
        state = now
    return found.toDF("node", "root").union(found.select("b", "b").distinct())
