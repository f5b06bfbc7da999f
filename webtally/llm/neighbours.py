"""Approximate nearest neighbours by largest inner product, on graphs built by NN-descent.

The vectors are dealt at random into shards. In each shard, every vector gets a short list of its nearest others,
improved in rounds by comparing the members of a list with each other, since a neighbour's neighbours are often
neighbours. Queries search the graph of every shard greedily, and the best vectors of all shards count.
Equal vectors are one entry of the graph and come apart only in the result.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.vector_graph import build_graph, search_graph
from webtally.operators.ranking import top_k_per_group
from webtally.sources.workspace import run_folder, write_parquet

#: Vectors that a query holds on to in a shard, queries searched at once, and vectors kept beyond those wanted until exact scores decide.
BEAM, QUERIES, SPARE = 192, 512, 12

_LISTS = "id bigint, ids array<bigint>, scores array<float>"


def _nearest(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best distinct `ids` of each owner as one row, best first, ties to the smaller id."""
    order = np.lexsort((-scores, ids, owner))
    owner, ids, scores = owner[order], ids[order], scores[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (ids[1:] != ids[:-1]))[: len(owner)]
    owner, ids, scores = owner[new], ids[new], scores[new]
    order = np.lexsort((ids, -scores, owner))
    owner, ids, scores = owner[order], ids[order], scores[order]
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    rank = np.arange(len(owner)) - np.repeat(starts, np.diff(starts, append=len(owner)))
    owner, ids, scores = owner[rank < k], ids[rank < k], scores[rank < k]
    starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[: len(owner)])
    ends = pa.array(np.append(starts, len(owner)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(owner[starts]), pa.ListArray.from_arrays(ends, pa.array(ids)), pa.ListArray.from_arrays(ends, pa.array(scores.astype(np.float32)))],
        names=["id", "ids", "scores"],
    )


def _matrix(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(len(vectors), -1)


def exact_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `exact` (float64 bytes) of the usable vectors: no null, zero or non-finite ones.

    All vectors must have one length. Of different vectors with one id, the one with the smallest bytes counts.
    """

    def pack(batches):
        for batch in batches:
            kept, packed = [], []
            for row, vector in enumerate(batch.column("v").to_pylist()):
                if vector and None not in vector:
                    values = np.array(vector, np.float64) + 0.0  # no negative zeros
                    if np.isfinite(values).all() and values.any():
                        kept.append(row)
                        packed.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(kept, pa.int64())), pa.array(packed, pa.binary())], names=["id", "exact"])

    named = rows.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{vector_col}`").alias("v"))
    return named.where("id IS NOT NULL").mapInArrow(pack, "id bigint, exact binary").groupBy("id").agg(F.min("exact").alias("exact"))


def distinct_vectors(exact: DataFrame) -> DataFrame:
    """Each different vector once, under its smallest id, with `vec`, its float32 bytes."""

    @F.arrow_udf("binary")
    def shorten(values: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(v, np.float64).astype(np.float32).tobytes() for v in values.to_pylist()], pa.binary())

    return exact.groupBy("exact").agg(F.min("id").alias("id")).select("id", "exact", shorten("exact").alias("vec"))


def _merge(lists: DataFrame, k: int) -> DataFrame:
    """One list per id, the best k of all its lists."""

    def merge(batches):
        for batch in batches:
            if batch.num_rows:
                owner = np.repeat(batch.column("id").to_numpy(), batch.column("ids").value_lengths().to_numpy())
                yield _nearest(owner, batch.column("ids").flatten().to_numpy(), batch.column("scores").flatten().to_numpy(), k)

    gathered = lists.groupBy("id").agg(F.flatten(F.collect_list("ids")).alias("ids"), F.flatten(F.collect_list("scores")).alias("scores"))
    return gathered.mapInArrow(merge, _LISTS)


def shard_count(vectors: int) -> int:
    """Shards for so many vectors: their number and their size both grow with the square root."""
    return 1 + isqrt(vectors) // 32


def search(queries: DataFrame, vectors: DataFrame, shards: int, k: int) -> DataFrame:
    """Lists of the best k vectors found for the vectors whose `id` is in `queries`, themselves included."""

    def find(batches):
        ids, parts, lists = [], [], None
        for batch in batches:
            asked = batch.column("asked").to_numpy(zero_copy_only=False)
            here = batch.slice(0, len(asked) - asked.sum())
            if here.num_rows:  # the shard's vectors come first
                ids.append(here.column("id").to_numpy())
                parts.append(_matrix(here.column("vec")))
            for at in range(here.num_rows, batch.num_rows if parts else 0, QUERIES):
                if lists is None:
                    ids, matrix = np.concatenate(ids), np.concatenate(parts)
                    lists = build_graph(matrix)
                some = batch.slice(at, QUERIES)
                found, scores = search_graph(matrix, lists, _matrix(some.column("vec")), max(BEAM, k))
                found, scores = ids[found[:, :k]], scores[:, :k]
                yield _nearest(np.repeat(some.column("id").to_numpy(), found.shape[1]), found.ravel(), scores.ravel(), k)

    dealt = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asked"), "id", "vec")
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    asked = vectors.join(queries, "id", "left_semi").select(everywhere, F.lit(True).alias("asked"), "id", "vec")
    placed = dealt.union(asked).repartitionById(shards, F.col("shard")).sortWithinPartitions("asked")
    return _merge(placed.select("asked", "id", "vec").mapInArrow(find, _LISTS), k)


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k nearest other vectors found for each row of `rows` whose id is in `queries` (column `id`).

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision; ties go to
    the smaller id. Vectors that are null, zero, or hold null or non-finite values take no part. A repeated
    id counts once; if its vectors differ, the one with the smallest bytes does. Other columns of `rows` are ignored.
    """
    folder = run_folder(rows.sparkSession, "neighbours")
    exact = write_parquet(exact_vectors(rows, id_col, vector_col), f"{folder}/exact")
    entries = write_parquet(distinct_vectors(exact), f"{folder}/entries")
    vectors = entries.select("id", "vec")
    asked = exact.join(queries.select("id").distinct(), "id", "left_semi").withColumnRenamed("id", "query_id")
    asked = write_parquet(asked.join(entries.select("exact", "id"), "exact").select("query_id", "id"), f"{folder}/queries")
    wanted = asked.select("id").distinct()
    found = write_parquet(search(wanted, vectors, shard_count(vectors.count()), k + 1 + SPARE), f"{folder}/found")
    pairs = found.select("id", F.explode("ids").alias("other")).where("id != other").union(wanted.select("id", F.col("id").alias("other")))

    @F.arrow_udf("double")
    def inner(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.float64).reshape(len(v), -1) for v in (a, b))
        return pa.array(np.einsum("ij,ij->i", x, y))

    known = entries.select("id", "exact")
    scored = pairs.join(known.toDF("other", "y"), "other").join(known.toDF("id", "x"), "id").select("id", "other", inner("x", "y").alias("score"))
    # Of equal vectors, a query needs the k smallest ids and perhaps its own.
    copies = top_k_per_group(exact, ["exact"], [F.asc("id")], k + 1).select(F.col("id").alias("vec_id"), "exact")
    copies = copies.join(known.toDF("other", "exact"), "exact").select("other", "vec_id")
    one = F.struct((-F.col("score")).alias("s"), "vec_id")
    best = scored.join(copies, "other").groupBy("id").agg(F.slice(F.sort_array(F.collect_list(one)), 1, k + 1).alias("best"))
    others = asked.join(best, "id").select("query_id", F.filter("best", lambda near: near["vec_id"] != F.col("query_id")).alias("best"))
    ranked = others.select("query_id", F.posexplode(F.slice("best", 1, k)).alias("at", "one"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "one.vec_id", (-F.col("one.s")).alias("score"))
