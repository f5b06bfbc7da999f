"""Whitening of embeddings by shifted CholeskyQR.

Entries become whole numbers, so that means and deviations are exact. The centred vectors A are brought to
orthonormal columns in passes: each sums the Gram matrix over all tasks, factors it on the Spark driver, and the
next solves every row against the triangular factors so far. The product R of the factors holds the shape of A,
and its singular vectors are the components. No pass moves more than a matrix per task.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.sources.workspace import run_folder, write_parquet

#: Entries become floor(SCALE * entry) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries from this size on are left out with their vectors: whole numbers would not hold them.
LARGEST = 2.0**40
COMPONENTS = 16

_OUTPUT = "component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """`id` and `x`, the vector's entries as whole numbers (64-bit, end to end), of all usable vectors."""

    def convert(batches):
        for batch in batches:
            rows = batch.filter(pc.greater(pc.fill_null(pc.list_value_length(batch.column("v")), 0), 0))
            lengths = pc.list_value_length(rows.column("v")).to_numpy().astype(np.int64)
            entries = rows.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null becomes NaN
            fits = np.abs(entries) < LARGEST
            usable = np.bincount(np.repeat(np.arange(len(lengths)), lengths), ~fits, len(lengths)) == 0
            x = np.floor(SCALE * entries[np.repeat(usable, lengths)]).astype("<i8") + OFFSET
            ends = np.append(0, np.cumsum(8 * lengths[usable])).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(x.tobytes())])
            yield pa.RecordBatch.from_arrays([rows.column("id").filter(pa.array(usable)), packed], names=["id", "x"])

    named = rows.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("v"))
    return named.mapInArrow(convert, f"id {named.schema['id'].dataType.simpleString()}, x binary")


def _blocks(batches, size: int):
    """The record batches cut into blocks of rows, each with its vectors as a matrix."""
    for batch in batches:
        for at in range(0, batch.num_rows, 2000):
            block = batch.slice(at, 2000)
            yield block, np.frombuffer(b"".join(block.column("x").to_pylist()), "<i8").reshape(-1, size)


def _total(vectors: DataFrame, size: int, measure, kind: str = "double") -> np.ndarray:
    """The sum of `measure(matrix)`, a flat array of fixed length, over all blocks of vectors."""

    def partial(batches):
        total = 0
        for _, matrix in _blocks(batches, size):
            total = total + measure(matrix)
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(partial, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(map(tuple, cells.collect()))])


def solve_rows(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Q with Q @ upper = rows, for an upper triangular matrix, column by column."""
    solved = np.empty_like(rows)
    for j in range(upper.shape[1]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ upper[:j, j]) / upper[j, j]
    return solved


class Centre:
    """The exact mean S/n of whole vectors, as whole parts and rests."""

    def __init__(self, sums: list[int], n: int):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact sum over dimensions of (n*x - S)^2."""
        near = x - self.whole
        bound = self.n * (int(np.abs(near).max(initial=0)) + 1)
        if x.shape[1] * bound**2 < 2**63:
            return pa.array(((self.n * near - self.rest) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        exact = ((self.n * near.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return pa.array([Decimal(int(v)) for v in exact], pa.decimal128(38, 0))


def triangular_factors(fit: DataFrame, centre: Centre) -> tuple[list[np.ndarray], np.ndarray]:
    """Upper triangular factors that make the centred vectors orthonormal one after the other, and the first Gram matrix.

    A shift keeps the Cholesky factorization possible for nearly dependent columns. Passes end once all
    directions in which the vectors vary have length one.
    """
    size = len(centre.whole)
    factors: list[np.ndarray] = []
    first, eps = None, np.finfo(float).eps
    while True:
        def gram(x, known=tuple(factors)):
            rows = centre.centred(x)
            for upper in known:
                rows = solve_rows(rows, upper)
            return (rows.T @ rows).ravel()

        matrix = _total(fit, size, gram).reshape(size, size)
        first = matrix if first is None else first
        lengths = np.linalg.eigvalsh(matrix)
        shift = 11 * (centre.n * size + size * (size + 1)) * eps * lengths[-1]
        dependent = not factors or lengths[0] <= shift
        varying = lengths[lengths > 100 * size * eps]
        if factors and (varying > 1 - 1e-12 * size - 2 * shift * dependent).all() or lengths[-1] <= 0:
            return factors, first
        factors.append(np.linalg.cholesky(matrix + shift * dependent * np.eye(size)).T)


def whiten(rows: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: the vector's whitened coordinate, and figures of the fit.

    The fit counts each distinct whole-number vector x once; n is their number. Components are numbered from 1 by falling
    variance. `deviation` is the exact squared distance of n*x from the vectors' sum, `explained` the component's share of all
    variance, and `identity_error` how far the covariance of the whitened coordinates is from the identity.

    Vectors take no part if they are null or empty, or hold null, non-finite or huge entries (2^40 or more). If lengths differ,
    the most frequent one counts (the longest at a tie). Directions without variance are no components, so equal vectors
    alone give no rows. Ids may be missing or repeated; each row stands for itself. Other columns are ignored.
    """
    folder = run_folder(rows.sparkSession, "whitening")
    vectors = whole_vectors(rows, id_col, vector_col)
    distinct = write_parquet(vectors.select("x").distinct(), f"{folder}/distinct")
    schema = f"{id_col} {vectors.schema['id'].dataType.simpleString()}, {_OUTPUT}"
    common = distinct.groupBy(F.octet_length("x").alias("bytes")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), F.desc("bytes")).first()
    if common is None:
        return rows.sparkSession.createDataFrame([], schema)
    size, n, same = common.bytes // 8, common.n, F.octet_length("x") == common.bytes
    fit = distinct.where(same)
    offsets = _total(fit, size, lambda x: (x - OFFSET).sum(axis=0), "bigint")
    centre = Centre([int(s) + n * OFFSET for s in offsets], n)

    factors, gram = triangular_factors(fit, centre)
    combined = np.eye(size)
    for upper in factors:
        combined = upper @ combined
    _, lengths, directions = np.linalg.svd(combined)
    varies = np.einsum("ij,jk,ik->i", directions, gram, directions) > 1e-13 * size * np.trace(gram)
    variances = np.where(varies, lengths**2 / n, 0)
    kept = np.flatnonzero(varies)[:components]
    projection = directions[kept].T / np.sqrt(variances[kept])
    covariance = _total(fit, size, lambda x: ((y := centre.centred(x) @ projection).T @ y).ravel() / n) if len(kept) else np.zeros(0)
    error = float(np.abs(covariance.reshape(len(kept), -1) - np.eye(len(kept))).max(initial=0)) if len(kept) else 0.0
    explained = variances[kept] / variances.sum() if len(kept) else variances[kept]

    def project(batches):
        for block, x in _blocks(batches, size):
            count = len(x) * len(kept)
            each = pa.array(np.repeat(np.arange(len(x)), len(kept)))
            yield pa.RecordBatch.from_arrays(
                [block.column("id").take(each), pa.array(np.tile(np.arange(1, len(kept) + 1, dtype=np.int32), len(x))), pa.array(np.full(count, n)),
                 centre.deviations(x).take(each), pa.array((centre.centred(x) @ projection).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(count, error))],
                names=[id_col, *(field.split()[0] for field in _OUTPUT.split(", "))],
            )

    return vectors.where(same).mapInArrow(project, schema)
