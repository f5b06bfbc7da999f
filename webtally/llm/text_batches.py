"""Helpers for operators that read text in Arrow batches inside Spark tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text bytes turned into work arrays at a time; one longer text is taken alone.
BLOCK_BYTES = 2 << 20


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, end to end, and the n + 1 offsets between them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def whole_column(table: pa.Table, name: str) -> pa.Array:
    """A text column of a collected table as one array."""
    return pa.concat_arrays([pa.array([], pa.large_string()), *table.column(name).cast(pa.large_string()).chunks])


def array_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into runs with about `max_bytes` of text each; an empty array gives itself."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while True:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop
        if start >= len(texts):
            return


def text_blocks(batches, column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of whole rows with about `max_bytes` of text each."""
    for batch in batches:
        start = 0
        for part in array_blocks(batch.column(column), max_bytes) if batch.num_rows else ():
            yield batch.slice(start, len(part))
            start += len(part)


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from.

    The fold is crc32 of the id's decimal text, modulo `folds`; a null id is not held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, under the names the operators use; other columns are not read."""
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
