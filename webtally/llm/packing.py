"""Packing tokenized documents into sequences of fixed length, as few as possible.

Documents are cut into pieces where they exceed a sequence. The pieces' lengths are whole numbers of
bounded size, so a count per length describes any number of pieces: bin completion plans fillings on
these counts, and each piece finds its place in the plan by its number among the pieces of its length.
Pieces are numbered by counting per task, so no task sees more than its own part.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.bin_completion import Filling, pack_counts
from webtally.llm.text_batches import id_and_text
from webtally.llm.vocabulary import TextEncoder
from webtally.sources.workspace import run_folder, write_parquet

#: Tokens per sequence.
SEQUENCE_TOKENS = 2048
#: The id written after each document.
END_OF_DOCUMENT = 0


def cut_documents(texts: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of tokenized documents: doc_id, piece, start, length, ids_crc32; and the piece's number.

    A document is its ids and an end mark. One longer than `capacity` is cut into full pieces, of which
    only the first may be shorter. `part` and `number` count pieces of equal length within a task.
    """

    def cut(batches):
        encoder, part = TextEncoder(ranks), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = []
                block = batch.slice(at, 512)
                for row, text in enumerate(block.column("text").to_pylist()):
                    ids = np.append(encoder.encode(text), END_OF_DOCUMENT).astype("<u4")
                    start, piece = 0, 0
                    while start < len(ids):
                        length = (len(ids) - start - 1) % capacity + 1
                        rows.append((row, piece, start, length, zlib.crc32(ids[start : start + length]), seen[length]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                columns = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:]),
                     pa.array(np.full(len(rows), part, np.int32))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "number", "part"],
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint, number bigint, part int"
    return texts.mapInArrow(cut, schema)


class Places:
    """Where the n-th piece of each length goes, by binary search in the planned fillings."""

    def __init__(self, fillings: list[Filling]):
        taken: dict[int, int] = {}
        rows, sequence = [], 0
        for filling in fillings:
            offset = 0
            for size in dict.fromkeys(filling.sizes):
                each = filling.sizes.count(size)
                rows.append((size, taken.get(size, 0), each, sequence, offset))
                taken[size] = taken.get(size, 0) + each * filling.bins
                offset += each * size
            sequence += filling.bins
        rows.sort()
        self.size, self.first, self.each, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 5).T
        self.begin = np.searchsorted(self.size, np.arange(self.size.max(initial=0) + 2))

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces, each given by its length and its number in that length."""
        at = np.empty(len(length), np.int64)
        for size in np.unique(length):
            low, high = self.begin[size], self.begin[size + 1]
            own = length == size
            at[own] = low + np.searchsorted(self.first[low:high], number[own], "right") - 1
        count = number - self.first[at]
        return self.sequence[at] + count // self.each[at], self.offset[at] + count % self.each[at] * length


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Pieces of a sequence follow each other without gaps from offset 0. A null text counts as empty and
    holds only the end mark. Repeated rows are packed each for itself; other columns of `docs` are ignored.
    """
    folder = run_folder(docs.sparkSession, "packing")
    pieces = write_parquet(cut_documents(id_and_text(docs, id_col, text_col), ranks, capacity), f"{folder}/pieces")
    each_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in each_part.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    places = Places(pack_counts(counts, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        found = places.find(length.to_numpy(), number.to_numpy())
        return pa.StructArray.from_arrays([pa.array(x) for x in found], names=["sequence_id", "offset"])

    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = each_part.select("part", "length", F.coalesce(earlier, F.lit(0)).alias("before"))
    return pieces.join(offsets, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", place("length", F.col("before") + F.col("number")).alias("place")
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
