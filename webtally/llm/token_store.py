"""Token ids of a corpus in binary shards that give any document by its key.

Documents follow each other in ascending key order. A shard is one row of a Parquet table: the raw ids of its
documents end to end, and a minimal perfect hash from keys to their places. The hash needs no keys to be
stored with it: each place has a fingerprint, which tells a known key from a strange one. A lookup takes the
same few steps however many documents a shard holds.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.llm.text_batches import id_and_text
from webtally.llm.vocabulary import TextEncoder
from webtally.sources.workspace import write_parquet

#: Ids from which a shard is closed; a longer document makes a longer shard.
SHARD_IDS = 1 << 20
#: The id written after each document.
END_OF_DOCUMENT = 0


def key_hashes(keys: list) -> np.ndarray:
    """Two 64-bit hashes of each key's text, as columns: one finds its slot, one is its fingerprint."""
    texts = [b"\xff" if key is None else str(key).encode() for key in keys]
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, texts)), "<u8").reshape(-1, 2)


class KeyIndex:
    """A minimal perfect hash from keys to document numbers.

    On each level the keys left over are thrown into twice as many cells. Keys alone in their cell stay there; a key's
    slot is the number of taken cells before its own. `first` and `documents` list the documents of each slot,
    because documents may share a key.
    """

    def __init__(self, levels: list[bytes], first: bytes, documents: bytes, fingerprints: bytes):
        self.levels = [np.frombuffer(level, np.uint8).view(bool) for level in levels]
        self.ranks = [np.cumsum(level) - 1 for level in self.levels]
        self.before = np.cumsum([0, *(level.sum() for level in self.levels)])
        self.first, self.documents = np.frombuffer(first, "<u4"), np.frombuffer(documents, "<u4")
        self.fingerprints = np.frombuffer(fingerprints, "<u8")

    @staticmethod
    def cells(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (hashes ^ np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(17)) % np.uint64(size)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's slot; any slot or -1 for a strange one."""
        found, left = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for level, taken in enumerate(self.levels):
            cells = self.cells(hashes[left], level, len(taken))
            here = taken[cells]
            found[left[here]] = self.before[level] + self.ranks[level][cells[here]]
            left = left[~here]
        return found

    @classmethod
    def build(cls, keys: list) -> tuple[list[bytes], bytes, bytes, bytes]:
        """The parts of an index of `keys`, where the n-th key names document n."""
        hashes = key_hashes(keys)
        left, levels = np.unique(hashes[:, 0]), []
        while len(left):
            cells = cls.cells(left, len(levels), 2 * len(left))
            taken = np.bincount(cells.astype(np.int64), minlength=2 * len(left)) == 1
            levels.append(taken.tobytes())
            left = left[~taken[cells]]
        slots = cls(levels, b"", b"", b"").slots(hashes[:, 0])
        documents = np.argsort(slots, kind="stable")
        first = np.searchsorted(slots[documents], np.arange(slots.max(initial=-1) + 2))
        return levels, first.astype("<u4").tobytes(), documents.astype("<u4").tobytes(), hashes[documents, 1].tobytes()

    def find(self, keys: list) -> list[np.ndarray]:
        """The numbers of the documents that have each key."""
        hashes, found = key_hashes(keys), []
        for slot, fingerprint in zip(self.slots(hashes[:, 0]), hashes[:, 1], strict=True):
            places = slice(self.first[slot], self.first[slot + 1]) if slot >= 0 else slice(0)
            found.append(self.documents[places][self.fingerprints[places] == fingerprint])
        return found


def write_token_shards(docs: DataFrame, ranks: dict[bytes, int], folder: str, id_col: str = "doc_id", text_col: str = "text",
                       shard_ids: int = SHARD_IDS) -> DataFrame:
    """Encode whole texts and write their ids as shards to the new `folder`; returns the written table.

    Every document ends with an end mark; a null text counts as empty. Ids take two bytes if the vocabulary
    allows, else four. Null keys come first. Rows with equal keys are kept each, in an order that follows from their texts.
    Other columns of `docs` are ignored. `part` and `shard` give the shards' order.
    """
    texts, width = id_and_text(docs, id_col, text_col), "<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4"
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def encode(batches):
        encoder, part = TextEncoder(ranks), TaskContext.get().partitionId()
        held, keys, size, shard, start = [], [], 0, 0, 0

        def close():
            ends = np.cumsum([len(ids) for ids in held])
            doc_ids = pa.chunked_array(keys).combine_chunks()
            levels, first, documents, fingerprints = KeyIndex.build(doc_ids.to_pylist())
            row = {"part": part, "shard": shard, "start": start, "n_ids": size, "id_bytes": int(width[-1]), "ends": ends.astype("<u4").tobytes(),
                   "levels": levels, "first": first, "documents": documents, "fingerprints": fingerprints, "ids": b"".join(held_ids.tobytes() for held_ids in held)}
            columns = {name: pa.array([value], pa.list_(pa.binary()) if name == "levels" else None) for name, value in row.items()}
            columns["doc_ids"] = pa.ListArray.from_arrays(pa.array([0, len(doc_ids)], pa.int32()), doc_ids)
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(text.as_py()), END_OF_DOCUMENT).astype(width)
                held.append(ids)
                keys.append(batch.column("doc_id").slice(row, 1))
                size += len(ids)
                if size >= shard_ids:
                    yield close()
                    held, keys, size, shard, start = [], [], 0, shard + 1, start + size
        if held:
            yield close()

    schema = (
        "part bigint, shard bigint, start bigint, n_ids bigint, id_bytes bigint, ends binary, levels array<binary>, first binary, "
        f"documents binary, fingerprints binary, ids binary, doc_ids array<{id_type}>"
    )
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    return write_parquet(ordered.mapInArrow(encode, schema), folder)


def read_documents(shards: DataFrame, keys: list | None = None) -> DataFrame:
    """Documents by their keys: doc_id, start (ids of all documents before it) and ids, as unsigned 32-bit integers.

    Without `keys`, every document is looked up by its own key. With them, shards look up those keys only, and
    unknown keys give no row.
    """
    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def look_up(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                index = KeyIndex(*(shard[name].as_py() for name in ("levels", "first", "documents", "fingerprints")))
                doc_ids = shard["doc_ids"].values
                wanted = list(dict.fromkeys(doc_ids.to_pylist() if keys is None else keys))
                found = np.concatenate([np.zeros(0, np.int64), *index.find(wanted)]).astype(np.int64)
                ends = np.append(0, np.frombuffer(shard["ends"].as_py(), "<u4")).astype(np.int64)
                ids = np.frombuffer(shard["ids"].as_buffer(), f"<u{shard['id_bytes'].as_py()}")
                for at in range(0, len(found), 1000):
                    some = found[at : at + 1000]
                    payload = [ids[ends[n] : ends[n + 1]].astype("<u4").tobytes() for n in some]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), shard["part"].as_py())), doc_ids.take(pa.array(some)), pa.array(shard["start"].as_py() + ends[some]), pa.array(payload, pa.binary())],
                        names=["part", "doc_id", "local", "ids"],
                    )

    # One row per part, of which there are as many as tasks that wrote.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    read = shards.mapInArrow(look_up, f"part bigint, doc_id {id_type}, local bigint, ids binary")
    return read.join(F.broadcast(offsets), "part").select("doc_id", (F.col("before") + F.col("local")).alias("start"), "ids")
