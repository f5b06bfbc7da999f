"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is cut into pre-tokens by the vocabulary's split pattern. A minimal perfect hash finds the
pre-tokens that are tokens themselves. The others start as a linked list of bytes, and a heap yields
the adjacent pair of lowest rank to merge next, so that even a very long pre-token takes n log n steps.
"""

from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.llm.text_batches import id_and_text
from webtally.llm.vocabulary import SPLIT_PATTERN

#: Pre-tokens whose ids a task keeps; when there are more, it starts afresh.
KEPT_PIECES = 600_000
#: Bytes of the longest pre-token kept; longer ones hardly occur twice.
KEPT_BYTES = 64
#: Results of the perfect hash that a task keeps, since pre-tokens share most of their parts.
KEPT_PAIRS = 1 << 16


class PerfectHash:
    """Minimal perfect hash from tokens to ranks: as many slots as tokens, and one probe for a lookup.

    Tokens fall into small groups by their hash. Each group, largest first, has a displacement that
    sends all its tokens to free slots; a group of one names its slot directly (as a negative number).
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size, self.groups = len(ranks), len(ranks) // 2 + 1
        groups: dict[int, list] = {}
        for token in ranks:
            groups.setdefault(self.hash(token) % self.groups, []).append(token)
        self.displace = [0] * self.groups
        self.tokens: list[bytes | None] = [None] * self.size
        order = sorted(groups, key=lambda g: (-len(groups[g]), g))
        for group in order:
            hashes = [self.hash(token) for token in groups[group]]
            if len(hashes) == 1:
                break
            shift = 0
            while True:
                slots = [(h ^ shift) % self.size for h in hashes]
                if len(set(slots)) == len(slots) and all(self.tokens[s] is None for s in slots):
                    break
                shift = (shift + 0x9E3779B97F4A7C15) & (2**63 - 1)
            self.displace[group] = shift
            for slot, token in zip(slots, groups[group], strict=True):
                self.tokens[slot] = token
        free = (slot for slot, token in enumerate(self.tokens) if token is None)
        for group in order:
            if len(groups[group]) == 1:
                slot = next(free)
                self.displace[group] = ~slot
                self.tokens[slot] = groups[group][0]
        self.ranks = [ranks[token] for token in self.tokens]

    hash = staticmethod(xxhash.xxh3_64_intdigest)

    def get(self, token: bytes) -> int | None:
        """The token's rank, or None if it is not in the vocabulary."""
        h = self.hash(token)
        shift = self.displace[h % self.groups]
        slot = ~shift if shift < 0 else (h ^ shift) % self.size
        return self.ranks[slot] if self.tokens[slot] == token else None


class Encoder(dict):
    """Encodes and decodes texts; as a mapping, holds the ids of pre-tokens met lately."""

    def __init__(self, lookup: PerfectHash):
        super().__init__()
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.rank = lru_cache(KEPT_PAIRS)(lookup.get)
        self.texts = [b""] * (max(lookup.ranks, default=-1) + 1)
        for token, rank in zip(lookup.tokens, lookup.ranks, strict=True):
            self.texts[rank] = token

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        data = piece.encode()
        rank = self.rank(data)
        ids = array("I", self.merge(data) if rank is None else [rank]).tobytes()
        if len(data) <= KEPT_BYTES:
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Ids of a pre-token that is no token itself."""
        get, n = self.rank, len(data)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = after[start]
            # Skip pairs of which a part has been merged since.
            if middle <= start or middle >= end or after[middle] != end:
                continue
            after[start], after[middle] = end, -1
            if end < n:
                before[end] = start
                if (rank := get(data[start : after[end]])) is not None:
                    heappush(heap, (rank, start, after[end]))
            if (left := before[start]) >= 0 and (rank := get(data[left:end])) is not None:
                heappush(heap, (rank, left, end))
        out, start = [], 0
        while start < n:
            out.append(get(data[start : after[start]]))
            start = after[start]
        return out

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id and ids, the whole text as one binary of unsigned 32-bit ids.

    Null texts count as empty. `ranks` must hold all single bytes. Other columns of `docs` are ignored.
    """
    texts, lookup = id_and_text(docs, id_col, text_col), PerfectHash(ranks)

    def encode(batches):
        encoder = Encoder(lookup)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [encoder.encode(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of `encode_documents` with the decoded bytes as a further column `decoded`."""
    lookup = PerfectHash(ranks)

    def decode(batches):
        encoder = Encoder(lookup)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                decoded = [None if ids is None else encoder.decode(ids) for ids in part.column("ids").to_pylist()]
                yield part.append_column("decoded", pa.array(decoded, pa.binary()))

    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {id_type}, ids binary, decoded binary")


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text; doc_id, n_tokens and the SHA-256 of the ids and of the decoded bytes."""
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
