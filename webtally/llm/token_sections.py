"""Token counts per section of a document, from one encoding of the whole document.

Each token covers a span of the text, found from the tokens' byte lengths. The spans are joined with
the sections' spans, and a token that crosses a boundary is allocated by an explicit rule.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from webtally.llm.text_batches import id_and_text
from webtally.llm.vocabulary import TextEncoder

#: `first`: a token belongs to the section of its first byte; `most`: to the section with most of its
#: bytes, the earlier one at a tie; `share`: to each section in proportion to its bytes.
RULES = ("first", "most", "share")


def line_sections(text: bytes) -> np.ndarray:
    """Start of each line in bytes; a line feed belongs to the line it ends."""
    feeds = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return np.append(0, feeds)


def allocate(token_ends: np.ndarray, section_starts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section. Sections follow each other from byte 0; the last one ends with the text."""
    starts = np.append(0, token_ends[:-1]) if len(token_ends) else token_ends
    first = np.searchsorted(section_starts, starts, "right") - 1
    counts = np.bincount(first, minlength=len(section_starts)).astype(np.float64)
    if rule == "first":
        return counts
    last = np.searchsorted(section_starts, token_ends, "left") - 1
    bounds = np.append(section_starts, token_ends[-1] if len(token_ends) else 0)
    for token in np.flatnonzero(last > first):
        sections = np.arange(first[token], last[token] + 1)
        begin, end = starts[token], token_ends[token]
        covered = np.minimum(bounds[sections + 1], end) - np.maximum(bounds[sections], begin)
        counts[first[token]] -= 1
        if rule == "most":
            counts[sections[covered.argmax()]] += 1
        else:
            counts[sections] += covered / (end - begin)
    return counts


def count_section_tokens(docs: DataFrame, ranks: dict[bytes, int], rule: str = "most", sections=line_sections,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per section of each row of `docs`: doc_id, section (from 0), start_byte, n_bytes and n_tokens.

    `sections` gives the byte offsets at which a text's sections start, the first being 0. The counts of
    a document add up to its number of tokens. A null text counts as empty: one section without tokens.
    Repeated rows are counted each for itself; other columns of `docs` are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    texts = id_and_text(docs, id_col, text_col)

    def count(batches):
        encoder = TextEncoder(ranks)
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                block, rows, parts = batch.slice(at, 256), [], []
                for text in block.column("text").to_pylist():
                    data = (text or "").encode()
                    starts = np.asarray(sections(data), np.int64)
                    ends = np.cumsum(lengths[encoder.encode(text)])
                    parts.append((np.arange(len(starts)), starts, np.diff(starts, append=len(data)), allocate(ends, starts, rule)))
                    rows.append(len(starts))
                section, start, size, tokens = (np.concatenate(column) for column in zip(*parts, strict=True))
                owner = pa.array(np.repeat(np.arange(len(rows)), rows))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id").take(owner), pa.array(section.astype(np.int32)), pa.array(start), pa.array(size), pa.array(tokens)],
                    names=["doc_id", "section", "start_byte", "n_bytes", "n_tokens"],
                )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, section int, start_byte bigint, n_bytes bigint, n_tokens double")
