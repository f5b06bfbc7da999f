"""Byte-level BPE vocabularies in rank files."""

import base64
import os
import re

import numpy as np
import tiktoken

#: Where one token ends and the next may begin: contractions, then letters, digits or other marks with a space before them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: a base64 token and a number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_rank_file() -> str:
    """The English byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """An encoding of the library without special tokens: strings that look like them are ordinary text."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


#: A run of white space too long for the library's matcher, of the characters that its `\s` means.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


class TextEncoder:
    """Ids of whole texts, including those with very long runs of white space.

    The split pattern takes such a run as one pre-token, without its last character if text follows. So the
    run is encoded as a piece of its own and gives the same ids.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.library = library_encoding(ranks)
        self.whole = tiktoken.Encoding("runs", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers; null counts as empty."""
        text, parts, start = text or "", [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.library.encode_to_numpy(text[start : run.start()]), self.whole.encode_to_numpy(text[run.start() : end])]
            start = end
        parts.append(self.library.encode_to_numpy(text[start:]))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]
