"""Token ids of texts from a byte-pair vocabulary file."""

from __future__ import annotations

import base64
import re
from functools import cached_property

import numpy as np
import tiktoken

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitter looks ahead after white space and runs out of stack on runs of about a million characters.
LONG_RUN = 10_000
_LONG_RUNS = re.compile(f"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{{{LONG_RUN},}}")


def read_vocabulary(path: str) -> bytes:
    """The rank file at ``path``, to be handed to the tasks, which may not see that path."""
    with open(path, "rb") as f:
        return f.read()


class Encoder:
    """Encodes whole texts as little-endian 16-bit ids."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines())}
        if max(self.ranks.values()) >= 0xFFFF:
            raise ValueError("the vocabulary needs more than 16 bits")
        self.end = max(self.ranks.values()) + 1
        self.bpe = self._encoding(PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def white_space(self) -> tiktoken.Encoding:
        return self._encoding(r"\s+")

    def encode(self, text: str) -> bytes:
        ids, at = [], 0
        if len(text) >= LONG_RUN:
            for run in _LONG_RUNS.finditer(text):
                # The last character of a run goes with the word after it.
                end = run.end() - (run.end() < len(text))
                ids += self.bpe.encode_ordinary(text[at:run.start()])
                ids += self.white_space.encode_ordinary(text[run.start():end])
                at = end
        return np.array(ids + self.bpe.encode_ordinary(text[at:]), "<u2").tobytes()
