"""SentencePiece token ids of texts, and texts of token ids, for byte-pair (merge) models.

Merging builds tokens from single characters by always joining the best-scored pair.  Its result is the
only row of pieces in which every two neighbours would come out the same if they were merged on their
own.  So the encoder looks for that row directly: from each position it takes the longest piece that an
Aho-Corasick automaton found there, then shorter ones, and keeps the first that agrees with the piece
before it.  Where none does, it goes back one piece and marks the position, so that no position fails
twice and the time stays in proportion to the text, however long a run without spaces is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# Letters as Python's patterns know them, without the raised digits and fractions of Latin-1.
LETTER = r"[^\W\d_²³¹¼½¾]"
# Remembered words and pairs of pieces; longer words are encoded anew each time.
REMEMBERED = 1 << 19
WORD = 40


class PieceEncoder:
    """Encodes texts as a SentencePiece merge model does, from the content of its model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.library.get_piece_size())
        special = [i for i in ids if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)]
        raw = {self.library.id_to_piece(i): i for i in ids if self.library.is_byte(i)}
        if len(raw) != 256:
            raise ValueError("the model has no byte pieces for unknown characters")
        pieces = {self.library.id_to_piece(i): i for i in set(ids) - set(special) - set(raw.values())}
        self.scores = {piece: self.library.get_score(i) for piece, i in pieces.items()}
        self.ids = {piece: i.to_bytes(4, "little") for piece, i in pieces.items()}
        self.bytes = [raw[f"<0x{b:02X}>"].to_bytes(4, "little") for b in range(256)]
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # Most models have no piece that goes on after a letter with anything else, or from another character to a
        # space.  Texts are then cut there into short words, and at ASCII characters that no piece has.
        known = set("".join(self.ids))
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in known)
        across = re.compile(f"{LETTER}(?!{LETTER}).|[^{SPACE}]{SPACE}", re.DOTALL)
        self.words = re.compile("(?s:.+)" if any(map(across.search, self.ids)) else
                                (f"[{alone}]|" if alone else "") + f"{SPACE}*(?:(?!{LETTER})[^{SPACE}{alone}])*{LETTER}*")
        self.fits = lru_cache(REMEMBERED)(self._fits)
        self.shorter = lru_cache(REMEMBERED)(self._shorter)
        self.word = lru_cache(REMEMBERED)(self._word)

    def merge(self, text: str) -> list[str]:
        """The pieces of a short text by merging; of equal scores the leftmost pair goes first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            at = scores.index(max(scores))
            if scores[at] == -np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, before: str, piece: str) -> bool:
        """Whether the two stay apart, and whole, when their characters are merged again."""
        return self.merge(before + piece) == ([before, piece] if before else [piece])

    def _shorter(self, piece: str) -> str:
        """The next shorter piece that ``piece`` begins with; one character always counts as a piece."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), "")

    def pieces(self, text: str) -> list[str]:
        """The pieces of a normalised text."""
        fits, shorter, size = self.fits, self.shorter, len(text)
        longest = list(range(1, size + 1))
        for last, length in self.automaton.iter(text):
            longest[last + 1 - length] = last + 1  # ends only grow, so the longest match stays
        longest.append(size)
        failed = bytearray(size // 8 + 1)
        parts, at, before, piece = [], 0, "", text[:longest[0]]
        while at < size:
            while piece:
                if fits(before, piece):
                    end = at + len(piece)
                    if not failed[end >> 3] >> (end & 7) & 1:
                        break
                piece = shorter(piece)
            if piece:
                parts.append(piece)
                at, before, piece = end, piece, text[end:longest[end]]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at, piece = at - len(parts.pop()), shorter(before)
                before = parts[-1] if parts else ""
        return parts

    def _word(self, text: str) -> bytes:
        return b"".join([self.ids.get(p) or b"".join(self.bytes[b] for b in p.encode()) for p in self.pieces(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers, without begin and end ids."""
        return b"".join([self.word(w) if len(w) <= WORD else self._word(w)
                         for w in self.words.findall(self.library.normalize(text))])


def read_model(path: str) -> bytes:
    """The model file at ``path``, to be handed to the tasks, which may not see that path."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes, ends: bool = True) -> DataFrame:
    """(doc_id, ids) for every row of ``docs`` (doc_id, text), other columns ignored.

    ``ids`` are little-endian unsigned 32-bit integers in a row, between the model's begin and end ids if
    ``ends``.  A null text counts as empty.  Repeated rows and null ids keep their rows.  Bytes that are no
    UTF-8 count as U+FFFD.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        begin, end = (i.to_bytes(4, "little") if ends else b"" for i in (encoder.library.bos_id(), encoder.library.eos_id()))
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            ids = [begin + encoder.encode((t.as_py() or b"").decode("utf-8", "replace")) + end for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, text) for rows as ``encode_texts`` returns them; null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [None if not i.is_valid else library.decode(np.frombuffer(i.as_buffer(), "<u4").tolist()) if len(i.as_buffer()) else ""
                     for i in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
