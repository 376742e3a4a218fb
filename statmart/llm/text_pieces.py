"""Encode long texts by their pieces between spaces, each distinct piece once.

Byte-level BPE splits a text before it merges, and a split always falls in
front of a single space that a visible character follows. The pieces cut there
can be encoded by themselves, and a text's ids are its pieces' ids in a row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from statmart.llm.word_arrays import text_groups

_ODD_SPACE = re.compile(r" (?=\s|$|[\x1c-\x1f\x85])")


def pieces(text: str) -> list[str]:
    """The text cut in front of single spaces; the space itself is left out of all pieces but the first."""
    parts = text.split(" ")
    if not _ODD_SPACE.search(text):
        return parts
    out = [parts[0]]
    for part in parts[1:]:
        if part and not part[0].isspace():
            out.append(part)
        else:  # this space belongs to the white space around it
            out[-1] += " " + part
    return out


class PieceEncoder:
    """Ids of texts, by a function that encodes a list of strings to their ids as 32-bit bytes.

    At most ``kept`` encoded pieces are remembered; beyond that all are forgotten.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kept: int):
        self.encode, self.kept, self.known = encode, kept, {}

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces that each follow a space."""
        return self.encode([" " + piece for piece in pieces])

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        cut = [pieces(text) for text in texts]
        starts = self.encode([parts[0] for parts in cut])
        new = set().union(*(parts[1:] for parts in cut)).difference(self.known)
        if len(self.known) + len(new) > self.kept:
            self.known, new = {}, set().union(*(parts[1:] for parts in cut))
        new = list(new)
        self.known.update(zip(new, self.encode_pieces(new)))
        ids_of = self.known.__getitem__
        return [np.frombuffer(start + b"".join(map(ids_of, parts[1:])), np.int32)
                for start, parts in zip(starts, cut)]


def encoded(batch: pa.RecordBatch, column: int, encoder: PieceEncoder) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    """(first row, last row, ids of each text) of a batch in groups of bounded size; a null text is an empty one."""
    for group in text_groups(batch.column(column)):
        data, at = group.data.tobytes(), group.offsets
        yield group.first, group.last, encoder([data[a:b].decode() for a, b in zip(at[:-1], at[1:])])
