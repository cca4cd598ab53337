"""Fast, exact token ids for whole columns of text.

The byte-level tokenizer first splits a text by one fixed pattern and never merges across
those splits. Texts are cut at places where it surely splits, so their ids are those of the
pieces one after the other. A corpus has far fewer distinct pieces than pieces: each is
encoded by the tokenizers library once and looked up afterwards.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brume.llm.text_arrays import utf8

_SIGN = np.zeros(256, dtype=bool)
_SIGN[[c for c in range(0x21, 0x7F) if not chr(c).isalnum()]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[c for c in range(0x80) if chr(c).isalpha()]] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[0x21:0x7F] = True
# First bytes of two-byte characters that are no white space.
_OPENS_WORD = _VISIBLE.copy()
_OPENS_WORD[0xC3:0xE0] = True

_KEPT_PIECES = 1_000_000
"""Pieces that a process remembers: about 75 MB."""
_ENCODED_AT_ONCE = 10_000
"""New pieces that go to the tokenizer together; each takes about a kilobyte there."""
_encoders: dict[str, "TextEncoder"] = {}


def encoder(tokenizer_file: str) -> "TextEncoder":
    """The process's encoder for this file; its known pieces serve all tasks that run here."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = TextEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def cuts(raw: np.ndarray) -> np.ndarray:
    """Marks positions in UTF-8 bytes where the tokenizer splits whatever stands around them.

    In front of a blank that a visible character follows, of a sign after a letter, and of
    a visible character after a lone line break. Rarer places are left uncut.
    """
    sure = np.zeros(len(raw), dtype=bool)
    if len(raw) < 3:
        return sure
    sure[1:-1] = (raw[1:-1] == 0x20) & _OPENS_WORD[raw[2:]]
    accented = (raw[:-2] == 0xC3) & (raw[1:-1] != 0x97) & (raw[1:-1] != 0xB7)
    sure[2:] |= _SIGN[raw[2:]] & (_LETTER[raw[1:-1]] | accented)
    sure[2:] |= _VISIBLE[raw[2:]] & (raw[1:-1] == 0x0A) & _VISIBLE[raw[:-2]]
    return sure


class TextEncoder:
    """Encodes texts without adding special tokens and ends each with one id."""

    def __init__(self, tokenizer_file: str, end_id: int = 0):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already fills the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id = end_id
        # Control tokens written out in a text become their one id, so they must stay in one piece.
        controls = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.controls = re.compile(b"|".join(re.escape(c.encode()) for c in controls)) if controls else None
        self._forget()

    def _forget(self) -> None:
        self.pieces = pa.array([], pa.large_string())
        self.ids, self.bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """Places of distinct pieces among the known ones. New ones are encoded and kept.

        Beyond a fixed number, all older pieces are forgotten.
        """
        if len(self.pieces) > _KEPT_PIECES:
            self._forget()
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        at = pc.fill_null(at, -1).to_numpy().astype(np.int64)
        if len(new):
            sizes, flat = [], []
            for start in range(0, len(new), _ENCODED_AT_ONCE):
                some = new.slice(start, _ENCODED_AT_ONCE).to_pylist()
                found = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
                sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
                flat.append(np.fromiter(chain.from_iterable(found), np.uint32, int(sizes[-1].sum())))
            sizes, flat = np.concatenate(sizes), np.concatenate(flat)
            at[at < 0] = len(self.pieces) + np.arange(len(new))
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.ids = np.append(self.ids, flat)
            self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back as unsigned 32-bit integers, and each text's offsets; null is empty."""
        raw, bounds = utf8(texts)
        marks = np.append(cuts(raw), False)
        for found in self.controls.finditer(raw) if self.controls else ():
            marks[found.start() + 1 : found.end()] = False
        marks[bounds] = True
        starts = np.flatnonzero(marks)
        data = pa.py_buffer(raw)
        pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), data).dictionary_encode()
        at = self._find(pieces.dictionary)[pieces.indices.to_numpy()]
        sizes = self.bounds[at + 1] - self.bounds[at]
        ends = np.cumsum(sizes)
        # Leave a place for the id that ends each text.
        text_ends = np.append(0, ends)[np.searchsorted(starts, bounds[1:])] + np.arange(1, len(texts) + 1)
        ids = np.full(int(ends[-1] if len(ends) else 0) + len(texts), self.end_id, dtype=np.uint32)
        place = np.ones(len(ids), dtype=bool)
        place[text_ends - 1] = False
        total = int(ends[-1]) if len(ends) else 0
        ids[place] = self.ids[np.arange(total) + np.repeat(self.bounds[at] - ends + sizes, sizes)]
        return ids, np.append(0, text_ends)
