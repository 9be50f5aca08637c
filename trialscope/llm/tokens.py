"""Token ids of many texts at once with a byte-level BPE tokenizer of the tokenizers library.

The tokenizer splits a text into words before it merges bytes, and a word has
the same ids wherever it stands.  So texts are cut at places where the split
always falls, each distinct piece is encoded once, and the ids are put together
from the pieces.  Cuts fall before a single space between visible characters,
around a single line feed between them, and between a letter or digit and a
following punctuation mark.  Longer white space stays inside a piece.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from trialscope.llm import textarrays as ta

_byte = np.arange(256)
_VISIBLE = (_byte > 0x20) & (_byte < 0x7F)
#: First bytes of characters none of which is white space: two bytes from U+00C0, three from U+4000.
_LEAD2 = (_byte >= 0xC3) & (_byte <= 0xDF)
_LEAD3 = (_byte >= 0xE4) & (_byte <= 0xEF)
_DIGIT_LETTER = ta.ALNUM & (_byte < 0x80)
_STOP = np.isin(_byte, list(b".,;:!?"))
#: Pieces remembered by a worker before it starts anew; about 150 bytes each.
REMEMBERED = 300_000


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start."""
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    if len(data) > 3:
        one, two, three = data[2:-1], data[1:-2], data[:-3]
        ends_visible = _VISIBLE[one] | (_LEAD2[two] & (one >= 0x80)) | (_LEAD3[three] & (one >= 0x80) & (two >= 0x80))
        before = np.zeros(len(data), bool)
        before[3:] = ends_visible
        after = np.zeros(len(data), bool)
        after[:-1] = (_VISIBLE | _LEAD2 | _LEAD3)[data[1:]]
        alone = before & after
        cut[:-1] |= alone & ((data == 0x20) | (data == 0x0A))
        cut[1:] |= alone & (data == 0x0A)
        letter = _DIGIT_LETTER[one] | ((two == 0xC3) & (one != 0x97) & (one != 0xB7))
        cut[3:-1] |= letter & _STOP[data[3:]]
    return np.flatnonzero(cut[:-1])


class Encoder:
    """Encodes Arrow text columns as the library does: a special token's string in a text gives that token's id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._feed = self._tokenizer.encode("\n", add_special_tokens=False).ids
        self._known: dict[bytes, bytes] = {}

    def _learn(self, new: list[bytes]) -> list[bytes]:
        """Ids of new pieces, each as 32-bit numbers; hundreds are encoded in one text with line feeds between them."""
        if len(self._known) > REMEMBERED:
            self._known.clear()
        out: dict[bytes, bytes] = {}
        plain = [p for p in new if b"\n" not in p] if len(self._feed) == 1 else []
        groups = [plain[i : i + 500] for i in range(0, len(plain), 500)]
        for group, coded in zip(groups, self._batch([b"\n".join(g) for g in groups]), strict=True):
            ends = [*np.flatnonzero(coded == self._feed[0]).tolist(), len(coded)]
            if len(ends) == len(group):
                held, starts = coded.tobytes(), [0, *(e + 1 for e in ends[:-1])]
                out.update(zip(group, [held[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], strict=True))
        alone = [p for p in new if p not in out]
        out.update(zip(alone, (c.tobytes() for c in self._batch(alone)), strict=True))
        self._known.update(out)
        return [out[p] for p in new]

    def _batch(self, texts: list[bytes]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in self._tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)]

    def encode(self, column: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows one after another, and each row's start with the end of all; ``end`` follows each row."""
        data, offsets = ta.text_bytes(column)
        starts = _cuts(data, offsets)
        codes, pieces = ta.encode_runs(data, np.diff(np.r_[starts, len(data)]))
        pieces = pieces.to_pylist()
        ids = list(map(self._known.get, pieces))
        new = [i for i, held in enumerate(ids) if held is None]
        for i, held in zip(new, self._learn([pieces[i] for i in new]), strict=True):
            ids[i] = held
        first = np.searchsorted(starts, offsets)
        if end is not None:
            codes = np.insert(codes, first[1:], len(ids))
            ids.append(np.uint32(end).astype("<u4").tobytes())
            first = first + np.arange(len(first))
        flat = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        begins = np.cumsum(sizes, dtype=np.int32) - sizes
        many = sizes[codes]
        total = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(many, out=total[1:])
        # Each id's place among the pieces' ids: its place in the text, moved as far as its piece is.
        place = np.repeat(begins[codes] - total[:-1].astype(np.int32), many)
        place += np.arange(len(place), dtype=np.int32)
        return flat.take(place), total[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def default_tokenizer() -> str:
    """Path of the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
