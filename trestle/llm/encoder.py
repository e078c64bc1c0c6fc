"""Exact encoding of texts by a public tokenizer, with each distinct word encoded once per worker.

A blank followed by a non-blank character always starts a new piece of the
tokenizer's own splitting, so the ids of a text are the ids of its pieces cut
there.  Pieces are remembered; only new ones reach the tokenizer.  Whole
columns are cut and looked up in bulk.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trestle.llm.words import text_buffers

CUT = re.compile(r" (?=\S)")
_LOOSE_BLANK = re.compile(r" \s| \Z")
_BLANK = ord(" ")
# By byte: letters of ASCII and all else in ASCII.
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_NO_LETTER = ~_LETTER & (np.arange(256) < 128)
# By two bytes: whether no white space and no control character of ASCII starts so.
_SOLID = np.zeros((256, 256), bool)
_SOLID[33:127] = _SOLID[0xC2:] = True
_SOLID[tuple(zip(*{tuple(chr(c).encode()[:2]) for c in range(0x80, 0x3001) if chr(c).isspace()}, strict=True))] = False
# Letters of two bytes, by their code point: Latin, Greek and Cyrillic.
_WIDE_LETTER = np.array([0x80 <= c < 0x500 and chr(c).isalpha() for c in range(0x800)])


def runs_of_texts(column: pa.Array, size: int = 16 << 20) -> Iterator[slice]:
    """Runs of texts of at most ``size`` bytes (a longer text alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield slice(first, last)
        first = last


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``definition`` is the JSON text of a tokenizer whose splitting never joins
    a blank to the character before it.  Pieces met in two calls are kept, at
    most about ``remembered`` of them, so words that occur once don't drive
    out frequent ones.  Texts that contain one of the tokenizer's added tokens
    are encoded whole.
    """

    def __init__(self, definition: str, remembered: int = 500_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remembered = remembered
        self.pieces: dict[str, bytes] = {}
        self.once: dict[str, bytes] = {}

    def has_added_token(self, text: str) -> bool:
        return any(token in text for token in self.added)

    def encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        """Ids straight from the tokenizer."""
        coded = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in (c.ids for c in coded)]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, equal to those of ``encode_whole``."""
        split: list[list[str] | None] = []
        missing: set[str] = set()
        known = self.pieces
        for text in texts:
            if self.has_added_token(text):
                split.append(None)
                continue
            words = CUT.split(text) if _LOOSE_BLANK.search(text) else text.split(" ")
            split.append(words)
            missing.update(set(words[1:]).difference(known))
        again = {w for w in missing if w in self.once}
        known.update((w, self.once.pop(w)) for w in again)
        new = list(missing.difference(again))
        known.update(zip(new, self.encode_whole([" " + w for w in new]), strict=True))
        whole = iter(self.encode_whole([t for t, words in zip(texts, split, strict=True) if words is None]))
        heads = iter(self.encode_whole([words[0] for words in split if words is not None]))
        coded = [next(whole) if w is None else next(heads) + b"".join(map(known.__getitem__, w[1:])) for w in split]
        if len(self.once) > self.remembered:
            self.once.clear()
        self.once.update((w, known.pop(w)) for w in new)
        if len(known) > self.remembered:
            known.clear()
        return coded


class ColumnEncoder:
    """Encodes text columns, with the ids of ``TextEncoder.encode_whole``.

    Takes the tokenizers that ``TextEncoder`` takes.  Where the tokenizer
    splits as byte-level ones do, texts are also cut after letters, so a word
    is known again whatever punctuation follows it.  About ``remembered``
    pieces of up to ``longest`` bytes are kept; those not met again go first.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000, longest: int = 64) -> None:
        self.encoder = TextEncoder(definition)
        self.remembered, self.longest = remembered, longest
        self.cuts_after_letters = _splits_after_letters(definition)
        self.pieces = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.uint32()))
        self.met_again = np.zeros(0, bool)

    def encode(self, column: pa.Array) -> pa.ListArray:
        """The ids of each text; null counts as empty."""
        data, bounds = text_buffers(column)
        ends = self._cuts(data, bounds)
        buffers = pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)
        found = pa.StringArray.from_buffers(len(ends) - 1, *buffers).dictionary_encode()
        place = pc.index_in(found.dictionary, self.pieces)
        unknown = place.is_null().to_numpy(zero_copy_only=False)
        new = found.dictionary.filter(pa.array(unknown))
        coded = self._encode_new(new)
        place = place.fill_null(0).to_numpy().copy()
        self.met_again[place[~unknown]] = True
        place[unknown] = len(self.pieces) + np.arange(len(new))
        taken = pa.concat_arrays([self.ids, coded]).take(pa.array(place[found.indices.to_numpy()]))
        self._remember(new, coded)
        first = taken.offsets.to_numpy()[np.searchsorted(ends, bounds)]
        return pa.ListArray.from_arrays(pa.array(first - first[0]), taken.flatten())

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Ends of the pieces in the UTF-8 bytes of all texts, from 0 on."""
        cut = np.zeros(len(data) + 1, bool)
        blank = np.flatnonzero(data[:-1] == _BLANK)
        cut[blank[_SOLID[data[blank + 1], data[np.minimum(blank + 2, len(data) - 1)]]]] = True
        # A blank that ends a text has nothing after it.
        cut[bounds[bounds > 0] - 1] = False
        if self.cuts_after_letters:
            other = _NO_LETTER[data]
            cut[1:-1] |= _LETTER[data[:-1]] & other[1:]
            at = np.flatnonzero(other[2:] & (data[1:-1] >= 0x80)) + 2
            lead, last = data[at - 2].astype(np.int64), data[at - 1]
            cut[at[(lead >> 5 == 0b110) & _WIDE_LETTER[(lead & 31) << 6 | last & 63]]] = True
        raw = data.tobytes()
        if any(token.encode() in raw for token in self.encoder.added):
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if self.encoder.has_added_token(raw[start:end].decode()):
                    cut[start:end] = False
        cut[bounds] = True
        return np.flatnonzero(cut)

    def _encode_new(self, pieces: pa.Array, at_once: int = 1 << 15) -> pa.ListArray:
        parts = [self.ids[:0]]
        for row in range(0, len(pieces), at_once):
            coded = self.encoder.encode_whole(pieces.slice(row, at_once).to_pylist())
            ends = np.cumsum([0, *map(len, coded)]) // 4
            parts.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.frombuffer(b"".join(coded), "<u4")))
        return pa.concat_arrays(parts)

    def _remember(self, new: pa.Array, coded: pa.ListArray) -> None:
        short = pc.less_equal(pc.binary_length(new), self.longest)
        new, coded = new.filter(short), coded.filter(short)
        if len(self.pieces) + len(new) > self.remembered:
            kept = pa.array(np.flatnonzero(self.met_again)[: self.remembered // 2])
            self.pieces, self.ids = self.pieces.take(kept), self.ids.take(kept)
            self.met_again = np.zeros(len(kept), bool)
        self.pieces, self.ids = pa.concat_arrays([self.pieces, new]), pa.concat_arrays([self.ids, coded])
        self.met_again = np.append(self.met_again, np.zeros(len(new), bool))


def _splits_after_letters(definition: str) -> bool:
    """Whether the tokenizer changes no character and ends a piece where letters end."""
    rules = json.loads(definition)
    splitting = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
    return rules["normalizer"] is None and splitting.items() <= (rules["pre_tokenizer"] or {}).items()


@lru_cache(maxsize=2)
def shared_encoder(definition: str) -> ColumnEncoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    return ColumnEncoder(definition)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
