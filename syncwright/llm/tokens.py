"""Token ids of whole texts, with each distinct word tokenized once per worker.

The tokenizers split text into words before merging bytes. No token runs from a
visible character into the space after it, or from a letter or digit into a sign such as a comma. So
a text cut at such places gives the same ids piece by piece, and repeated pieces need no second run.
A tokenizer's own markers, such as <|endoftext|>, are found first: each is one id, and the text on either side stands alone.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from syncwright.llm.documents import flat_text
from syncwright.llm.words import BYTE, LOWER, PLACE, mixed

MAX_PIECES = 1_000_000

ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = True
SIGN = np.zeros(256, bool)
SIGN[list(b',.;:!?|$%&*#"()=')] = True
#: Accented Latin letters by their two bytes: all from U+00C0 to U+017F but two signs and the one that becomes two characters in lower case.
ACCENTED = np.zeros(1 << 16, bool)
ACCENTED[0xC380:0xC3C0] = ACCENTED[0xC480:0xC4C0] = ACCENTED[0xC580:0xC5C0] = True
ACCENTED[[0xC397, 0xC3B7, 0xC4B0]] = False


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start+1, ... of every range, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


class TextEncoder:
    """Encodes columns of text with a tokenizer file, keeping the ids of pieces it has met.

    It keeps the first ``max_pieces``, which hold the frequent ones; others are encoded each time
    they come. Pieces are known by a 64-bit hash, so a million of them take some tens of megabytes.
    """

    def __init__(self, path: str, max_pieces: int = MAX_PIECES):
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.markers = {token.content.encode(): number for number, token in added.items() if token.special}
        longest_first = sorted(self.markers, key=len, reverse=True)
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self.marker = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        # Markers never reach the tokenizer. What only looks like one in lower case is text.
        self.tokenizer.encode_special_tokens = True
        self.max_pieces = max_pieces
        self.folds = self._ids(["A"])[0].tolist() == self._ids(["a"])[0].tolist()
        self.keys = np.zeros(0, np.uint64)  # ascending, with the slot of each
        self.slots = np.zeros(0, np.int32)
        self.begins = np.zeros(1, np.int64)
        self.known = np.zeros(0, np.uint32)

    def _ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces end to end, and how many each has."""
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def _look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids to read from, and where in them each piece begins and ends."""
        data, offsets = flat_text(pieces)
        sizes = np.diff(offsets)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        keys = mixed(np.add.reduceat(BYTE[data] * PLACE[place & 63], offsets[:-1]))
        slots = np.full(len(keys), -1)
        if len(self.keys):
            at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            slots = np.where(self.keys[at] == keys, self.slots[at], -1)
        slots[sizes > len(PLACE)] = -1  # the hash is not made for longer ones
        new = np.flatnonzero(slots < 0)
        known, begins = self.known, self.begins
        if len(new):
            ids, lengths = self._ids(pieces.take(pa.array(new)).to_pylist())
            slots[new] = len(begins) - 1 + np.arange(len(new))
            known = np.concatenate([known, ids])
            begins = np.concatenate([begins, begins[-1] + np.cumsum(lengths)])
            if len(self.keys) < self.max_pieces:
                kept = new[sizes[new] <= len(PLACE)]
                kept = kept[np.argsort(keys[kept])]
                at = np.searchsorted(self.keys, keys[kept])
                self.keys, self.slots = np.insert(self.keys, at, keys[kept]), np.insert(self.slots, at, slots[kept])
                self.known, self.begins = known, begins
        return known, begins[slots], begins[slots + 1]

    def _find_markers(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each marker in the texts begins and ends, and its id."""
        found = []
        if self.marker.search(data):
            for begin, end in zip(offsets.tolist(), offsets[1:].tolist()):
                found += [(*m.span(), self.markers[m[0]]) for m in self.marker.finditer(data, begin, end)]
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and the offset of each text's ids (one more than texts)."""
        data, offsets = flat_text(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        marker_begins, marker_ends, marker_ids = self._find_markers(data, offsets)
        if self.folds:
            data = LOWER[data]
        in_word = ALNUM[data]
        in_word[1:] |= ACCENTED[data[:-1].astype(np.uint16) << 8 | data[1:]]
        visible = in_word | (data > 32) & (data < 127)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 32) & visible[:-1] | SIGN[data[1:]] & in_word[:-1]
        cut[gather(marker_begins, marker_ends - marker_begins)] = False
        cut[offsets] = cut[marker_begins] = cut[marker_ends] = True
        cuts = np.flatnonzero(cut)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        known, begins, ends = self._look_up(pieces.dictionary)
        piece = pieces.indices.to_numpy()
        lengths = (ends - begins)[piece]
        markers = np.searchsorted(cuts, marker_begins)
        lengths[markers] = 1
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = known[gather(begins[piece], lengths)]
        ids[total[markers]] = marker_ids
        return ids, total[np.searchsorted(cuts, offsets)]


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process, so that what it knows serves all of its tasks."""
    return TextEncoder(path)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's ids."""
    return np.insert(ids, offsets[1:], end_id).astype(np.uint32), offsets + np.arange(len(offsets))


def id_lists(ids: pa.Buffer, lengths: np.ndarray, width: int = 4) -> pa.Array:
    """Consecutive ids, of ``width`` bytes each, as one binary value for each length."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * width
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), ids]).cast(pa.binary())
