"""Hashes of all words of many texts at once, on flat arrays."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20_240_607)
BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Letters, digits and every byte of a non-ASCII character belong to words.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True


#: Code points of scripts that are written without spaces: Thai and Lao, Burmese, Khmer, Japanese syllables, Chinese characters.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF))


def unspaced_characters(data: np.ndarray) -> np.ndarray:
    """Where the characters of scripts without spaces begin; each takes three bytes."""
    at = np.flatnonzero(data[:-2] >> 4 == 0xE) if len(data) > 2 else np.zeros(0, np.int64)
    point = (data[at].astype(np.int32) & 15) << 12 | (data[at + 1].astype(np.int32) & 63) << 6 | data[at + 2] & 63
    return at[np.logical_or.reduce([(point >= low) & (point <= high) for low, high in UNSPACED])]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD, characters: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, A-Z as lower case, and the offset of each text's words (one more than texts).

    With ``characters``, every character of a script without spaces is a word of its own.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = in_word[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    starts[edges] = inside[edges]
    if characters and len(alone := unspaced_characters(data)):
        starts[alone] = True
        after = alone[alone + 3 < len(data)] + 3
        starts[after] = inside[after]
    begins = np.flatnonzero(starts)
    if not len(begins):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data), dtype=np.int32)
    first = np.where(starts, place, 0)
    np.maximum.accumulate(first, out=first)
    place -= first
    hashes = BYTE[LOWER[data]]
    hashes *= PLACE[place & 63]
    hashes[~inside] = 0
    return np.add.reduceat(hashes, begins), np.searchsorted(begins, offsets)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread a hash over all of its bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))
