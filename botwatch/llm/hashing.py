"""Word hashes of whole batches of texts with NumPy.

A batch's texts lie one after another in an Arrow buffer. Each byte has a random
64-bit value; a word's hash is the sum of its bytes' values times the powers of an
odd number, taken from running sums over the whole buffer and then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; a single longer text is hashed alone.
CHUNK_BYTES = 2_000_000

_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums of them spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers.get("up", ())) < max(n, 1):
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def unspaced(data: np.ndarray) -> np.ndarray:
    """Whether a character of a script without spaces (Chinese, Japanese, Thai, Lao, Tibetan, Burmese, Khmer) starts at each byte."""
    after = np.append(data[1:], np.uint8(0))
    return (((data >= 0xE3) & (data <= 0xE9)) | ((data == 0xE0) & (after >= 0xB8)) | ((data == 0xEF) & ((after == 0xBC) | (after == 0xBD)))
            | ((data == 0xE1) & (((after >= 0x80) & (after <= 0x82)) | (after == 0x9E) | (after == 0x9F)))
            | ((data == 0xF0) & (after >= 0xA0) & (after <= 0xB3)))


class Words:
    """The words of some texts: ``start``, ``end`` (byte offsets in ``data``), ``hash`` (A-Z as a-z) and, for text
    ``i``, the range ``first[i]:first[i + 1]`` of words. ``bounds`` are the texts' byte offsets.

    With ``by_character``, each character of a script without spaces is a word."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, by_character: bool = False) -> None:
        self.data, self.bounds = data, bounds
        letter = ~_WHITE[data]
        begins, ends = letter.copy(), letter.copy()
        begins[1:] &= ~letter[:-1]
        ends[:-1] &= ~letter[1:]
        if by_character and (data >= 0xE0).any():
            lone = unspaced(data)
            leads = np.flatnonzero((data & 0xC0) != 0x80)
            splits = leads[1:][(lone[leads[1:]] | lone[leads[:-1]]) & letter[leads[1:]]]
            begins[splits] = True
            ends[splits - 1] = letter[splits - 1]
        edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word ends with its text
        begins[edges] = letter[edges]
        ends[edges - 1] = letter[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _power_tables(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
        self.hash = mixed((sums[self.end] - sums[self.start]) * down[self.start])
        self.first = np.searchsorted(self.start, bounds)


def run_hashes(hashes: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """One hash for each run ``first:stop`` of words; runs may overlap."""
    up, down = _power_tables(len(hashes))
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mixed((sums[stop] - sums[first]) * down[first])


def word_batches(texts: pa.Array, by_character: bool = False) -> Iterator[tuple[int, int, Words]]:
    """(first row, last row + 1, words) for consecutive rows of a string array; null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        yield row, stop, Words(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], by_character)
        row = stop


def character_offsets(words: Words, row: int, places: np.ndarray) -> np.ndarray:
    """Byte offsets in the batch as character offsets in text ``row``."""
    begin, end = words.bounds[row], words.bounds[row + 1]
    starts = np.zeros(end - begin + 1, dtype=np.int64)
    np.cumsum((words.data[begin:end] & 0xC0) != 0x80, out=starts[1:])
    return starts[places - begin]
