"""A compressed set of text offsets that finds its n-th member quickly.

Offsets are grouped by their upper bits into containers of 65,536 values. Each container takes the smallest of three
forms: a sorted array, a bitmap, or runs of consecutive values. Cumulative cardinalities lead to the container of the
n-th offset, which then looks up its own n-th value.
"""

from __future__ import annotations

import numpy as np

BITS = 16
BITMAP_BYTES = 2**BITS // 8


class ArrayContainer:
    """Few values, as they are."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values.astype(np.uint16)

    def select(self, n: int) -> int:
        return int(self.values[n])


class BitmapContainer:
    """Many scattered values: one bit each, and how many lie before each 64-bit word."""

    def __init__(self, values: np.ndarray) -> None:
        bits = np.zeros(2**BITS, dtype=np.uint8)
        bits[values] = 1
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))

    def select(self, n: int) -> int:
        word = int(np.searchsorted(self.before, n, side="right")) - 1
        bits = int(self.words[word])
        for _ in range(n - int(self.before[word])):
            bits &= bits - 1  # drops the lowest bit
        return 64 * word + (bits & -bits).bit_length() - 1


class RunContainer:
    """Stretches of consecutive values: where each starts, and how many values lie before it."""

    def __init__(self, values: np.ndarray) -> None:
        self.before = np.flatnonzero(np.append(True, np.diff(values) != 1))
        self.starts = values[self.before]

    def select(self, n: int) -> int:
        run = int(np.searchsorted(self.before, n, side="right")) - 1
        return int(self.starts[run] + n - self.before[run])


def container(values: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted distinct values below 65,536."""
    runs = 1 + int(np.count_nonzero(np.diff(values) != 1))
    if 4 * runs < min(2 * len(values), BITMAP_BYTES):
        return RunContainer(values)
    return ArrayContainer(values) if 2 * len(values) <= BITMAP_BYTES else BitmapContainer(values)


class BoundarySet:
    """Offsets, given sorted and distinct."""

    def __init__(self, offsets: np.ndarray) -> None:
        upper = offsets >> BITS
        first = np.flatnonzero(np.append(True, upper[1:] != upper[:-1])) if len(offsets) else np.zeros(0, dtype=np.int64)
        self.upper = upper[first]
        self.before = np.append(first, len(offsets))
        self.containers = [container(part & (2**BITS - 1)) for part in np.split(offsets, first[1:]) if len(part)]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, n: int) -> int:
        """The n-th offset, from 0."""
        if not 0 <= n < len(self):
            raise IndexError(n)
        at = int(np.searchsorted(self.before, n, side="right")) - 1
        return (int(self.upper[at]) << BITS) + self.containers[at].select(n - int(self.before[at]))
