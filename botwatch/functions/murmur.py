"""Murmur3 x86 32-bit hashing, vectorized over Arrow batches.

Bloom-filter bit positions are ``murmur3_x86_32(utf8(key), seed=j) mod m``
(non-negative remainder) for ``j`` in ``0..k-1``. That is the public
MurmurHash3 algorithm with a caller-chosen seed. Spark's own ``hash`` fixes the
seed and mixes trailing bytes differently, so positions are computed here with
NumPy inside a pandas UDF: all ``k`` seeds in one pass, one vectorized step per
4-byte block, no per-row Python loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# MurmurHash3 x86_32 constants (block multipliers, mixing step, finalizer).
C1 = 0xCC9E2D51
C2 = 0x1B873593
M5 = 5
N1 = 0xE6546B64
F1 = 0x85EBCA6B
F2 = 0xC2B2AE35


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint32(r)) | (x >> np.uint32(32 - r))


def _fmix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint32(16))
    h = h * np.uint32(F1)
    h = h ^ (h >> np.uint32(13))
    h = h * np.uint32(F2)
    return h ^ (h >> np.uint32(16))


def murmur3_32(keys: list[bytes], seeds: list[int]) -> np.ndarray:
    """Signed 32-bit Murmur3 of each byte string for each seed; shape (len(seeds), len(keys))."""
    n = len(keys)
    lengths = np.fromiter((len(k) for k in keys), dtype=np.int64, count=n)
    offsets = np.zeros(n, dtype=np.int64)
    if n > 1:
        np.cumsum(lengths[:-1], out=offsets[1:])
    buf = np.frombuffer(b"".join(keys) + b"\0\0\0\0", dtype=np.uint8)
    nblocks = lengths // 4
    h = np.empty((len(seeds), n), dtype=np.uint32)
    for i, s in enumerate(seeds):
        h[i, :] = np.uint32(s & 0xFFFFFFFF)
    with np.errstate(over="ignore"):
        for b in range(int(nblocks.max()) if n else 0):
            rows = np.nonzero(nblocks > b)[0]
            at = offsets[rows] + 4 * b
            k = (buf[at].astype(np.uint32)
                 | (buf[at + 1].astype(np.uint32) << np.uint32(8))
                 | (buf[at + 2].astype(np.uint32) << np.uint32(16))
                 | (buf[at + 3].astype(np.uint32) << np.uint32(24)))
            k = _rotl(k * np.uint32(C1), 15) * np.uint32(C2)
            hr = h[:, rows] ^ k
            h[:, rows] = _rotl(hr, 13) * np.uint32(M5) + np.uint32(N1)
        tail = lengths % 4
        rows = np.nonzero(tail > 0)[0]
        if rows.size:
            base = offsets[rows] + 4 * nblocks[rows]
            t = tail[rows]
            k = buf[base].astype(np.uint32)
            k = np.where(t > 1, k | (buf[base + 1].astype(np.uint32) << np.uint32(8)), k)
            k = np.where(t > 2, k | (buf[base + 2].astype(np.uint32) << np.uint32(16)), k)
            k = _rotl(k * np.uint32(C1), 15) * np.uint32(C2)
            h[:, rows] = h[:, rows] ^ k
        h = h ^ lengths.astype(np.uint32)
        h = _fmix(h)
    return h.view(np.int32)


def bloom_positions_local(keys: list[str | None], m: int, k: int) -> np.ndarray:
    """Bit positions (k, n) of each key (None hashes as '') in an m-bit filter."""
    raw = [("" if x is None else x).encode("utf-8") for x in keys]
    h = murmur3_32(raw, list(range(k))).astype(np.int64)
    return np.mod(h, m)


def murmur3_hashes(key: Column | str, k: int) -> Column:
    """Column of ``array<int>``: signed Murmur3 of ``key`` (null read as '') for seeds 0..k-1."""
    k = int(k)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _hashes(s: pd.Series) -> pd.Series:
        raw = [x.encode("utf-8") for x in s.tolist()]
        return pd.Series(list(murmur3_32(raw, list(range(k))).T))

    col = F.col(key) if isinstance(key, str) else key
    return _hashes(F.coalesce(col, F.lit("")))


def positions_from_hashes(hashes: Column, m: int | Column) -> Column:
    """Non-negative remainders of the hashes modulo ``m``, as ``array<bigint>`` (JVM-side)."""
    mm = m if isinstance(m, Column) else F.lit(int(m)).cast("bigint")
    return F.transform(hashes, lambda h: F.pmod(h.cast("bigint"), mm))


def bloom_positions(key: Column | str, m: int, k: int) -> Column:
    """Column of ``array<bigint>``: the k filter positions of ``key`` (null read as '')."""
    return positions_from_hashes(murmur3_hashes(key, k), m)
