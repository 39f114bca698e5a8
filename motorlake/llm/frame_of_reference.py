"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks. Each block stores its minimum, the differences from it packed at the
width that most of them need, and the higher bits of the others as exceptions. An index of
block starts lets a reader unpack only the blocks that it needs.

A coded run of ids is: the number of ids and of exceptions, then per block its minimum (4
bytes), width (1), start in the packed bytes (8) and number of the first exception (4), then
per exception its place (4) and higher bits (4), then the packed bytes. All are little-endian.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Of a block's ids, the share that must fit the packed width.
FIT_PERCENT = 90
_HEAD = np.dtype([("ids", "<u8"), ("exceptions", "<u8")])
_INDEX = np.dtype([("low", "<u4"), ("width", "u1"), ("start", "<u8"), ("exception", "<u4")])
_EXCEPTION = np.dtype([("place", "<u4"), ("high", "<u4")])


def encode_ids(ids: np.ndarray) -> bytes:
    """Code unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[: len(ids)] = ids
    padded = padded.reshape(blocks, BLOCK)
    index = np.zeros(blocks, _INDEX)
    if blocks:
        index["low"] = padded.min(axis=1)
        padded = padded - index["low"][:, None]
        fit = np.partition(padded, BLOCK * FIT_PERCENT // 100 - 1, axis=1)[:, BLOCK * FIT_PERCENT // 100 - 1]
        index["width"] = np.ceil(np.log2(fit.astype(np.float64) + 1))
    widths = index["width"].astype(np.int64)
    sizes = widths * (BLOCK // 8)
    index["start"] = np.cumsum(sizes) - sizes
    packed = np.zeros(int(sizes.sum()), np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.empty((len(rows), int(width), BLOCK), np.uint8)
        for k in range(int(width)):
            bits[:, k] = padded[rows] >> np.uint32(k) & np.uint32(1)
        places = index["start"][rows].astype(np.int64)[:, None] + np.arange(width * BLOCK // 8)
        packed[places] = np.packbits(bits.reshape(len(rows), -1), axis=1)
    high = padded.astype(np.uint64) >> widths.astype(np.uint64)[:, None]
    row, column = np.nonzero(high)
    index["exception"] = np.searchsorted(row, np.arange(blocks))
    exceptions = np.zeros(len(row), _EXCEPTION)
    exceptions["place"], exceptions["high"] = row * BLOCK + column, high[row, column]
    head = np.array([(len(ids), len(row))], _HEAD)
    return b"".join(x.tobytes() for x in (head, index, exceptions, packed))


def decode_ids(data: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """The ids from place ``first`` up to ``end``, unpacking only their blocks."""
    count, patches = (int(x) for x in np.frombuffer(data, _HEAD, 1)[0])
    end = count if end is None else min(end, count)
    if first >= end:
        return np.zeros(0, np.uint32)
    blocks = -(-count // BLOCK)
    index = np.frombuffer(data, _INDEX, blocks, _HEAD.itemsize)
    exceptions = np.frombuffer(data, _EXCEPTION, patches, _HEAD.itemsize + index.nbytes)
    packed = np.frombuffer(data, np.uint8, offset=_HEAD.itemsize + index.nbytes + exceptions.nbytes)
    a, b = first // BLOCK, -(-end // BLOCK)
    exceptions = exceptions[index["exception"][a] : index["exception"][b] if b < blocks else patches]
    index = index[a:b]
    out = np.zeros((b - a, BLOCK), np.uint32)
    for width in np.unique(index["width"][index["width"] > 0]):
        rows = np.flatnonzero(index["width"] == width)
        places = index["start"][rows].astype(np.int64)[:, None] + np.arange(int(width) * BLOCK // 8)
        bits = np.unpackbits(packed[places], axis=1).reshape(len(rows), int(width), BLOCK)
        values = np.zeros((len(rows), BLOCK), np.uint32)
        for k in range(int(width)):
            values |= bits[:, k].astype(np.uint32) << np.uint32(k)
        out[rows] = values
    place = exceptions["place"].astype(np.int64) - a * BLOCK
    out.reshape(-1)[place] |= exceptions["high"] << index["width"][place // BLOCK].astype(np.uint32)
    out += index["low"][:, None]
    return out.reshape(-1)[first - a * BLOCK : end - a * BLOCK]
