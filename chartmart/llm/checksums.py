"""CRC-32C of many buffers at once, by tables over equal lanes that are then joined."""

from __future__ import annotations

import functools
import struct

import numpy as np

POLYNOMIAL = 0x82F63B78
LANE = 256
MASK_DELTA = 0xA282EAD8


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


@functools.cache
def _tables() -> list[np.ndarray]:
    """Tables that carry a checksum over 4 zero bytes, then over a lane, two lanes, four lanes and so on."""
    crc = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crc = np.where(crc & 1, crc >> 1 ^ np.uint32(POLYNOMIAL), crc >> 1)
    value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    step = crc[value & 255] ^ value >> 8
    tables, size = [], 1
    while len(tables) < 34:
        if size == 4 or size >= LANE:
            tables.append(step)
        step, size = _apply(step, step), 2 * size
    return tables


def crc32c(buffers: list[bytes]) -> np.ndarray:
    """The CRC-32C of each buffer of at least 4 bytes."""
    sizes = np.fromiter(map(len, buffers), np.int64, len(buffers))
    if not len(sizes):
        return np.zeros(0, np.uint32)
    if sizes.min() < 4:
        raise ValueError("buffers have at least 4 bytes")
    lanes = -(-sizes // LANE)
    ends = np.cumsum(lanes)
    data = np.zeros(int(ends[-1]) * LANE, np.uint8)  # leading zeros leave a checksum that starts at zero as it is
    for buffer, end, size in zip(buffers, (ends * LANE).tolist(), sizes.tolist(), strict=True):
        data[end - size : end] = np.frombuffer(buffer, np.uint8)
    first = ends * LANE - sizes
    for i in range(4):  # the same as to start from all ones
        data[first + i] ^= 255
    words = data.view("<u4").reshape(-1, LANE // 4)
    four, *wider = _tables()
    crc = np.zeros(len(words), np.uint32)
    for column in range(LANE // 4):
        crc = _apply(four, crc ^ words[:, column])
    behind = np.repeat(ends, lanes) - 1 - np.arange(len(words))
    for bit, table in enumerate(wider[: int(behind.max()).bit_length()]):
        crc = np.where(behind >> bit & 1, _apply(table, crc), crc)
    return ~np.bitwise_xor.reduceat(crc, ends - lanes)


def masked(crc: np.ndarray) -> np.ndarray:
    """The checksum as record files store it: rotated, and moved by a constant."""
    return (crc >> np.uint32(15) | crc << np.uint32(17)) + np.uint32(MASK_DELTA)


def frames(payloads: list[bytes]) -> list[bytes]:
    """Each payload with its length before it and the masked checksums of both."""
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    heads, bodies = masked(crc32c(lengths)).tolist(), masked(crc32c(payloads)).tolist()
    return [b"".join((length, head.to_bytes(4, "little"), payload, body.to_bytes(4, "little")))
            for length, head, payload, body in zip(lengths, heads, payloads, bodies, strict=True)]


def payloads(framed: list[bytes]) -> list[bytes]:
    """The payloads of whole frames, after a check of both checksums."""
    bodies = [frame[12:-4] for frame in framed]
    lengths = [frame[:8] for frame in framed]
    stored = np.array([(int.from_bytes(f[8:12], "little"), int.from_bytes(f[-4:], "little")) for f in framed], np.uint32)
    sound = (masked(crc32c(lengths)) == stored.reshape(-1, 2)[:, 0]) & (masked(crc32c(bodies)) == stored.reshape(-1, 2)[:, 1])
    if not sound.all():
        raise ValueError(f"{int((~sound).sum())} damaged records")
    return bodies
