"""CRC-32C of many byte strings at once, in the masked form that record files use.

The checksum is linear over bits, so the bytes of all strings are looked up
together in tables, one per place in a 64-byte block, and the
blocks of each string are then combined.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK_DELTA = np.uint32(0xA282EAD8)
_ONES = np.uint32(0xFFFFFFFF)


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), _POLYNOMIAL, np.uint32(0))
    return table


def _apply(tables: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given as one table for each of their bytes."""
    return (tables[0][values & 255] ^ tables[1][(values >> 8) & 255]
            ^ tables[2][(values >> 16) & 255] ^ tables[3][values >> 24])


_BYTE = _byte_table()
# _SHIFT[j] appends 2**j zero bytes to a checksum.
_SHIFT = [np.stack([_BYTE] + [np.arange(256, dtype=np.uint32) << np.uint32(8 * k)
                              for k in range(3)])]
for _ in range(40):
    _SHIFT.append(np.stack([_apply(_SHIFT[-1], t) for t in _SHIFT[-1]]))
# _AT[k] has the shares of two neighbouring bytes that stand 2k places into a block.
_AT = []
for _ in range(BLOCK // 2):
    _second = _apply(_SHIFT[1], _AT[0][::256]) if _AT else _BYTE
    _AT.insert(0, (_second[:, None] ^ _apply(_SHIFT[0], _second)[None, :]).ravel())


def _shifted(values: np.ndarray, lengths: np.ndarray, first_power: int = 0) -> np.ndarray:
    """Append ``lengths * 2**first_power`` zero bytes to each checksum."""
    values = values.copy()
    for j in range(int(lengths.max(initial=0)).bit_length()):
        chosen = (lengths >> j) & 1 == 1
        values[chosen] = _apply(_SHIFT[first_power + j], values[chosen])
    return values


def masked_crc32c(strings: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each byte string, none of which may be empty."""
    if not strings:
        return np.empty(0, np.uint32)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(blocks)
    padded = np.zeros(int(ends[-1]) * BLOCK, np.uint8)
    for text, length, end in zip(strings, lengths.tolist(), (ends * BLOCK).tolist()):
        padded[end - length:end] = np.frombuffer(text, np.uint8)
    columns = np.ascontiguousarray(padded.view("<u2").reshape(-1, BLOCK // 2).T)
    shares = np.zeros(columns.shape[1], np.uint32)
    for table, pair in zip(_AT, columns):
        shares ^= table.take(pair)
    behind = np.repeat(ends, blocks) - np.arange(len(shares)) - 1
    shares = _shifted(shares, behind, first_power=6)
    crc = np.bitwise_xor.reduceat(shares, ends - blocks)
    crc ^= _shifted(np.full(len(strings), _ONES), lengths) ^ _ONES
    return ((crc >> np.uint32(15)) | (crc << np.uint32(17))) + _MASK_DELTA
