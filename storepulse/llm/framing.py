"""TFRecord framing: length, masked CRC-32C of the length, payload, masked CRC-32C of the payload."""

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from storepulse.llm.tasks import enumerate_groups, sizes_to_offsets

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEADER_BYTES = _LENGTH.size + _CHECKSUM.size
FRAME_OVERHEAD_BYTES = _HEADER_BYTES + _CHECKSUM.size

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to a rotated checksum to mask it.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8
# Four-byte prefix that advances a zeroed CRC-32C register to the standard initial value of all ones.
_PREAMBLE = bytes.fromhex("54641f64")

_BLOCK_POWER = 5
_BLOCK_BYTES = 4 << _BLOCK_POWER


def encode_records(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a TFRecord."""
    lengths = [_LENGTH.pack(len(payload)) for payload in payloads]
    record_fields = zip(
        lengths, _masked_checksums(lengths), payloads, _masked_checksums(payloads)
    )
    return list(map(b"".join, record_fields))


def decode_records(records: Sequence[bytes]) -> list[bytes | None]:
    """Return each record's payload, or None if its length or either checksum is invalid."""
    payloads = [record[_HEADER_BYTES : -_CHECKSUM.size] for record in records]
    return [
        payload if record == expected else None
        for payload, record, expected in zip(
            payloads, records, encode_records(payloads)
        )
    ]


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A zero-initialized CRC is linear and unaffected by leading zeros. Messages are therefore left-padded to whole
    blocks, and the CRC computation is vectorized across all blocks. Each block's CRC is then advanced past the
    remaining blocks of its message, and the results are combined with XOR.
    """
    padded = [
        bytes(-(len(_PREAMBLE) + len(message)) % _BLOCK_BYTES) + _PREAMBLE + message
        for message in messages
    ]
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, 1 << _BLOCK_POWER)
    block_crcs = np.zeros(len(blocks), np.uint32)
    for words in blocks.T:
        block_crcs = _advance_crc(block_crcs ^ words, 0)

    block_counts = np.array(
        [len(message) // _BLOCK_BYTES for message in padded], np.int64
    )
    message_idx, block_idx = enumerate_groups(block_counts)
    remaining_blocks = block_counts[message_idx] - 1 - block_idx
    for bit in range(int(remaining_blocks.max(initial=0)).bit_length()):
        advance_idx = np.flatnonzero(remaining_blocks >> bit & 1)
        block_crcs[advance_idx] = _advance_crc(
            block_crcs[advance_idx], _BLOCK_POWER + bit
        )
    return ~np.bitwise_xor.reduceat(block_crcs, sizes_to_offsets(block_counts)[:-1])


def _masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    crcs = crc32c(messages)
    return list(
        map(
            _CHECKSUM.pack,
            ((crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)).tolist(),
        )
    )


def _advance_crc(registers: np.ndarray, power: int) -> np.ndarray:
    """Advance the CRC registers by 2 ** `power` 32-bit zero words."""
    low_table, high_table = _crc_advance_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _crc_advance_tables(power: int) -> np.ndarray:
    if power:
        return _advance_crc(_crc_advance_tables(power - 1), power - 1)
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    for _ in range(32):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers
