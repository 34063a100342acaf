"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are split into blocks of 128. Each block's minimum is subtracted, and the results are bit-packed at the width
needed for a given percentile. Larger values keep their low bits in the block and store their high bits in an exception
list. An index of block offsets lets a reader decode any range without decoding the preceding blocks.

Binary layout (all integers are little-endian):

    header      `HEADER`
    index       one `INDEX_ENTRY` per block, plus a sentinel entry holding the end offsets
    packed      per block, one 16-byte bit plane (one bit of all 128 values) per bit of width, lowest first
    slots       one byte per exception: its position within its block
    high bits   `high_bytes` bytes per exception
"""

from collections.abc import Iterator

import numpy as np

from genosieve.llm.arrays import lengths_to_offsets, owners

BLOCK_SIZE = 128
PERCENTILE = 90
MAGIC = b"PFR1"
HEADER = np.dtype([("magic", "S4"), ("count", "<u4"), ("high_bytes", "u1")])
# `packed_start` is in 16-byte units, so a block's bit width is the next block's `packed_start` minus its own.
INDEX_ENTRY = np.dtype(
    [("minimum", "<u4"), ("packed_start", "<u4"), ("exception_start", "<u4")]
)


def encode(values: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """Encode the values as PFOR blocks, padding the final block with its last value."""
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = np.concatenate([values, padding]).astype("<u4").reshape(-1, BLOCK_SIZE)
    minima = blocks.min(axis=1)
    blocks -= minima[:, None]
    percentile_values = np.sort(blocks, axis=1)[
        :, int(np.clip(np.ceil(BLOCK_SIZE * percentile / 100) - 1, 0, BLOCK_SIZE - 1))
    ]
    bit_widths = np.frexp(percentile_values)[1].astype(np.uint32)
    overflow = blocks >> bit_widths[:, None]
    exception_indices = np.flatnonzero(overflow)
    high_bits = overflow.ravel()[exception_indices]
    high_dtype = np.min_scalar_type(high_bits.max(initial=0)).newbyteorder("<")

    index = np.zeros(len(blocks) + 1, INDEX_ENTRY)
    index["minimum"][:-1] = minima
    index["packed_start"] = lengths_to_offsets(bit_widths)
    index["exception_start"] = lengths_to_offsets(np.count_nonzero(overflow, axis=1))
    packed = np.empty((index["packed_start"][-1], BLOCK_SIZE // 8), np.uint8)
    for bit, block_indices, plane_indices in _iter_bit_planes(index):
        if bit % 8 == 0:
            byte_plane = (blocks >> bit).astype(np.uint8)
        packed[plane_indices] = np.packbits(
            byte_plane & (1 << bit % 8), bitorder="little"
        ).reshape(-1, BLOCK_SIZE // 8)[block_indices]

    header = np.array((MAGIC, len(values), high_dtype.itemsize), HEADER)
    sections = (
        header,
        index,
        packed,
        (exception_indices % BLOCK_SIZE).astype(np.uint8),
        high_bits.astype(high_dtype),
    )
    return b"".join(section.tobytes() for section in sections)


def decode(encoded: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
    """Decode the values in `[first, end)`, or all values by default. Only blocks in that range are unpacked."""
    magic, count, high_bytes = np.frombuffer(encoded, HEADER, 1)[0].tolist()
    if magic != MAGIC:
        raise ValueError("these bytes are not patched frame-of-reference blocks")
    index = np.frombuffer(
        encoded, INDEX_ENTRY, -(-count // BLOCK_SIZE) + 1, HEADER.itemsize
    )
    _, planes, num_exceptions = index[-1].tolist()
    packed_offset = HEADER.itemsize + index.nbytes
    packed = np.frombuffer(
        encoded, np.uint8, planes * BLOCK_SIZE // 8, packed_offset
    ).reshape(-1, BLOCK_SIZE // 8)
    slots = np.frombuffer(
        encoded, np.uint8, num_exceptions, packed_offset + packed.nbytes
    )
    high_bits = np.frombuffer(
        encoded,
        f"<u{high_bytes}",
        num_exceptions,
        packed_offset + packed.nbytes + num_exceptions,
    )

    end = count if end is None else min(end, count)
    if first >= end:
        return np.empty(0, "<u4")
    index = index[first // BLOCK_SIZE : (end - 1) // BLOCK_SIZE + 2]
    blocks = np.zeros((len(index) - 1, BLOCK_SIZE), "<u4")
    byte_planes = np.zeros((4, *blocks.shape), np.uint8)
    for bit, block_indices, planes in _iter_bit_planes(index):
        bit_plane = np.zeros((len(blocks), BLOCK_SIZE // 8), np.uint8)
        bit_plane[block_indices] = packed[planes]
        byte_planes[bit // 8] |= np.unpackbits(bit_plane, bitorder="little").reshape(
            blocks.shape
        ) * (1 << bit % 8)
    for byte_index, byte_plane in enumerate(byte_planes):
        blocks |= byte_plane.astype(np.uint32) << 8 * byte_index
    patches = slice(index["exception_start"][0], index["exception_start"][-1])
    block_indices = owners(index["exception_start"])
    blocks[block_indices, slots[patches]] |= (
        high_bits[patches].astype(np.uint32)
        << np.diff(index["packed_start"])[block_indices]
    )
    blocks += index["minimum"][:-1, None]
    return blocks.ravel()[first % BLOCK_SIZE :][: end - first]


def _iter_bit_planes(index: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each bit position, lowest first, with the indices of the blocks that use it and of their 16-byte planes."""
    bit_widths = np.diff(index["packed_start"])
    for bit in range(bit_widths.max(initial=0)):
        block_indices = np.flatnonzero(bit_widths > bit)
        yield bit, block_indices, index["packed_start"][block_indices] + bit
