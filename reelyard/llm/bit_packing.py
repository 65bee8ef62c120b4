"""Bit packing for fixed-width integers, least significant bit first, with no padding between values."""

from __future__ import annotations

import numpy as np

from reelyard.session import register_module_by_value

register_module_by_value(__name__)


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum bit width needed to represent every id below ``vocabulary_size``."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ids into bytes, with ``ids[i]`` at bit offset ``i * bit_width``. The last byte is zero-padded."""
    if (
        not 1 <= bit_width <= 32
        or ids.min(initial=0) < 0
        or int(ids.max(initial=0)) >> bit_width
    ):
        raise ValueError(
            f"the ids do not fit into {bit_width} bits, or the width is not from 1 to 32"
        )
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bit_width], bitorder="little").tobytes()


def unpack(packed: bytes, bit_width: int, start: int, stop: int) -> np.ndarray:
    """Unpack the ids at indices ``[start, stop)``, reading only the bytes that contain them."""
    first_byte = start * bit_width // 8
    data = packed[first_byte : -(-stop * bit_width // 8)] + bytes(8)
    # Strided view with a 64-bit window starting at every byte, so each id fits entirely within one window.
    windows = np.ndarray(len(data) - 7, "<i8", data, strides=(1,))
    bit_offsets = np.arange(start, stop) * bit_width - 8 * first_byte
    return (
        windows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_width) - 1
    ).astype("<u4")
