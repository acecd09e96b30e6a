"""Pack integer segments into binary values to reduce shuffle row count and size.

Long segments are compressed individually. Short segments are stored uncompressed and need no
per-segment processing, so a batch can contain any number of them.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from quadrille.llm.ngrams import ORDER, TOKEN_BITS, suffixes

_COMPRESSION_THRESHOLD = 512
_INTEGER = np.dtype("<i8")
# Each token is encoded as a class ID plus a 0-, 1- or 2-byte offset within that class.
# Low token IDs are the most frequent, and tokens in the same class have similar frequencies.
_CLASS_SIZES = np.repeat([256, 1, 256, 1 << 16], [1, 137, 86, 32])
_CLASS_STARTS = (_CLASS_SIZES.cumsum() - _CLASS_SIZES).astype(np.int32)
_CLASS_BYTES = (np.log2(_CLASS_SIZES) // 8).astype(np.uint8)
_WIDEST_CLASS_START = int(_CLASS_SIZES[_CLASS_BYTES < 2].sum())
_LOW_CLASSES = np.repeat(np.arange(256, dtype=np.uint8), _CLASS_SIZES)[
    : _WIDEST_CLASS_START + 1
].copy()


def _compress_planes(planes: Iterable[np.ndarray]) -> bytes:
    """Compress byte planes in separate blocks so that each gets its own entropy statistics."""
    compressor = zstandard.ZstdCompressor(1).compressobj()
    blocks = [
        compressor.compress(plane.tobytes())
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, compressor.flush()])


def _decompress_planes(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packed), np.uint8
    )


def _compress_integers(values: np.ndarray) -> bytes:
    return _compress_planes(values.view(np.uint8).reshape(-1, _INTEGER.itemsize).T)


def _decompress_integers(packed: bytes, size: int) -> np.ndarray:
    return (
        np.ascontiguousarray(_decompress_planes(packed).reshape(-1, size).T)
        .view(_INTEGER)
        .ravel()
    )


def _compress_ngrams(grams: np.ndarray) -> bytes:
    planes = []
    for position in range(ORDER):
        tokens = suffixes(grams >> position * TOKEN_BITS, 1).astype(np.int32)
        wide_class_index = np.maximum(tokens - _WIDEST_CLASS_START, 0) >> 16
        classes = _LOW_CLASSES.take(tokens, mode="clip") + wide_class_index.astype(
            np.uint8
        )
        offsets = tokens - _CLASS_STARTS[classes]
        widths = _CLASS_BYTES[classes]
        low = offsets.astype(np.uint8)
        high = (offsets[widths == 2] >> 8).astype(np.uint8)
        # Class 0 holds the byte-fallback tokens, which get their own plane because they are heavily skewed.
        planes += [classes, low[classes == 0], low[(classes > 0) & (widths > 0)], high]
    return _compress_planes(planes)


def _decompress_ngrams(packed: bytes, size: int) -> np.ndarray:
    data = _decompress_planes(packed)
    grams = np.zeros(size, _INTEGER)
    for position in range(ORDER):
        classes, data = np.split(data, [size])
        tokens = _CLASS_STARTS[classes]
        widths = _CLASS_BYTES[classes]
        for selected, shift in (
            (classes == 0, 0),
            ((classes > 0) & (widths > 0), 0),
            (widths == 2, 8),
        ):
            selected = np.flatnonzero(selected)
            plane, data = np.split(data, [len(selected)])
            tokens[selected] += plane.astype(np.int32) << shift
        grams |= tokens.astype(_INTEGER) << position * TOKEN_BITS
    return grams


class Codec(NamedTuple):
    """Compression codec for one kind of 64-bit integer data."""

    pack: Callable[[np.ndarray], bytes]
    unpack: Callable[[bytes, int], np.ndarray]

    def encode(self, values: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Split ``values`` into segments of the given ``sizes`` and encode each as one packet."""
        values, offsets = np.ascontiguousarray(values, _INTEGER), np.append(
            0, np.cumsum(sizes)
        )
        buffers = [
            None,
            pa.py_buffer(offsets * _INTEGER.itemsize),
            pa.py_buffer(values),
        ]
        raw = pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)
        is_long = sizes >= _COMPRESSION_THRESHOLD
        packed = pa.array(
            [
                self.pack(values[offsets[i] : offsets[i + 1]])
                for i in np.flatnonzero(is_long)
            ],
            raw.type,
        )
        return pc.replace_with_mask(raw, is_long, packed)

    def decode(self, packets: pa.Array, sizes: np.ndarray) -> np.ndarray:
        """Decode the packets and concatenate their values."""
        is_long = sizes >= _COMPRESSION_THRESHOLD
        long_segments = map(
            self.unpack, packets.filter(is_long).to_pylist(), sizes[is_long].tolist()
        )
        unpacked = pa.array(
            [values.tobytes() for values in long_segments], packets.type
        )
        return np.frombuffer(
            pc.replace_with_mask(packets, is_long, unpacked).buffers()[2],
            _INTEGER,
            sizes.sum(),
        )


SMALL_INT_CODEC = Codec(_compress_integers, _decompress_integers)
NGRAM_CODEC = Codec(_compress_ngrams, _decompress_ngrams)
