"""Reader and writer for the Zstandard seekable format: independent frames, then a seek table in a skippable frame."""

from __future__ import annotations

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and little-endian layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream, self._table = stream, bytearray()
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)

    def add(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content))
        return len(self._table) // _ENTRY.size - 1

    def finish(self) -> None:
        seek_table = self._table + _FOOTER.pack(
            len(self._table) // _ENTRY.size, 0, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class FrameReader:
    """Loads the seek table eagerly and reads frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, os.SEEK_END) - _FOOTER.size
        num_frames, flags, magic = (
            _FOOTER.unpack(self._read(footer_offset, _FOOTER.size))
            if footer_offset > 0
            else (0, 0, 0)
        )
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file doesn't end in a seek table")
        entry_format = struct.Struct("<III") if flags & _HAS_CHECKSUMS else _ENTRY
        seek_table = self._read(
            footer_offset - num_frames * entry_format.size,
            num_frames * entry_format.size,
        )
        self._starts = list(
            accumulate(
                (sizes[0] for sizes in entry_format.iter_unpack(seek_table)), initial=0
            )
        )

    def frame(self, index: int) -> bytes:
        start = self._starts[index]
        end = self._starts[index + 1]
        return zstandard.ZstdDecompressor().decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
