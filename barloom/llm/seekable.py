"""Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any Zstandard reader can decompress the whole file. Readers that support the seek table can read individual frames.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# The magic numbers and little-endian layouts of the seek table.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HEADER = struct.Struct("<II")
ENTRY = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.bytes_written = 0

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        seek_table = b"".join(self._entries) + FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._sink.write(HEADER.pack(SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._sink.write(frame)
            self._entries.append(ENTRY.pack(len(frame), len(self._pending)))
            self.bytes_written += len(frame)
            self._pending = bytearray()


class SeekableReader:
    """Reads individual frames using the seek table at the end of the file."""

    def __init__(self, source: BinaryIO):
        self._source = source
        footer_offset = source.seek(0, 2) - FOOTER.size
        num_frames, descriptor, magic = (
            FOOTER.unpack(self._read(footer_offset, FOOTER.size))
            if footer_offset >= 0
            else (0, 0, None)
        )
        if magic != SEEKABLE_MAGIC or descriptor:
            raise ValueError("The bundle is cut off or ends in no plain seek table")
        seek_table = self._read(
            footer_offset - num_frames * ENTRY.size, num_frames * ENTRY.size
        )
        self._starts = list(
            accumulate(
                (
                    compressed_size
                    for compressed_size, _ in ENTRY.iter_unpack(seek_table)
                ),
                initial=0,
            )
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, frame_index: int) -> bytes:
        """Decompress a frame, verify its checksum and return its content."""
        start, end = self._starts[frame_index : frame_index + 2]
        return zstandard.decompress(self._read(start, end - start))

    def _read(self, start: int, length: int) -> bytes:
        self._source.seek(start)
        return self._source.read(length)
