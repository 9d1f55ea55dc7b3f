"""Files in the Zstandard seekable format, written and read inside tasks.

Such a file is a series of independent frames followed by a skippable frame that lists their sizes.
Any Zstandard decoder reads it from the start, and the list lets a reader go straight to one frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterable
from itertools import accumulate
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow import fs

# Magic numbers and layouts of the seek table, as the format's specification fixes them.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


def write_seekable(
    folder: str, frames: Iterable[bytes], suffix: str, level: int
) -> str:
    """Compress frames into a new file and return its name, which is a hash of its content.

    The file gets that name only when it is complete. A task that is run again writes the same file
    again, and one that dies leaves at most a hidden draft.
    """
    files, root = _resolve_filesystem(folder)
    compressor = zstandard.ZstdCompressor(level, write_checksum=True)
    draft = f"{root}/.draft-{uuid4().hex}"
    digest = hashlib.sha256()
    entries = []
    with files.open_output_stream(draft, compression=None) as out:
        for frame in frames:
            packed = compressor.compress(frame)
            out.write(packed)
            digest.update(packed)
            entries.append(struct.pack(_ENTRY, len(packed), len(frame)))
        table = b"".join(entries) + struct.pack(
            _FOOTER, len(entries), 0, _SEEKABLE_MAGIC
        )
        out.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)
    name = digest.hexdigest()[:32] + suffix
    files.move(draft, f"{root}/{name}")
    return name


def open_file(address: str) -> pa.NativeFile:
    """A file on local disk, HDFS or an object store, for reading at any position."""
    files, path = _resolve_filesystem(address)
    return files.open_input_file(path)


class SeekableReader:
    """Random access to the frames of an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_at = file.size() - struct.calcsize(_FOOTER)
        count, flags, magic = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_at)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain Zstandard seek table")
        table_bytes = count * struct.calcsize(_ENTRY)
        entries = struct.iter_unpack(
            _ENTRY, file.read_at(table_bytes, footer_at - table_bytes)
        )
        self._starts = [0, *accumulate(packed for packed, _ in entries)]

    def frame(self, number: int) -> bytes:
        """The content of one frame, verified by its checksum."""
        start, stop = self._starts[number : number + 2]
        return self._decompressor.decompress(self._file.read_at(stop - start, start))


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path for an absolute address as Hadoop writes it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(address, safe=":/@")))
