"""The shard files of a token store, as tasks and trainers write and read them.

A document is its ids as little-endian unsigned integers, compressed into one zstandard frame. All frames of a store use
one dictionary, which makes short documents small although each can be unpacked alone. A shard is just its frames, one
after the other, so ``zstd -d -D dictionary`` gives the plain ids.
"""

from __future__ import annotations

import re
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

DICTIONARY_BYTES = 112 * 1024
COMPRESSION_LEVEL = 3


def serialize_documents(
    ids: np.ndarray, ends: np.ndarray, end_id: int | None, id_bytes: int
) -> list[bytes]:
    """The bytes of each of consecutive documents, with the end id after its own."""
    if end_id is not None:
        ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
    content = ids.astype(f"<u{id_bytes}").tobytes()
    return [
        content[start * id_bytes : stop * id_bytes]
        for start, stop in pairwise([0, *ends.tolist()])
    ]


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for documents like these. If they are too few to learn from, they are the dictionary themselves."""
    import zstandard

    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


class FrameCodec:
    """Packs and unpacks single documents. Each frame has a checksum, so a damaged one raises an error."""

    def __init__(self, dictionary: bytes):
        import zstandard

        shared = zstandard.ZstdCompressionDict(dictionary)
        self.pack = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL, dict_data=shared, write_checksum=True
        ).compress
        self._unpack = zstandard.ZstdDecompressor(shared).decompress

    def read(
        self, shard: pa.NativeFile, offset: int, n_bytes: int, id_bytes: int
    ) -> np.ndarray:
        """The ids of one document of an open shard, by a single read of its frame alone."""
        return np.frombuffer(
            self._unpack(shard.read_at(n_bytes, offset)), f"<u{id_bytes}"
        )


def open_shard(path: str, writing: bool = False) -> pa.NativeFile:
    """Open a shard, named as Hadoop spells it, on any file system that pyarrow knows."""
    system, location = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )
    return (
        system.open_output_stream(location, None, buffer_size=2**20)
        if writing
        else system.open_input_file(location)
    )
