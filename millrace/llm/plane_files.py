"""A token ID file format with bit-plane or byte-plane compression.

IDs are split into fixed-size chunks. Each chunk is transposed so that a plane holds the same bit or byte of
every ID; the high planes of small IDs are nearly constant and compress very well. Each plane is one
Zstandard frame. All numbers are little-endian:

    frames        the frames of chunk 0, lowest plane first, then those of chunk 1, ...
    chunk index   uint64 offset of every frame, plus the end offset of the last frame
    documents     an Arrow stream with doc_id and n_tokens
    footer        uint64 ID count, uint64 offset of the chunk index, uint32 IDs per chunk,
                  uint8 bytes per ID, uint8 bits per plane, "PLANE1"
"""

from __future__ import annotations

import struct
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

_FOOTER_FORMAT = "<QQIBB6s"
_MAGIC = b"PLANE1"


@dataclass(frozen=True)
class PlaneLayout:
    chunk_ids: int = 1 << 16
    id_bytes: int = 4
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.chunk_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(
                "a layout has chunks of at least one id, ids of 2 or 4 bytes and planes of 1 or 8 bits"
            )

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        planes = np.ascontiguousarray(
            ids.astype(f"<u{self.id_bytes}").view(np.uint8).reshape(-1, self.id_bytes).T
        )
        if self.plane_bits == 8:
            return planes
        return np.packbits(
            np.unpackbits(planes, axis=0, bitorder="little"), axis=1, bitorder="little"
        )

    def from_planes(self, planes: np.ndarray, count: int) -> np.ndarray:
        if self.plane_bits == 1:
            planes = np.unpackbits(planes, axis=1, count=count, bitorder="little")
        ids = np.zeros(count, np.uint32)
        for plane_index, plane in enumerate(planes):
            ids |= plane.astype(np.uint32) << np.uint32(plane_index * self.plane_bits)
        return ids


class PlaneWriter:
    """Writes documents to a stream incrementally, buffering less than one chunk of token IDs."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.tokens = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._pending = np.zeros(0, np.uint32)
        self._frames = [0]
        self._documents: list[pa.RecordBatch] = []

    def add(self, doc_ids: pa.Array, token_counts: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": token_counts})
        )
        self.tokens += len(ids)
        self._pending = np.concatenate([self._pending, ids.astype(np.uint32)])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._frames.append(
                self._frames[-1]
                + self._stream.write(self._compressor.compress(plane.tobytes()))
            )

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        self._stream.write(np.array(self._frames, "<u8").tobytes())
        documents_buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(documents_buffer, self._documents[0].schema) as writer:
            writer.write_batch(pa.concat_batches(self._documents))
        self._stream.write(documents_buffer.getvalue())
        self._stream.write(
            struct.pack(
                _FOOTER_FORMAT,
                self.tokens,
                self._frames[-1],
                *astuple(self._layout),
                _MAGIC,
            )
        )


class PlaneReader:
    """Reads any range of token IDs, fetching only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = file.size() - footer_size
        self.tokens, index_offset, *layout, magic = struct.unpack(
            _FOOTER_FORMAT, file.read_at(footer_size, footer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("not a complete file of token planes")
        self._file = file
        self._layout = PlaneLayout(*layout)
        num_frames = -(-self.tokens // self._layout.chunk_ids) * self._layout.planes
        metadata = file.read_at(footer_offset - index_offset, index_offset)
        self._frames = np.frombuffer(metadata, "<u8", num_frames + 1).tolist()
        self.documents = pa.ipc.open_stream(
            metadata[8 * (num_frames + 1) :]
        ).read_next_batch()
        self._decompressor = zstandard.ZstdDecompressor()

    def read(self, start: int, end: int) -> np.ndarray:
        if not 0 <= start <= end <= self.tokens:
            raise IndexError(f"the file has {self.tokens} ids")
        chunk_size = self._layout.chunk_ids
        chunks = [
            self._read_chunk(index)
            for index in range(start // chunk_size, -(-end // chunk_size))
        ]
        return np.concatenate([np.zeros(0, np.uint32), *chunks])[start % chunk_size :][
            : end - start
        ]

    def _read_chunk(self, index: int) -> np.ndarray:
        layout = self._layout
        frame_offsets = self._frames[
            index * layout.planes : (index + 1) * layout.planes + 1
        ]
        data = self._file.read_at(
            frame_offsets[-1] - frame_offsets[0], frame_offsets[0]
        )
        bounds = [offset - frame_offsets[0] for offset in frame_offsets]
        planes = b"".join(
            self._decompressor.decompress(data[start:end])
            for start, end in zip(bounds, bounds[1:])
        )
        count = min(layout.chunk_ids, self.tokens - index * layout.chunk_ids)
        return layout.from_planes(
            np.frombuffer(planes, np.uint8).reshape(layout.planes, -1), count
        )
