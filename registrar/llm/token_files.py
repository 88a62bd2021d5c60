"""Binary token files: blocks of ids split into planes, each compressed by itself.

A file holds the ids of whole documents, cut into blocks of a fixed number of
ids. A block is transposed: first the lowest byte (or bit) of every id, then
the next, and so on. The high planes are nearly constant, so zstandard shrinks
them to almost nothing. An index of the blocks lets a reader fetch any range
of ids without the rest of the file. Layout:

    planes of block 0, 1, ... | block index | document index | trailer

Both indexes are Arrow streams. The trailer has the sizes of the two indexes,
the planes per id and the mark ``PLNS``, four bytes each.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from registrar.llm.encoding import share_tokenizer, text_encoder
from registrar.llm.files import create, one_per_task, open_random, save_list
from registrar.llm.inputs import read, to_batches
from registrar.session import fresh_dir

ID_BYTES = 4
BLOCK_IDS = 65_536
BYTE_PLANES, BIT_PLANES = 4, 32
TRAILER = struct.Struct("<III4s")
MARK = b"PLNS"
DOCUMENTS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)


def to_planes(ids: bytes, planes: int) -> np.ndarray:
    """The rows of the result are the planes of ``ids``, lowest byte or bit first."""
    octets = np.frombuffer(ids, np.uint8).reshape(-1, ID_BYTES)
    if planes == BIT_PLANES:
        bits = np.unpackbits(octets, axis=1, bitorder="little")
        return np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(octets.T)


def from_planes(planes: np.ndarray, n_ids: int) -> bytes:
    """The ids whose planes are the rows of ``planes``."""
    if len(planes) == BIT_PLANES:
        bits = np.unpackbits(planes, axis=1, count=n_ids, bitorder="little")
        return np.packbits(bits.T, axis=1, bitorder="little").tobytes()
    return planes.T.tobytes()


class TokenFileWriter:
    """Writes documents' ids to ``sink``, a block at a time."""

    def __init__(self, sink, planes: int = BYTE_PLANES, block_ids: int = BLOCK_IDS):
        self.sink, self.planes, self.block = sink, planes, block_ids * ID_BYTES
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.pending = bytearray()
        self.position = self.n_ids = 0
        self.blocks: list[tuple[int, int, list[int]]] = []
        self.documents: list[tuple[int | None, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id, len(ids) // ID_BYTES))
        self.n_ids += len(ids) // ID_BYTES
        self.pending += ids
        while len(self.pending) >= self.block:
            self._write(bytes(self.pending[: self.block]))
            del self.pending[: self.block]

    def _write(self, ids: bytes) -> None:
        packed = [self.compress(plane.tobytes()) for plane in to_planes(ids, self.planes)]
        self.blocks.append((self.position, len(ids) // ID_BYTES, [len(p) for p in packed]))
        self.position += self.sink.write(b"".join(packed))

    def close(self) -> None:
        if self.pending:
            self._write(bytes(self.pending))
        positions, counts, sizes = zip(*self.blocks) if self.blocks else ((), (), ())
        doc_ids, lengths = zip(*self.documents) if self.documents else ((), ())
        indexes = [
            pa.record_batch(
                {
                    "position": pa.array(positions, pa.int64()),
                    "n_ids": pa.array(counts, pa.int64()),
                    "sizes": pa.array(sizes, pa.list_(pa.int64())),
                }
            ),
            pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "n_tokens": pa.array(lengths, pa.int64()),
                }
            ),
        ]
        lengths = []
        for index in indexes:
            stream = io.BytesIO()
            with pa.ipc.new_stream(stream, index.schema) as writer:
                writer.write_batch(index)
            lengths.append(self.sink.write(stream.getvalue()))
        self.sink.write(TRAILER.pack(*lengths, self.planes, MARK))
        self.sink.close()


class TokenFileReader:
    """Reads documents, or any range of ids, from a token file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - TRAILER.size)
        blocks, documents, self.planes, mark = TRAILER.unpack(source.read(TRAILER.size))
        if mark != MARK:
            raise ValueError("not a token file")
        source.seek(size - TRAILER.size - blocks - documents)
        index = pa.ipc.open_stream(source.read(blocks)).read_all()
        self.positions = index["position"].to_numpy()
        self.sizes = index["sizes"].to_pylist()
        self.firsts = np.concatenate([[0], np.cumsum(index["n_ids"].to_numpy())]).astype(np.int64)
        self.index = pa.ipc.open_stream(source.read(documents)).read_all()
        self.decompress = zstandard.ZstdDecompressor().decompress
        self.recent: tuple[int, bytes] = (-1, b"")

    def _block(self, number: int) -> bytes:
        if self.recent[0] != number:
            self.source.seek(int(self.positions[number]))
            packed = [self.source.read(size) for size in self.sizes[number]]
            planes = np.stack([np.frombuffer(self.decompress(p), np.uint8) for p in packed])
            n_ids = int(self.firsts[number + 1] - self.firsts[number])
            self.recent = number, from_planes(planes, n_ids)
        return self.recent[1]

    def ids(self, first: int, count: int) -> bytes:
        """``count`` ids from the file's id number ``first`` on; reads only their blocks."""
        parts, end = [], first + count
        number = int(np.searchsorted(self.firsts, first, side="right")) - 1
        while first < end:
            start, stop = int(self.firsts[number]), min(end, int(self.firsts[number + 1]))
            parts.append(self._block(number)[(first - start) * ID_BYTES : (stop - start) * ID_BYTES])
            first, number = stop, number + 1
        return b"".join(parts)

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Every document in file order: its id, the ids before it and its own ids."""
        first = 0
        for doc_id, count in zip(self.index["doc_id"], self.index["n_tokens"]):
            yield doc_id.as_py(), first, self.ids(first, count.as_py())
            first += count.as_py()


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int = 2,
    planes: int = BYTE_PLANES,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the ids of all texts below ``folder`` in ascending ``doc_id`` order.

    Takes ``doc_id`` and ``text`` and ignores other columns. ``end_id`` follows
    each text; null and empty texts are that id alone. Null ids come first, and
    rows that share an id stand in the order of their texts' hashes. Returns
    one row per file: its number in the order, name, documents and ids.
    """
    definition = share_tokenizer(docs.sparkSession, tokenizer)
    end = end_id.to_bytes(ID_BYTES, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, writer, name = text_encoder(definition.value), None, ""
        for batch in batches:
            if writer is None and batch.num_rows:
                name, sink = create(folder, ".tokens")
                writer = TokenFileWriter(sink, planes)
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                writer.add(doc_id.as_py(), encode(text.as_py()) + end)
        if writer is not None:
            writer.close()
            number = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "number": number,
                        "file": name,
                        "n_docs": len(writer.documents),
                        "n_tokens": writer.n_ids,
                    }
                ]
            )

    order = ["doc_id", "tie"]
    ordered = (
        docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    files = ordered.mapInArrow(write, "number long, file string, n_docs long, n_tokens long")
    return save_list(files, folder)


def read_token_files(files: DataFrame) -> DataFrame:
    """All documents of the listed token files, with ``start``, the ids of all documents before.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def load(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(batch["file"].to_pylist(), batch["first"].to_pylist()):
                with open_random(name) as source:
                    rows = TokenFileReader(source).documents()
                    shifted = ((d, first + start, len(i) // ID_BYTES, i) for d, start, i in rows)
                    yield from to_batches(shifted, DOCUMENTS, 1024)

    return one_per_task(placed.select("file", "first")).mapInArrow(load, from_arrow_schema(DOCUMENTS))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each one's place and checksum."""
    files = write_token_files(read(spark, data_dir, "documents"), fresh_dir(spark, "token-files"))
    stored = read_token_files(files)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
