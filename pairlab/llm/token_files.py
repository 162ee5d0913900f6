"""Token ids in compact binary files: patched frame-of-reference blocks with an index.

A file holds the ids of a run of documents, one after another, in blocks of 1024.  A block
stores its smallest id and the distance of every id from it, packed at a width that fits nine
tenths of them; the high bits of the others follow as a list of exceptions.  Layout, in
little-endian 64-bit words unless another type is given:

    packed blocks   16 * width words, then one word per exception: position << 32 | high bits
    block index     first word of each block, smallest id (u4), exceptions (u2), width (u1)
    documents       doc_id, number of ids, whether doc_id is null (u1)
    footer          ids, blocks, documents, first byte of the index, magic number

The index gives the place of any block, so a reader can start anywhere.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import fresh_dir, join_path
from .storage import file_store, read_table
from .tokens import vocabulary_path, worker_encoder

END_ID = 1
BLOCK = 1024
#: Parts of texts whose ids a worker keeps while it writes; a corpus with many rare words gains from more.
KEEP_PARTS = 1_200_000
FITS = 0.9
MAGIC = 0x31524F4650
#: Blocks packed or unpacked together.
SEGMENT = 1024
INDEX = np.dtype([("start", "<u8"), ("least", "<u4"), ("exceptions", "<u2"), ("width", "u1")])
DOCUMENT = np.dtype([("doc_id", "<i8"), ("ids", "<u8"), ("null", "u1")])


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 64 numbers below ``2 ** width`` to rows of ``width`` words."""
    out = np.zeros((len(values), width), dtype="<u8")
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        out[:, word] |= values[:, k] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= values[:, k] >> np.uint64(64 - shift)
    return out


def unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    """The inverse of ``pack_bits``."""
    out = np.zeros((len(words), 64), dtype="<u8")
    for k in range(64 if width else 0):
        word, shift = divmod(k * width, 64)
        out[:, k] = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            out[:, k] |= words[:, word + 1] << np.uint64(64 - shift)
    return out & np.uint64((1 << width) - 1)


def encode_blocks(ids: np.ndarray, first_word: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Words and index entries of whole blocks; ``ids`` has a multiple of 1024 numbers below 2**32."""
    blocks = ids.astype("<u8").reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    away = blocks - least[:, None]
    typical = np.partition(away, int(FITS * BLOCK) - 1, axis=1)[:, int(FITS * BLOCK) - 1]
    width = np.frexp(typical.astype(float))[1].astype("<u8")
    high = away >> width[:, None]
    block, position = np.nonzero(high)
    exceptions = np.bincount(block, minlength=len(blocks))
    sizes = BLOCK // 64 * width.astype(np.int64) + exceptions
    starts = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), dtype="<u8")
    away &= (np.uint64(1) << width[:, None]) - np.uint64(1)
    for w in np.unique(width).astype(int):
        rows = np.flatnonzero(width == w)
        packed = pack_bits(away[rows].reshape(-1, 64), w).reshape(len(rows), -1)
        words[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    rank = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    at = (starts + sizes - exceptions)[block] + rank
    words[at] = position.astype("<u8") << np.uint64(32) | high[block, position]
    index = np.zeros(len(blocks), dtype=INDEX)
    index["start"], index["least"], index["exceptions"], index["width"] = starts + first_word, least, exceptions, width
    return words, index


def decode_blocks(words: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Ids of consecutive blocks; ``words`` begins with the first of them."""
    starts = (index["start"] - index["start"][0]).astype(np.int64)
    width, exceptions = index["width"].astype(np.int64), index["exceptions"].astype(np.int64)
    ids = np.zeros((len(index), BLOCK), dtype="<u8")
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        packed = words[starts[rows][:, None] + np.arange(BLOCK // 64 * w)]
        ids[rows] = unpack_bits(packed.reshape(len(rows) * (BLOCK // 64), w), w).reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(index)), exceptions)
    rank = np.arange(len(block)) - (np.cumsum(exceptions) - exceptions)[block]
    kept = words[(starts + BLOCK // 64 * width)[block] + rank]
    ids[block, (kept >> np.uint64(32)).astype(np.int64)] |= (kept & np.uint64(0xFFFFFFFF)) << width[block].astype("<u8")
    return (ids + index["least"][:, None]).astype("<u4").ravel()


class TokenFileWriter:
    """Writes documents one after another; memory stays at a segment of blocks and the index."""

    def __init__(self, stream):
        self.stream, self.words, self.ids = stream, 0, 0
        self.waiting, self.held = [], 0
        self.index, self.documents = [], []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.documents.append((doc_id or 0, len(ids) // 4, doc_id is None))
        self.waiting.append(ids)
        self.held += len(ids) // 4
        self.ids += len(ids) // 4
        if self.held >= BLOCK * SEGMENT:
            self._pack(self.held // BLOCK * BLOCK)

    def _pack(self, n: int) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype="<u4")
        for k in range(0, n, BLOCK * SEGMENT):
            words, index = encode_blocks(ids[k:min(n, k + BLOCK * SEGMENT)], self.words)
            self.stream.write(words.tobytes())
            self.words += len(words)
            self.index.append(index)
        self.waiting, self.held = [ids[n:].tobytes()], len(ids) - n

    def close(self) -> None:
        if self.held:
            fill = -self.held % BLOCK
            self.waiting.append(self.waiting[-1][-4:] * fill if self.waiting[-1] else b"\0" * 4 * fill)
            self.held += fill
            self._pack(self.held)
        index = np.concatenate(self.index) if self.index else np.zeros(0, dtype=INDEX)
        documents = np.array(self.documents, dtype=DOCUMENT)
        for part in (index, documents, np.array([self.ids, len(index), len(documents), 8 * self.words, MAGIC], dtype="<u8")):
            self.stream.write(part.tobytes())


def read_token_file(file) -> Iterator[tuple[int | None, bytes]]:
    """Each document of a file with its ids as bytes, a segment of blocks in memory at a time."""
    size = file.size()
    ids, blocks, documents, at, magic = np.frombuffer(file.read_at(40, size - 40), dtype="<u8").tolist()
    if magic != MAGIC:
        raise ValueError("not a token file")
    index = np.frombuffer(file.read_at(blocks * INDEX.itemsize, at), dtype=INDEX)
    table = np.frombuffer(file.read_at(documents * DOCUMENT.itemsize, at + blocks * INDEX.itemsize), dtype=DOCUMENT)

    def segments() -> Iterator[bytes]:
        left = ids
        for k in range(0, blocks, SEGMENT):
            some = index[k:k + SEGMENT]
            first, last = int(some["start"][0]) * 8, int(index["start"][k + SEGMENT]) * 8 if k + SEGMENT < blocks else at
            got = decode_blocks(np.frombuffer(file.read_at(last - first, first), dtype="<u8"), some)[:left]
            left -= len(got)
            yield got.tobytes()

    more, held, place = segments(), b"", 0
    for doc_id, n, null in table.tolist():
        parts = []
        need = 4 * n
        while need:
            if place == len(held):
                held, place = next(more), 0
            parts.append(held[place:place + need])
            place += len(parts[-1])
            need -= len(parts[-1])
        yield None if null else doc_id, b"".join(parts)


def write_token_files(docs: DataFrame, vocabulary: str, out_dir: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of ``docs`` (``doc_id``, ``text``) to files in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text has that id alone.  Rows without a
    ``doc_id`` come first, rows with the same one are ordered by text.  Returns the manifest:
    ``path``, ``place`` (order of the files), ``documents`` and ``ids``.  A file's name is new for
    each attempt at a task and only the manifest says which files count, so a repeated or
    abandoned attempt does no harm.  An empty table writes no files.
    """
    folder = join_path(out_dir, "files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_store(folder)
        encoder, end, writer = worker_encoder(vocabulary, KEEP_PARTS), np.array([end_id], dtype="<u4").tobytes(), None
        for batch in batches:
            ids_of = encoder.encode(batch.column(1).to_pylist())
            for place, doc_id, ids in zip(batch.column(2).to_pylist(), batch.column(0).to_pylist(), ids_of, strict=True):
                if writer is None:
                    store.create_dir(root, recursive=True)
                    name, first = f"{place:06d}-{uuid.uuid4().hex}.ids", place
                    stream = store.open_output_stream(f"{root}/{name}")
                    writer = TokenFileWriter(stream)
                writer.add(doc_id, ids + end)
        if writer:
            writer.close()
            stream.close()
            row = [join_path(folder, name)], [first], [len(writer.documents)], [writer.ids]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=["path", "place", "documents", "ids"])

    manifest = join_path(out_dir, "manifest")
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("place", F.spark_partition_id())
     .mapInArrow(write, "path string, place long, documents long, ids long").write.parquet(manifest))
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files in a manifest: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    files = manifest.select("path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, plain = file_store(path)
                with store.open_input_file(plain) as file:
                    rows = []
                    for doc_id, ids in read_token_file(file):
                        rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
                        start += len(ids) // 4
                columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, manifest.count())
    return files.repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to files and list what the files hold."""
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, vocabulary_path(), fresh_dir(spark, "token-files")))
