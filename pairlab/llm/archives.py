"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file starts with a description of itself that names its version; that fixes the fields
of the line before each record, the last of which is the record's length.  WARC wants more than
ARC holds, so identifiers, timestamps, types and digests are worked out from what there is.  Of
records with equal payloads only the latest keeps its payload; the others become revisits that
refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_path
from .storage import file_store, stored

#: Fields of a record line by version: URL, IP address, date, type, length; version 2 has result
#: code, checksum, location, offset and file name before the length.
FIELDS = {"1": 5, "2": 10}
#: An HTTP header with the crawler's own number for a record.
NUMBER = b"x-record-number:"
COMPRESSION = 3
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass
class ArcRecord:
    url: str
    ip: str
    date: str
    kind: str
    offset: int
    block: bytes
    whole: bool

    @property
    def payload_at(self) -> int:
        """Where the payload starts in the block: after the HTTP headers, if there are any."""
        return self.block.find(b"\r\n\r\n") + 4 if self.block.startswith(b"HTTP/") and b"\r\n\r\n" in self.block else 0

    @property
    def timestamp(self) -> str:
        d = self.date.ljust(14, "0")
        return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_number(http: bytes) -> int | None:
    """The crawler's number for a record, from its HTTP headers."""
    for line in http.split(b"\r\n"):
        if line.lower().startswith(NUMBER):
            return int(line[len(NUMBER):])
    return None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(file: str, offset: int) -> str:
    """An identifier that is the same whenever this record of this archive is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{file}#{offset}')}>"


def unzipped(stream) -> io.BufferedReader:
    """A stream of an archive's bytes, whether its records are compressed or not."""
    raw = io.BufferedReader(stream, 1 << 20)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 20) if raw.peek(2)[:2] == b"\x1f\x8b" else raw


def read_arc(stream) -> Iterator[ArcRecord]:
    """Records of an ARC file, its own description first, one in memory at a time."""
    file, at, fields = unzipped(stream), 0, 5
    while line := file.readline():
        offset, at = at, at + len(line)
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", fields - 1)
        if len(parts) != fields or not parts[-1].isdigit():
            raise ValueError(f"no record line at byte {offset}: {line[:80]!r}")
        block = file.read(int(parts[-1]))
        at += len(block)
        if parts[0].startswith("filedesc:"):
            fields = FIELDS[block[:1].decode()]
        yield ArcRecord(parts[0], parts[1], parts[2], parts[3], offset, block, len(block) == int(parts[-1]))


def warc_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC record, compressed by itself so that a reader can start at it."""
    head = "".join(f"{k}: {v}\r\n" for k, v in [*headers, ("Content-Length", str(len(block)))])
    pack = zlib.compressobj(COMPRESSION, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def converted(record: ArcRecord, file: str, refers_to: str | None) -> bytes:
    """The WARC form of an ARC record; with ``refers_to`` it keeps only its HTTP headers."""
    common = [("WARC-Record-ID", record_id(file, record.offset)), ("WARC-Date", record.timestamp)]
    if record.url.startswith("filedesc:"):
        return warc_record([("WARC-Type", "warcinfo"), *common, ("WARC-Filename", file), ("Content-Type", "application/warc-fields")],
                           f"description: converted from {record.url}\r\n".encode())
    at = record.payload_at
    kind = "revisit" if refers_to else "response" if at else "resource"
    headers = [("WARC-Type", kind), *common, ("WARC-Target-URI", record.url), ("WARC-IP-Address", record.ip),
               ("WARC-Payload-Digest", f"sha1:{digest(record.block[at:])}"),
               ("Content-Type", "application/http; msgtype=response" if at else record.kind)]
    if not record.whole:
        headers.append(("WARC-Truncated", "unspecified"))
    if refers_to:
        headers += [("WARC-Profile", REVISIT), ("WARC-Refers-To", refers_to)]
    return warc_record(headers, record.block[:at] if refers_to else record.block)


def one_per_task(files: DataFrame) -> DataFrame:
    """Rows that each stand for a file, dealt out so that tasks get about one each."""
    return files.repartitionByRange(max(1, files.count()), "path")


def convert_archives(archives: DataFrame, out_dir: str, least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files in the ``path`` column of ``archives`` to WARC files under ``out_dir``.

    Among records with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    record number (or date, where the crawler gave no numbers) stays whole.  Returns ``path`` and
    ``records`` of each new file.  Names are new for each attempt at a task and only the returned
    rows count.  A record cut off at the end of a file is kept and marked.
    """
    folder = join_path(out_dir, "warc")

    def list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, plain = file_store(path)
                rows = []
                with store.open_input_stream(plain, compression=None) as stream:
                    for r in read_arc(stream):
                        if not r.url.startswith("filedesc:") and len(r.block) - r.payload_at >= least_bytes:
                            number = record_number(r.block[:r.payload_at])
                            rows.append((path, r.offset, int(r.date) if number is None else number, digest(r.block[r.payload_at:])))
                columns = zip(*rows, strict=True) if rows else [[]] * 4
                kinds = (pa.string(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=["path", "offset", "number", "digest"])

    files = one_per_task(archives.select("path").distinct())
    records = stored(files.mapInArrow(list_records, "path string, offset long, number long, digest string"), "archive-records")
    place = F.struct("number", "path", "offset")
    latest = records.groupBy("digest").agg(F.max(place).alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = records.join(latest.select("digest", "latest"), "digest").where(place != F.col("latest"))
    by_file = revisits.groupBy("path").agg(F.collect_list(F.struct("offset", F.col("latest.path").alias("of"), F.col("latest.offset").alias("at"))).alias("revisits"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, revisits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                refers = {r["offset"]: record_id(r["of"].rsplit("/", 1)[1], r["at"]) for r in revisits or []}
                store, plain = file_store(path)
                file = path.rsplit("/", 1)[1]
                target = join_path(folder, f"{file.split('.')[0]}-{uuid.uuid4().hex}.warc.gz")
                out_store, out = file_store(target)
                out_store.create_dir(out.rsplit("/", 1)[0], recursive=True)
                count = 0
                with store.open_input_stream(plain, compression=None) as stream, out_store.open_output_stream(out, compression=None) as sink:
                    for count, record in enumerate(read_arc(stream), 1):
                        sink.write(converted(record, file, refers.get(record.offset)))
                yield pa.RecordBatch.from_arrays([pa.array([target]), pa.array([count])], names=["path", "records"])

    with_revisits = archives.select("path").distinct().join(by_file, "path", "left")
    return stored(one_per_task(with_revisits).mapInArrow(convert, "path string, records long"), "warc-files")


def read_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each WARC record."""
    file = unzipped(stream)
    while line := file.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))


RECORDS = "record_id string, number long, url string, record_type string, payload_bytes long, payload_digest string, refers_to_id string"


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per response, resource or revisit in the WARC files of ``archives`` (``path``).

    A revisit has the digest its header gives and no payload size of its own; ``number`` is the
    crawler's.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, plain = file_store(path)
                rows = []
                with store.open_input_stream(plain, compression=None) as stream:
                    for headers, block in read_warc(stream):
                        if (kind := headers["warc-type"]) == "warcinfo":
                            continue
                        at = block.find(b"\r\n\r\n") + 4 if headers["content-type"].startswith("application/http") else 0
                        whole = kind != "revisit"
                        rows.append((headers["warc-record-id"], record_number(block[:at]), headers["warc-target-uri"], kind,
                                     len(block) - at if whole else None,
                                     digest(block[at:]) if whole else headers["warc-payload-digest"].removeprefix("sha1:"),
                                     headers.get("warc-refers-to")))
                columns = zip(*rows, strict=True) if rows else [[]] * 7
                kinds = [pa.int64() if c.endswith("long") else pa.string() for c in RECORDS.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                 names=[c.split()[0] for c in RECORDS.split(", ")])

    return one_per_task(archives.select("path")).mapInArrow(read, RECORDS)


def archived_payloads(archives: DataFrame) -> DataFrame:
    """Records of WARC files with each revisit resolved to the record that holds its payload.

    Returns ``number``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``,
    the number of that record, null for records that hold their own.
    """
    records = stored(read_archives(archives), "warc-records")
    held = records.where("record_type != 'revisit'")
    own = held.select("number", "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to"))
    origin = held.select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"), F.col("payload_bytes").alias("held_bytes"))
    revisits = records.where("record_type = 'revisit'").join(origin, "refers_to_id", "left")
    return own.unionByName(revisits.select("number", F.col("held_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"))
