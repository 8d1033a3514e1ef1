"""Web archives: WARC records in ZIP packages, written and read by range.

A package holds stored (not deflated) members: ``archive/data.warc.gz``, with a
gzip member for every record, and ``indexes/index.cdxj``, with the place of
every record. Reading parses the package's central directory, ZIP64 fields
included, reads the index, and then fetches single records by byte range;
nothing is extracted.

A payload that several pages share is stored once. The other records are
revisits: they keep the HTTP header, the digest and the id of the response.
"""

from __future__ import annotations

import base64
import gzip
import json
import os
import struct
import time
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.llm.texts import read_table
from ticketlake.session import new_run_id, saved, ship_package, spread, table_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_FROM_BYTES = 1000
PACKAGE_BYTES = 256 << 20
READ_BLOCK = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, "
    "payload binary, payload_length long, payload_sha1 string"
)


# ---- packages ----


@dataclass(frozen=True)
class Member:
    name: str
    method: int  # 0: stored
    size: int
    header: int  # place of the local header


def package_members(source) -> list[Member]:
    """Members listed in the central directory of an open ZIP file, whatever its size."""
    size = source.size()
    tail_at = max(0, size - (22 + 65535 + 20))
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (record_at,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", source.read_at(56, record_at), 32)
    directory = source.read_at(length, start)
    members, at = [], 0
    for _ in range(count):
        if directory[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_len, extra_len, note_len = struct.unpack_from("<IIHHH", directory, at + 20)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_len].decode("utf-8", "replace")
        extra = directory[at + 46 + name_len : at + 46 + name_len + extra_len]
        at += 46 + name_len + extra_len + note_len
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only for the fields that overflowed, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + width :]
        members.append(Member(name, method, packed, header))
    return members


def member_start(source, member: Member) -> int:
    """Place of a stored member's first byte."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed and can't be read by range")
    name_len, extra_len = struct.unpack("<HH", source.read_at(4, member.header + 26))
    return member.header + 30 + name_len + extra_len


class _Package:
    """One package being written: records go out as they come, the index follows at the end."""

    def __init__(self, folder: str):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"  # a repeated task writes another file
        system, place = pafs.FileSystem.from_uri(self.path)
        system.create_dir(os.path.dirname(place), recursive=True)
        self._out = system.open_output_stream(place, compression=None)
        self._zip = zipfile.ZipFile(_Sink(self._out), "w", zipfile.ZIP_STORED)
        self._data = self._zip.open(DATA, "w", force_zip64=True)
        self._index: list[str] = []
        self.size = 0

    def add(self, key: str, record: bytes) -> None:
        packed = gzip.compress(record, 3, mtime=0)
        self._data.write(packed)
        self._index.append(f"{key} {json.dumps({'offset': self.size, 'length': len(packed)})}\n")
        self.size += len(packed)

    def close(self) -> tuple[str, int, int]:
        self._data.close()
        self._zip.writestr(INDEX, "".join(self._index))
        self._zip.close()
        self._out.close()
        return self.path, len(self._index), self.size


class _Sink:
    """Only what a ZIP writer needs of an output that can't seek."""

    def __init__(self, out):
        self._out = out

    def write(self, data) -> int:
        self._out.write(data)
        return len(data)

    def flush(self) -> None:
        pass


# ---- records ----


def _page_urn(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _page_of(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None


def format_record(page_id, url, payload: bytes, sha1: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit leaves the payload out but keeps its HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _page_urn(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else None),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
        ("WARC-Refers-To", None if refers_to is None else _page_urn(refers_to)),
        ("WARC-Profile", None if refers_to is None else REVISIT_PROFILE),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes) -> dict:
    """The fields of ``RECORDS``. Length and digest of a revisit are those of the payload that it refers to."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "page_id": _page_of(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page_of(fields.get("warc-refers-to")),
        "payload": None if revisit else payload,
        "payload_length": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_sha1": base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex(),
    }


# ---- jobs ----


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every page and return the packages as (path, records, bytes).

    Null html is an empty payload. Of equal payloads of at least
    ``REVISIT_FROM_BYTES`` the page with the largest page_id is the response and
    the others revisit it; if none has a page_id, all are responses. Repeated
    rows give repeated records. Extra columns are not archived. Only packages
    in the returned list count: a task that was repeated leaves a file that no
    list names.
    """
    spark = pages.sparkSession
    ship_package(spark)
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    shared = (
        keyed.filter(F.length("payload") >= REVISIT_FROM_BYTES)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n"))
        .filter((F.col("n") > 1) & F.col("first_id").isNotNull())
        .select(F.col("sha1").alias("shared_sha1"), "first_id")
    )
    # From a written table both sides of the join are plain shuffles, so Spark can split a hot digest.
    shared = saved(shared, "shared_payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    rows = keyed.join(shared, F.col("sha1") == F.col("shared_sha1"), "left").select(
        "page_id", "url", "payload", "sha1", refers_to.alias("refers_to")
    )
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        package, done = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, payload, sha1, refers_to = (column[i].as_py() for column in batch.columns)
                package = package or _Package(folder)
                package.add(f"{sha1} {page_id}", format_record(page_id, url, payload, sha1, refers_to, date))
                if package.size >= PACKAGE_BYTES:
                    done.append(package.close())
                    package = None
        if package:
            done.append(package.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "records", "bytes"])

    return saved(rows.mapInArrow(write, "path string, records long, bytes long"), "packages")


def _open(path: str):
    system, place = pafs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def read_archives(packages: DataFrame) -> DataFrame:
    """All records of the listed packages (path, bytes), as ``RECORDS``; an empty list gives no rows."""
    ship_package(packages.sparkSession)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with _open(path) as source:
                    members = {m.name: m for m in package_members(source)}
                    data, index = member_start(source, members[DATA]), members[INDEX]
                    lines = source.read_at(index.size, member_start(source, index)).splitlines()
                spots = [json.loads(line[line.index(b"{") :]) for line in lines]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([path] * len(spots), pa.string()),
                    "at": pa.array([data + s["offset"] for s in spots], pa.int64()),
                    "length": pa.array([s["length"] for s in spots], pa.int64()),
                })

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, source = None, None
        for batch in batches:
            rows, size = [], 0
            for spot in batch.to_pylist():
                if spot["path"] != path:
                    if source:
                        source.close()
                    path, source = spot["path"], _open(spot["path"])
                packed = source.read_at(spot["length"], spot["at"])
                rows.append(parse_record(zlib.decompress(packed, wbits=31)))
                size += rows[-1]["payload_length"]
                if size >= READ_BLOCK:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
        if source:
            source.close()

    found = packages.select("path").repartition("path").mapInArrow(places, "path string, at long, length long")
    # A block of a package is read by one task, front to back.
    block = (F.col("at") / READ_BLOCK).cast("long")
    blocks = packages.agg(F.sum(F.ceil(F.col("bytes") / READ_BLOCK) + 1)).first()[0] or 1
    # The places are few bytes for much to read, so the number of tasks follows the packages' size.
    return spread(found, ["path", block], blocks).sortWithinPartitions("path", "at").mapInArrow(fetch, RECORDS)


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload", pa.binary()), ("payload_length", pa.int64()), ("payload_sha1", pa.string()),
])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the packages back and describe every record by its full payload."""
    folder = table_path(spark, "archives", new_run_id())
    records = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder))
    return records.select(
        "page_id",
        F.coalesce(F.length("payload"), F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), F.col("payload_sha1")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
