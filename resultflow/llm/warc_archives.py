"""Store web pages as WARC records in ZIP packages and read them back by range, without unpacking."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resultflow.llm.frames import stored
from resultflow.session import new_work_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
END_OF_DIRECTORY, ZIP64_LOCATOR, ZIP64_END, DIRECTORY_ENTRY = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02"
FULL_32 = 0xFFFFFFFF
READ_BYTES = 64 << 20


def _open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as path or URI, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit of an equal payload that is stored elsewhere."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    uri = "".join(c for c in url or "" if c > " ").encode()
    fields = [b"WARC/1.1", b"WARC-Type: " + (b"response" if refers_to is None else b"revisit"),
              b"WARC-Record-ID: <urn:page:%d>" % page_id, b"WARC-Date: 1970-01-01T00:00:00Z", b"WARC-Target-URI: " + uri,
              b"WARC-Payload-Digest: sha1:" + digest.encode()]
    if refers_to is not None:
        fields += [b"WARC-Refers-To: <urn:page:%d>" % refers_to,
                   b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += [b"Content-Type: application/http; msgtype=response", b"Content-Length: %d" % len(block)]
    return b"\r\n".join(fields) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields and payload of one WARC record; a wrong length or payload digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    length = int(fields[b"Content-Length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError("the record does not end where its length says")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(http.lower().rpartition(b"content-length: ")[2].split(b"\r\n")[0])
    kind, digest = fields[b"WARC-Type"].decode(), fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:")
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError("the payload does not match its length or digest")
    number = lambda name: int(fields[name].rpartition(b":")[2].rstrip(b">")) if name in fields else None
    return {"page_id": number(b"WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": kind,
            "refers_to": number(b"WARC-Refers-To"), "url": fields[b"WARC-Target-URI"].decode(), "payload": payload}


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Where the data of each member of a ZIP file lies: first byte and length.

    Reads the end of the file, the central directory and each member's own
    header; the ZIP64 records are used where a number doesn't fit 32 bits.
    Members must be stored without compression, so that ranges of them can be read.
    """
    def read(at: int, size: int) -> bytes:
        file.seek(at)
        return file.read(size)

    file.seek(0, 2)
    total = file.tell()
    tail_at = max(0, total - 65_557)
    tail = read(tail_at, total - tail_at)
    end = tail.rfind(END_OF_DIRECTORY)
    if end < 0:
        raise ValueError("not a ZIP file: no end of a central directory")
    size, at = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := read(locator, 20))[:4] == ZIP64_LOCATOR:
        record = read(struct.unpack_from("<Q", found, 8)[0], 56)
        if record[:4] != ZIP64_END:
            raise ValueError("the ZIP64 end of the central directory is missing")
        size, at = struct.unpack_from("<QQ", record, 40)
    directory, members, place = read(at, size), {}, 0
    while place < size:
        if directory[place:place + 4] != DIRECTORY_ENTRY:
            raise ValueError("damaged central directory")
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name = directory[place + 46:place + 46 + name_size].decode()
        extra, place = directory[place + 46 + name_size:][:extra_size], place + 46 + name_size + extra_size + note_size
        while len(extra) >= 4:
            tag, length = struct.unpack_from("<HH", extra)
            if tag == 1:  # 64-bit values of just those fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if value == FULL_32 else value for value in (plain, packed, header))
            extra = extra[4 + length:]
        if method:
            raise ValueError(f"{name} is compressed by the ZIP package; only stored members can be read by range")
        name_size, extra_size = struct.unpack("<HH", read(header + 26, 4))
        members[name] = header + 30 + name_size + extra_size, packed
    return members


def _write(folder: str):
    def run(batches):
        """One package per task; its name is new for each attempt, and only finished ones are listed."""
        store, base = _open_store(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/{uuid.uuid4().hex}.wacz"
        index, at, package, records, out = [], 0, None, None, None
        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if package is None:
                    out = store.open_output_stream(path)
                    package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED, allowZip64=True)
                    records = package.open(RECORDS, "w", force_zip64=True)
                data = gzip.compress(warc_record(page_id, url, (html or "").encode(), digest, refers_to), 5, mtime=0)
                records.write(data)
                index.append(json.dumps({"page": page_id, "offset": at, "length": len(data)}))
                at += len(data)
        if package is not None:
            records.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [path], "records": [len(index)], "record_bytes": [at]})
    return run


def _locate(folder: str, per_range: int = 500):
    def run(batches):
        store, _ = _open_store(folder)
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                with store.open_input_file(path) as file:
                    members = stored_members(file)
                    at, size = members[INDEX]
                    file.seek(at)
                    entries = [json.loads(line) for line in file.read(size).splitlines()]
                first = members[RECORDS][0]
                starts = range(0, len(entries), per_range)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(starts)), pa.array([first + entries[i]["offset"] for i in starts], pa.int64()),
                     pa.array([[e["length"] for e in entries[i:i + per_range]] for i in starts], pa.list_(pa.int64()))],
                    names=["archive", "start", "lengths"])
    return run


def _read(folder: str, with_payload: bool):
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
              ("refers_to", pa.int64())] + [("url", pa.string()), ("payload", pa.binary())] * with_payload

    def run(batches):
        store, _ = _open_store(folder)
        for batch in batches:
            for path, start, lengths in zip(*(column.to_pylist() for column in batch.columns)):
                with store.open_input_file(path) as file:
                    file.seek(start)
                    found = [parse_record(zlib.decompress(file.read(length), 31)) for length in lengths]
                yield pa.RecordBatch.from_pylist([{name: record[name] for name, _ in fields} for record in found], schema=pa.schema(fields))
    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every page to a ZIP package in ``folder``; returns ``archive`` with the number of its ``records`` and their ``record_bytes``.

    Of pages with equal content the one with the largest ``page_id`` is written in
    full, the others as revisits that refer to it.  A null html is an empty page;
    pages without a ``page_id`` can't be referred to and are left out; of repeated
    rows with one ``page_id`` and content each gets a record of its own.
    """
    named = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = stored(named.select("page_id", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("sha1")), "digests")
    groups = digests.groupBy("sha1").agg(F.max("page_id").alias("original"))
    roles = digests.distinct().join(groups, "sha1").select(
        F.col("page_id").alias("id"), "sha1", F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"))
    marked = named.withColumn("sha1", F.unhex(F.sha1(F.col("html").cast("binary")))).alias("p").join(
        roles.alias("r"), F.expr("p.page_id = r.id and p.sha1 = r.sha1")).select("page_id", "url", "html", "p.sha1", "refers_to")
    return stored(marked.mapInArrow(_with_base32, "page_id long, url string, html string, digest string, refers_to long")
                  .mapInArrow(_write(folder), "archive string, records long, record_bytes long"), "archives")


def _with_base32(batches):
    for batch in batches:
        digests = pa.array([base64.b32encode(sha1).decode() for sha1 in batch.column("sha1").to_pylist()], pa.string())
        columns = [digests if name == "sha1" else batch.column(name) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "html", "digest", "refers_to"])


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of ZIP packages: located through their directories and indexes, then read by range in parallel.

    The list of ranges is tiny whatever the packages hold, so the number of reading
    tasks follows from the records' length: one for about 64 MB, and no fewer than the session's shuffle partitions.
    """
    tasks = max(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                (archives.agg(F.sum("record_bytes")).first()[0] or 0) // READ_BYTES + 1)
    ranges = archives.select("archive").mapInArrow(_locate(folder), "archive string, start long, lengths array<long>")
    return ranges.repartition(tasks, "archive", "start").mapInArrow(
        _read(folder, with_payload), "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
        + ", url string, payload binary" * with_payload)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to new packages in the shared work space and return what reading them back finds."""
    folder = new_work_dir(pages.sparkSession, "packages")
    return read_archives(write_archives(pages, folder), folder, with_payload=False)
