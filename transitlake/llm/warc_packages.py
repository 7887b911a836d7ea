"""WARC records in ZIP packages: written, then read by range without extraction.

A package is a ZIP file with two stored members: archive/data.warc.gz, in which
every record is a gzip member of its own, and indexes/index.cdxj, which gives
each record's place. The reader parses the central directory, ZIP64 fields
included, finds where the stored members begin and fetches only the ranges it
needs, so large packages are read by many tasks."""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import file_system, saved, write_file

LEAST_SHARED_BYTES = 1000
PACKAGE_BYTES = 24_000_000
RANGE_BYTES = 4_000_000
BATCH_BYTES = 8_000_000
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, record_type string, refers_to string, uri string, payload_bytes long, payload_digest string, payload binary"


def with_revisits(pages: DataFrame) -> DataFrame:
    """Pages (id, uri, payload) with `response`: the id of the page that holds an equal payload, or null."""
    shared = F.when(F.octet_length("payload") >= LEAST_SHARED_BYTES, F.sha1("payload"))
    marked = pages.withColumn("digest", shared)
    holders = (marked.where("digest is not null").groupBy("digest")
               .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return (marked.join(holders, "digest", "left")
            .select("id", "uri", "payload", F.when(~F.col("id").eqNullSafe(F.col("holder")), F.col("holder")).alias("response")))


def record_id(page: object) -> str:
    return f"urn:x-page:{'' if page is None else quote(str(page), safe='')}"


def warc_record(page: object, uri: str | None, payload: bytes, response: object, date: str) -> bytes:
    """One record, an HTTP response or a revisit that refers to the page `response`."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if response is None else http
    fields = [("WARC-Type", "response" if response is None else "revisit"), ("WARC-Record-ID", f"<{record_id(page)}>"),
              ("WARC-Date", date), ("WARC-Target-URI", quote(uri or "", safe=":/?#[]@!$&'()*+,;=%")),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
              ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    if response is not None:
        fields += [("WARC-Refers-To", f"<{record_id(response)}>"), ("WARC-Profile", REVISIT_PROFILE)]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_packages(pages: DataFrame, folder: str, id_column: str = "page_id", uri_column: str = "url",
                   payload_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page into packages in `folder`; (package) with their paths.

    Of pages with equal payloads of 1000 bytes or more, the one with the largest
    id is a response and the others revisit it; all shorter ones are responses.
    Null payloads are empty. Pages repeated with the largest id are all responses."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, index, size = [], [], 0

        def finish() -> pa.RecordBatch:
            out = io.BytesIO()
            with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as member:
                    member.writelines(records)
                package.writestr(INDEX, "".join(sorted(index)))
            records.clear()
            index.clear()
            return pa.RecordBatch.from_arrays([pa.array([write_file(folder, "package", [out.getbuffer()])])], ["package"])

        for batch in batches:
            for page, uri, payload, response in zip(*(c.to_pylist() for c in batch.columns)):
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                record = packer.compress(warc_record(page, uri, payload, response, date)) + packer.flush()
                place = {"url": uri, "filename": "data.warc.gz", "offset": size, "length": len(record)}
                index.append(f"{quote(uri or '', safe=':/')} {date} {json.dumps(place)}\n")
                records.append(record)
                size += len(record)
                if size >= PACKAGE_BYTES:
                    yield finish()
                    size = 0
        if records:
            yield finish()

    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    marked = with_revisits(pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("uri"), payload.alias("payload")))
    return saved(marked.mapInArrow(write, "package string"), f"{folder}/packages")


@dataclass
class Member:
    name: str
    method: int
    size: int
    header: int


def directory(f: pa.NativeFile) -> list[Member]:
    """The members that a ZIP file's central directory lists."""
    size = f.size()
    tail_at = max(0, size - 65_557)
    tail = f.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := f.read_at(20, locator))[:4] == b"PK\6\7":
        length, start = struct.unpack_from("<QQ", f.read_at(56, struct.unpack_from("<Q", found, 8)[0]), 40)
    entries, at, members = f.read_at(length, start), 0, []
    while at < len(entries):
        method, = struct.unpack_from("<H", entries, at + 10)
        packed, plain, name_length, extra_length, comment = struct.unpack_from("<IIHHH", entries, at + 20)
        header, = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46:at + 46 + name_length].decode("utf-8", "replace")
        extra, e = entries[at + 46 + name_length:at + 46 + name_length + extra_length], 0
        while e + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, e)
            if kind == 1:  # ZIP64: the fields that don't fit above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, e + 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            e += 4 + n
        members.append(Member(name, method, packed, header))
        at += 46 + name_length + extra_length + comment
    return members


def member_start(f: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method:
        raise ValueError(f"{member.name} is compressed within the package; only stored members can be read by range")
    name_length, extra_length = struct.unpack_from("<HH", f.read_at(30, member.header), 26)
    return member.header + 30 + name_length + extra_length


def locate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of whole records: by a package's index, or its whole archive where it has no index."""
    for batch in batches:
        for package in batch.column(0).to_pylist():
            fs, inner = file_system(package)
            with fs.open_input_file(inner) as f:
                members = directory(f)
                places: dict[str, list[int]] = {}
                for m in members:
                    if m.name.startswith("indexes/") and m.name.endswith(".cdxj"):
                        for line in f.read_at(m.size, member_start(f, m)).splitlines():
                            place = json.loads(line[line.index(b"{"):])
                            places.setdefault(place["filename"], []).append(int(place["offset"]))
                starts, lengths = [], []
                for m in members:
                    if m.name.startswith("archive/") and m.size:
                        cuts = [0]
                        for offset in sorted(places.get(m.name.removeprefix("archive/"), [])):
                            if offset - cuts[-1] >= RANGE_BYTES:
                                cuts.append(offset)
                        first = member_start(f, m)
                        starts += [first + c for c in cuts]
                        lengths += [b - a for a, b in zip(cuts, [*cuts[1:], m.size])]
            yield pa.RecordBatch.from_arrays([pa.array([package] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                                              pa.array(lengths, pa.int64())], ["package", "start", "length"])


def gzip_members(f: pa.NativeFile, start: int, length: int) -> Iterator[bytes]:
    """The plain bytes of each gzip member in a range of a file."""
    at, end = start, start + length
    while at < end:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            part = f.read_at(min(1 << 16, end - at), at)
            if not part:
                raise ValueError("a record is cut short")
            parts.append(unpacker.decompress(part))
            at += len(part) - len(unpacker.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """A record's fields; a response's payload must have the digest that its header states."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    stated = dict(x.lower().split(b": ", 1) for x in http.split(b"\r\n")[1:] if b": " in x)
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "uri": fields.get("warc-target-uri"), "payload_digest": digest,
            "payload_bytes": int(stated[b"content-length"]) if revisit else len(payload), "payload": None if revisit else payload}


def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in
                      (x.split() for x in RECORD.split(", "))])
    for batch in batches:
        for package, start, length in zip(*(c.to_pylist() for c in batch.columns)):
            fs, inner = file_system(package)
            rows, size = [], 0
            with fs.open_input_file(inner) as f:
                for record in gzip_members(f, start, length):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kind)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kind)


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages (package): its id, type, what it refers to, URI, payload and the payload's size
    and SHA-1. A revisit has no payload of its own, but the size and SHA-1 of the one it refers to."""
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, packages.count())
    return (packages.select("package").repartition(tasks)
            .mapInArrow(locate_ranges, "package string, start long, length long").repartition(2 * tasks)
            .mapInArrow(read_ranges, RECORD))
