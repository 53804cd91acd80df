"""WARC records in ZIP packages: writing them, and reading single records by range.

A package holds a stored (uncompressed) archive member of separately gzipped
records and a stored index of their places.  The reader takes the central
directory from the package's end, ZIP64 fields included, finds both members and
then reads each record by its own byte range.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.tables import cut, scratch, table

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
PACKAGE_BYTES = 64_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def record(page: int | None, url: str | None, payload: bytes | None, size: int, digest: str, first: int | None, date: str) -> bytes:
    """One gzipped record: a response with its payload, or a revisit of the page ``first``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http if first is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if first is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{first}>"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join([*lines, "", ""]).encode() + body + b"\r\n\r\n") + packer.flush()


def write_packages(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write a task's rows to packages of bounded size; return their paths and record counts."""
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield tuple(column[i].as_py() for column in batch.columns)

    left = rows()
    following = next(left, None)
    while following:
        name = f"{uuid.uuid4().hex}.zip"  # a repeated task writes new files; only those of the one that counts are listed
        places, end = [], 0
        with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                while following and end < PACKAGE_BYTES:
                    data = record(*following, date)
                    archive.write(data)
                    places.append(json.dumps({"offset": end, "length": len(data)}))
                    end += len(data)
                    following = next(left, None)
            with package.open(INDEX, "w", force_zip64=True) as index:
                index.write("\n".join(places).encode())
        yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [len(places)]})


def members(file: pa.NativeFile, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of the data of each stored member of a ZIP package."""
    tail_size = min(size, 65_557 + 20)
    file.seek(size - tail_size)
    tail = file.read(tail_size)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP package: no end of central directory")
    length, start = struct.unpack_from("<II", tail, at + 12)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\x06\x07":
        (place,) = struct.unpack_from("<Q", tail, at - 12)
        file.seek(place)
        length, start = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while at < len(directory):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, whole = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        (header,) = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, part = struct.unpack_from("<HH", extra)
            if kind == 1:
                # The ZIP64 field holds, in this order, only the values that didn't fit.
                wide = iter(struct.unpack_from(f"<{part // 8}Q", extra, 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + part :]
        if method == 0:
            file.seek(header)
            own_name, own_extra = struct.unpack_from("<HH", file.read(30), 26)
            found[name] = (header + 30 + own_name + own_extra, packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def parsed(data: bytes) -> dict:
    """Page, payload size, digest and kind of one gzipped record; a response's payload is checked against its digest."""
    head, _, body = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, rest = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if response and (len(rest) != size or hashlib.sha256(rest).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def page(field: str) -> int | None:
        number = fields.get(field, "")[len("<urn:page:") : -1]
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "payload_bytes": size, "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": None if response else page("WARC-Refers-To")}


def read_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All records of the listed packages, each read by its range."""
    kind = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    for batch in batches:
        for path in batch["package"].to_pylist():
            files, place = fs.FileSystem.from_uri(path)
            with files.open_input_file(place) as file:
                found = members(file, file.size())
                start, size = found[INDEX]
                file.seek(start)
                index = file.read(size).splitlines()
                for first in range(0, len(index), 1000):
                    rows = []
                    for line in map(json.loads, index[first : first + 1000]):
                        file.seek(found[ARCHIVE][0] + line["offset"])
                        rows.append(parsed(file.read(line["length"])))
                    yield pa.RecordBatch.from_pylist(rows, kind)


def archived(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` rows to packages in ``folder``; return the paths of the packages.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest
    page id is kept and the others refer to it; rows that share this id are all
    kept.  Null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    rows = rows.withColumns({"size": F.length("payload").cast("long"), "digest": F.sha2("payload", 256)})
    firsts = rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    known = rows.join(firsts.select("digest", "first"), "digest", "left")
    refers = F.when(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    known = known.select("page_id", "url", "payload", "size", "digest", refers.alias("refers"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return known.mapInArrow(lambda batches: write_packages(batches, folder, date), "package string, records long")


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page below the shared folder, then read the records back."""
    place = scratch(spark, "packages")
    place = place if "://" in place or place.startswith("file:") else f"file://{place}"
    packages = cut(archived(table(spark, folder, "pages"), place), "package-list")
    return packages.repartition(spark.sparkContext.defaultParallelism * 2).mapInArrow(read_packages, RECORD)
