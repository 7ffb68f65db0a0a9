"""Write pages to WARC archives and read them back.

Pages are cut into shards by ranges of ``page_id`` and sorted; the cuts depend on the
data alone, so the same pages always give the same files.  A shard rolls to a new file
once the compressed size passes a limit.  Each file is written under a temporary name
and renamed when complete; the manifest, written last, lists the files that count.  A
task that is repeated writes the same bytes to the same names.

Pages with equal payloads are stored once: the others become revisit records that carry
headers and digest but no payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import new_work_dir

ID_PREFIX = "urn:wardline:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, compressed_bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
CUT_SAMPLE = 10_000


def revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of the pages whose payload another keeps.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the largest
    ``page_id`` is kept.  Only digests are compared and shuffled.
    """
    digests = (pages.select("page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
                            F.octet_length("html").alias("size"))
               .where(F.col("size") >= min_bytes))
    kept = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
            .where("n > 1").select("digest", "refers_to"))
    return (digests.join(kept, "digest").where("page_id is null or page_id < refers_to")
            .select("page_id", "digest", "refers_to").distinct())


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = 64 << 20,
                   file_bytes: int = 32 << 20, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    Returns the manifest: ``file``, ``records`` and ``compressed_bytes``.  A null html
    is an empty payload and a null url is left out.  Rows with a null ``page_id`` are
    written too.  Repeated rows give repeated records.  An empty table gives no files.
    ``shard_bytes`` is the payload that one task writes, about; ``file_bytes`` the
    compressed size at which a file is closed.
    """
    spark = pages.sparkSession
    cuts = _cuts(pages, shard_bytes)
    # A revisit's mark sorts just before its page, so payloads are shuffled only once.
    marks = revisits(pages).select("page_id", F.lit(0).alias("kind"), "digest", "refers_to",
                                   F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    rows = marks.unionByName(pages.select(
        "page_id", F.lit(1).alias("kind"), F.sha1(F.coalesce("html", F.lit(""))).alias("digest"),
        F.lit(None).cast("long").alias("refers_to"), "url", "html"))
    rows = rows.withColumn("place", F.coalesce(F.col("page_id").cast("double"), F.lit(math.nan)))
    if cuts:
        rows = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="place", outputCol="shard",
                          handleInvalid="keep").transform(rows)
    else:
        rows = rows.withColumn("shard", F.lit(0.0))
    rows = rows.drop("place")
    n_shards = len(cuts) + 2    # pages without an id come last

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, shard, page, marked = None, None, None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if writer:
                        yield from writer.close()
                    shard, writer = row["shard"], _ShardWriter(folder, int(row["shard"]), file_bytes, date)
                if row["page_id"] != page:
                    page, marked = row["page_id"], {}
                if row["kind"] == 0:
                    marked[row["digest"]] = row["refers_to"]
                else:
                    yield from writer.add(page, row["url"], (row["html"] or "").encode(), marked.get(row["digest"]))
        if writer:
            yield from writer.close()

    written = (rows.repartitionById(n_shards, F.col("shard").cast("int"))
               .sortWithinPartitions("shard", "page_id", "kind", "digest", "url").mapInArrow(write, MANIFEST))
    written.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _cuts(pages: DataFrame, shard_bytes: int) -> list[float]:
    """Page ids that cut the pages into shards of about equal number.

    They are quantiles of the ids with the smallest hashes: a uniform choice that is
    the same in every run and bounded in size.  It places cuts and leaves out no page.
    """
    shards = math.ceil(((pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0) + 1) / shard_bytes)
    ids = sorted(float(r[0]) for r in pages.select("page_id").where("page_id is not null")
                 .orderBy(F.xxhash64("page_id"), "page_id").limit(CUT_SAMPLE).collect())
    return sorted({ids[len(ids) * i // shards] for i in range(1, shards)}) if ids else []


class _ShardWriter:
    """Writes one shard's records, rolling files by compressed size."""

    def __init__(self, folder: str, shard: int, file_bytes: int, date: str):
        self.store, self.path = fs.FileSystem.from_uri(folder)
        self.shard, self.file_bytes, self.date = shard, file_bytes, date
        self.number, self.stream, self.records, self.size = 0, None, 0, 0

    def add(self, page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[pa.RecordBatch]:
        if self.stream is None:
            self.store.create_dir(self.path, recursive=True)
            self.name = f"pages-{self.shard:06d}-{self.number:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.stream = self.store.open_output_stream(self.temporary, compression=None)
        member = gzip.compress(record(page, url, payload, refers_to, self.date), compresslevel=5, mtime=0)
        self.stream.write(member)
        self.size += len(member)
        self.records += 1
        if self.size >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[pa.RecordBatch]:
        if self.stream is None:
            return
        self.stream.close()
        self.store.move(self.temporary, f"{self.path}/{self.name}")
        yield pa.RecordBatch.from_pydict({"file": [self.name], "records": [self.records],
                                          "compressed_bytes": [self.size]})
        self.number, self.stream, self.records, self.size = self.number + 1, None, 0, 0


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with its headers made anew."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page is None else page}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an uncompressed stream; checks the digests."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or _digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        yield headers, block


def _page(reference: str | None) -> int | None:
    number = reference[len(ID_PREFIX) + 1:-1] if reference else ""
    return int(number) if number else None


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files in the manifest of ``folder``.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (hex SHA-1), both of
    the full payload, ``record_type``, ``refers_to`` and ``url``.  A damaged record fails
    the job.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    rows = []
                    for headers, block in parse_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"]
                        if headers["WARC-Type"] == "response" and _digest(payload) != digest:
                            raise ValueError(f"damaged payload {headers['WARC-Record-ID']}")
                        rows.append({
                            "page_id": _page(headers["WARC-Record-ID"]),
                            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
                            "record_type": headers["WARC-Type"],
                            "refers_to": _page(headers.get("WARC-Refers-To")),
                            "url": headers.get("WARC-Target-URI")})
                    yield pa.RecordBatch.from_pylist(rows, pa.schema([
                        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())]))

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    # Ids of a single partition count up from 0, so each file gets a task of its own.
    numbered = files.coalesce(1).withColumn("task", F.monotonically_increasing_id().cast("int"))
    return numbered.repartitionById(max(1, files.count()), "task").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared work folder and read them back."""
    folder = new_work_dir(pages.sparkSession, "warc")
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
