"""Web archives in WARC format: write with an index, then read chosen records by byte range.

Every task writes one archive file of gzip members, one per record, and returns an index
row for each: file, offset, length, URL and payload digest. Readers start from the index.
They sort the chosen records by file and offset, join neighbouring byte ranges into one
read, and never scan an archive. Files go through pyarrow's file systems, so the folder
may be local or on HDFS or an object store.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.files import open_path
from crease.sources.scratch import Scratch

INDEX = ("file string, offset long, length long, record_id long, url string, "
         "payload_digest string, payload_bytes long, record_type string, refers_to long")
RECORD = "record_id long, url string, record_type string, refers_to long, payload binary"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
BREAKS = re.compile(r"[\x00-\x20\x7f]")


def record_bytes(record_id: int, url: str | None, digest: str, payload: bytes,
                 refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A revisit names the record it repeats and leaves the
    payload out. White space and control characters in a URL are percent-encoded."""
    head = [f"WARC-Record-ID: <urn:record:{record_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        head.append("WARC-Target-URI: " + BREAKS.sub(lambda c: f"%{ord(c[0]):02X}", url))
    body = HTTP_HEAD
    if refers_to is None:
        head.insert(0, "WARC-Type: response")
        body += payload
    else:
        head[:0] = ["WARC-Type: revisit", f"WARC-Refers-To: <urn:record:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(body)}")
    return gzip.compress("\r\n".join(["WARC/1.1", *head, "", ""]).encode() + body + b"\r\n\r\n", 1, mtime=0)


def parse_record(member: bytes) -> tuple[int, str | None, str, int | None, bytes]:
    """(record_id, url, record_type, refers_to, payload) of one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(field["Content-Length"])]
    number = lambda name: int(field[name].removeprefix("<urn:record:").removesuffix(">"))
    refers_to = number("WARC-Refers-To") if "WARC-Refers-To" in field else None
    return (number("WARC-Record-ID"), field.get("WARC-Target-URI"), field["WARC-Type"], refers_to,
            body.partition(b"\r\n\r\n")[2])


def mark_revisits(pages: DataFrame, scratch: Scratch, least_bytes: int) -> DataFrame:
    """Add refers_to: the smallest record_id with an equal payload of at least
    ``least_bytes``, or null where that is the record itself."""
    digests = scratch.store(pages.where(F.octet_length("payload") >= least_bytes)
                            .select("record_id", F.sha2("payload", 256).alias("digest")))
    first = scratch.store(digests.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n"))
                          .where("n > 1").drop("n"))
    revisits = scratch.store(digests.join(first, "digest").where("record_id > refers_to").distinct())
    return (pages.withColumn("digest", F.sha2("payload", 256))
            .join(revisits, ["record_id", "digest"], "left"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``pages`` (record_id long, url, payload binary) and return the stored index.

    Null payloads are archived as empty. Of records with equal payloads of at least
    ``least_bytes`` bytes the one with the smallest record_id is kept whole, the others
    become revisits of it. Repeated ids are archived once each. A task that is run again
    writes a new file; the index names only files of tasks that finished."""
    scratch = Scratch(pages.sparkSession)
    pages = pages.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_path(folder)
        system.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for row in zip(*(batch[c] for c in ("record_id", "url", "digest", "payload", "refers_to"))):
                    record_id, url, digest, payload, refers_to = (v.as_py() for v in row)
                    member = record_bytes(record_id, url, digest, payload, refers_to, date)
                    out.write(member)
                    index.append({"file": f"{folder}/{name}", "offset": offset, "length": len(member),
                                  "record_id": record_id, "url": url, "payload_digest": digest,
                                  "payload_bytes": len(payload),
                                  "record_type": "response" if refers_to is None else "revisit",
                                  "refers_to": refers_to})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(index, INDEX_SCHEMA)

    return scratch.store(mark_revisits(pages, scratch, least_bytes).mapInArrow(write, INDEX))


INDEX_SCHEMA = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in INDEX.split(", ")])
RECORD_SCHEMA = pa.schema([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]])
                           for c in RECORD.split(", ")])


def read_ranges(chosen: list[tuple[str, int, int]], gap: int, most: int) -> Iterator[list[bytes]]:
    """The bytes of (file, offset, length) ranges, sorted by file and offset. Ranges at
    most ``gap`` bytes apart come from one read of up to ``most`` bytes or one record."""
    at = 0
    while at < len(chosen):
        file, start, length = chosen[at]
        to, end = at + 1, start + length
        while (to < len(chosen) and chosen[to][0] == file and chosen[to][1] - end <= gap
               and chosen[to][1] + chosen[to][2] - start <= most):
            end = max(end, chosen[to][1] + chosen[to][2])
            to += 1
        system, path = open_path(file)
        with system.open_input_file(path) as source:
            data = source.read_at(end - start, start)
        yield [data[o - start:o - start + n] for _, o, n in chosen[at:to]]
        at = to


def read_records(index: DataFrame, gap: int = 1 << 16, most: int = 1 << 23) -> DataFrame:
    """The records that ``index`` rows point to: (record_id, url, record_type, refers_to,
    payload). Revisits come with an empty payload. Neighbours are read together."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
            for members in read_ranges(chosen, gap, most):
                rows = [dict(zip(RECORD_SCHEMA.names, parse_record(m))) for m in members]
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    stretch = F.floor(F.col("offset") / most)
    return (index.select("file", "offset", "length").repartition("file", stretch)
            .sortWithinPartitions("file", "offset").mapInArrow(read, RECORD))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read all archives back, and list what each record holds; a
    revisit stands for the payload of the response that it refers to."""
    scratch = Scratch(spark)
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    records = scratch.store(read_records(write_archives(pages, scratch.folder("archives"))).select(
        "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    responses = records.where("record_type = 'response'").withColumnRenamed("record_id", "page_id")
    whole = responses.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest").distinct()
    revisits = (records.where("record_type = 'revisit'").select(F.col("record_id").alias("page_id"), "record_type", "refers_to")
                .join(whole, "refers_to"))
    return responses.select(columns).union(revisits.select(columns))
